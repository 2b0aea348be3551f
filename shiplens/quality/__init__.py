"""Data quality: declarative checks for warehouse tables and audits of their raw source data."""
