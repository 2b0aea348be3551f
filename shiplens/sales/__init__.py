"""Sales reports: orders, revenue, payments, categories and products."""
