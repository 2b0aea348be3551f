"""Typed and cleaned views of the raw tables, used as input by all marts and reports."""
