"""The six marts of the warehouse, as functions from staged tables to a DataFrame.

Marts count the exported rows without deduplicating them; duplicates are reported by each mart's
``unique`` checks.
"""
