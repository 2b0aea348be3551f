"""Multi-step jobs that persist their output: ingest, warehouse and dashboard."""
