"""Read-only data quality checks for raw input batches and warehouse tables."""
