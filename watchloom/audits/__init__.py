"""Data quality checks for the inputs and for the results of the lossy incremental merges."""
