"""Storage layer: atomically published Parquet directories and scratch space."""
