"""Table definitions, the Parquet warehouse and shared scratch space."""
