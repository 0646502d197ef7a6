"""Table sources and sinks: Parquet folders and relational databases."""
