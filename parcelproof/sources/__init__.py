"""Data sources and sinks: Parquet, the catalog, landing zone files and databases."""
