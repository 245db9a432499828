"""Data sources and sinks: CSV deliveries, Parquet tables and databases."""
