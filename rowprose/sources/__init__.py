"""Readers and writers: CSV deliveries, JSON-lines corpora and Parquet tables."""
