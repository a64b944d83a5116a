"""Parquet tables with primary keys in a Spark database: definitions, constraints and write operations."""
