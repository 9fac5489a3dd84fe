"""Readers and writers: Parquet catalogs, CSV, JSON, Avro, text, lake folders, JDBC."""
