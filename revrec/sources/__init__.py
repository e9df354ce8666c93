"""Readers and writers: Parquet tables, landed review text, dictionaries and models."""
