"""Readers for text files and Parquet tables, and storage for results."""
