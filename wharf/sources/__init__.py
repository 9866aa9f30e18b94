"""Readers for the warehouse's inputs: Parquet tables, log folders, CSV rules, JDBC."""
