"""Structured Streaming versions of the ingest, the detail table and the running reports."""
