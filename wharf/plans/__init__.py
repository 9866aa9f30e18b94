"""Queries of ``(spark, tables_dir)`` and the jobs that write the warehouse's tables."""
