"""wharf: a PySpark clickstream warehouse.

Raw app event logs are parsed, validated, placed by geohash against area and
business-district dictionaries, tagged with title keywords and landed as daily
Parquet tables (ODS events, page-view detail), with reports, text ranking jobs,
area-dump loaders and streaming variants built on the same operators.

Every function here composes DataFrame / Spark SQL operations; I/O happens only
in ``wharf.sources`` and in the job functions of ``wharf.plans`` and
``wharf.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
