"""Command-line entry: ``spark-submit -m wharf <job> ...`` or ``python -m wharf <job> ...``.

Jobs
  ingest           raw log lines -> ODS (by dt), quarantine (by log_day), unresolved 'lng,lat' text
  area-dictionary  area points (Parquet or JDBC) -> geohash-5 dictionary, overwritten; prints ten rows
  traffic          ODS -> page-view detail (by dt), categories from a rule table or headerless CSV
  area-dump        SQL dump text -> typed areas (Parquet, overwritten)
  query            any named query of the warehouse over a folder of tables, written as Parquet or shown

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (including ``spark.checkpoint.dir``) are passed the usual way.
Connection passwords are read from an environment variable named on the
command line, never from the command line itself.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import DEFAULT_TZ
from wharf.operators import dump, urls
from wharf.plans import areas, ingest, text, traffic, warehouse
from wharf.sources import files, jdbc
from wharf.sources import tables as T

QUERY_MODULES = (warehouse, areas, text)


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.log_folders:
        lines = files.read_log_lines(spark, args.log_folders)
    else:
        lines = T.read_table(spark, args.tables, T.LOG_LINES)
    if args.day:
        lines = lines.filter(F.col("log_day").isin(*args.day))
    return T.spread_over_cores(lines)


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest log lines into ODS, quarantine and the unresolved export."""
    dims = ingest.load_dimensions(spark, args.tables, with_lexicon=args.lexicon)
    paths = ingest.IngestPaths(ods=args.ods, quarantine=args.quarantine, unresolved=args.unresolved)
    ingest.run_ingest(_lines(spark, args), dims, paths)


def run_area_dictionary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and overwrite the geohash-5 area dictionary from Parquet or JDBC points."""
    if args.jdbc_url:
        props = {"driver": args.jdbc_driver} if args.jdbc_driver else {}
        if args.jdbc_user:
            props["user"] = args.jdbc_user
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
        points = jdbc.read_area_points(spark, args.jdbc_url, args.jdbc_table, props, args.partitions)
    else:
        points = spark.read.parquet(args.points)
    built = areas.build_area_dictionary(points, args.out)
    built.orderBy("geo", "province", "city", "district").show(10, truncate=False)


def run_traffic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the page-view detail table from an ODS folder."""
    ods = ingest.read_ods(spark, args.ods)
    if args.day:
        ods = ods.filter(F.col("dt").isin(*args.day))
    raw_rules = files.read_url_rules_csv(spark, args.rules_csv) if args.rules_csv else spark.read.parquet(args.rules)
    rule_dict = urls.rule_dictionary(raw_rules).cache()
    traffic.write_traffic(traffic.traffic_detail(ods, rule_dict, args.tz), args.out, args.day)


def run_area_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load typed areas from a SQL dump file."""
    rows = dump.area_rows(T.spread_over_cores(files.read_dump_file(spark, args.dump)))
    rows.write.mode("overwrite").parquet(args.out)


def _query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of tables; write it or show it."""
    result = _query(args.name)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def parser() -> argparse.ArgumentParser:
    """Argument parser for the job subcommands."""
    p = argparse.ArgumentParser(prog="wharf", description="PySpark clickstream warehouse jobs")
    sub = p.add_subparsers(dest="job", required=True)

    i = sub.add_parser("ingest", help="raw log lines to ODS, quarantine and unresolved export")
    i.add_argument("--tables", required=True, help="folder of dimension tables (and event_log_lines)")
    i.add_argument("--log-folders", help="read raw lines from day folders of text files instead")
    i.add_argument("--day", action="append", help="folder day to (re)ingest; repeatable; default all")
    i.add_argument("--lexicon", action="store_true", help="segment Chinese titles with lexicon_words")
    i.add_argument("--ods", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--unresolved", required=True)
    i.set_defaults(run=run_ingest)

    a = sub.add_parser("area-dictionary", help="area points to the geohash-5 dictionary")
    a.add_argument("--points", help="Parquet area points")
    a.add_argument("--jdbc-url")
    a.add_argument("--jdbc-table")
    a.add_argument("--jdbc-driver")
    a.add_argument("--jdbc-user")
    a.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    a.add_argument("--partitions", type=int, default=8)
    a.add_argument("--out", required=True)
    a.set_defaults(run=run_area_dictionary)

    t = sub.add_parser("traffic", help="ODS to the page-view detail table")
    t.add_argument("--ods", required=True)
    t.add_argument("--rules", help="Parquet URL rules (prefix, ct)")
    t.add_argument("--rules-csv", help="headerless CSV URL rules")
    t.add_argument("--day", action="append", help="ODS day to (re)build; repeatable; default all")
    t.add_argument("--tz", default=DEFAULT_TZ)
    t.add_argument("--out", required=True)
    t.set_defaults(run=run_traffic)

    d = sub.add_parser("area-dump", help="SQL dump text to typed areas")
    d.add_argument("--dump", required=True)
    d.add_argument("--out", required=True)
    d.set_defaults(run=run_area_dump)

    q = sub.add_parser("query", help="run a named query over a folder of tables")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out")
    q.add_argument("--show", type=int, default=20)
    q.set_defaults(run=run_query)
    return p


def main(argv: list[str] | None = None) -> None:
    """Run the job named on the command line in the active (or a new) Spark session."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"wharf-{args.job}").getOrCreate()
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])

