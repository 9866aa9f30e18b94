import os

from pyspark.sql import functions as F

from wharf.operators import parsing
from wharf.plans import areas, ingest, traffic, warehouse
from wharf.plans.workspace import fresh_dir


def comparable(df, cols):
    """Columns of ``df`` with maps turned into sorted entry arrays (set operations reject maps)."""
    kinds = dict(df.dtypes)
    return df.select(
        [F.array_sort(F.map_entries(c)).alias(c) if kinds[c].startswith("map") else F.col(c) for c in cols]
    )


def same_rows(a, b):
    cols = list(a.columns)
    a, b = comparable(a, cols), comparable(b, cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_both_outputs_come_from_one_parse(spark, small):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    lines = spark.read.parquet(f"{small}/event_log_lines.parquet")
    root = fresh_dir(spark, "test-once")
    paths = ingest.IngestPaths(f"{root}/ods", f"{root}/q", f"{root}/u")
    ingest.run_ingest(lines.withColumn("value", counted("value")), ingest.load_dimensions(spark, small), paths)
    assert ingest.read_ods(spark, paths.ods).count() > 0 and ingest.read_quarantine(spark, paths.quarantine).count() > 0
    assert read.value == lines.count()
    assert not [name for name in os.listdir(paths.ods) if name.startswith("_draft")]


def test_corrected_rerun_leaves_no_old_rows(spark, small):
    dims = ingest.load_dimensions(spark, small)
    root = fresh_dir(spark, "test-rerun")
    paths = ingest.IngestPaths(f"{root}/ods", f"{root}/q", f"{root}/u")
    day, other = "2026-03-05", "2026-03-06"
    lines = ingest.read_lines(spark, small, [day, other])
    ingest.run_ingest(lines, dims, paths)
    bad = lines.withColumn("value", F.lit("not an event"))
    ods_before = ingest.read_ods(spark, paths.ods).filter(f"dt = '{other}'").count()
    ingest.run_ingest(bad.filter(f"log_day = '{day}'"), dims, paths)
    assert {r.dt: r["count"] for r in ingest.read_ods(spark, paths.ods).groupBy("dt").count().collect()} == {other: ods_before}
    assert spark.read.text(paths.unresolved).filter(f"dt = '{day}'").count() == 0
    good = parsing.classify_lines(lines).filter("reject_reason IS NULL").select("log_day", "source_file", "value")
    ingest.run_ingest(good, dims, paths)
    assert ingest.read_quarantine(spark, paths.quarantine).count() == 0


def test_traffic_roundtrip(spark, small):
    built = traffic.traffic_detail(warehouse._ods(spark, small), traffic.load_rules(spark, small), "Asia/Shanghai")
    assert same_rows(warehouse.traffic_parquet_roundtrip(spark, small), built)


def test_dictionary_overwrite_keeps_one_build(spark, small):
    once = areas.area_dictionary(spark, small)
    twice = areas.area_dictionary_overwrite(spark, small)
    assert twice.count() == once.count() and same_rows(once, twice)


def test_flagship_sums_to_detail(spark, small):
    report = warehouse.daily_traffic_by_category(spark, small)
    assert report.agg(F.sum("page_views")).collect()[0][0] == warehouse._dwd(spark, small).count()
