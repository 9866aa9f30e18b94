"""Physical plan shapes of the hot paths."""

from wharf.plans import ingest, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small):
    plan = plan_of(warehouse.daily_traffic_by_category(spark, small))
    assert plan.count("from_json") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_ods_has_no_event_shuffle(spark, small):
    dims = ingest.load_dimensions(spark, small)
    lines = spark.read.parquet(f"{small}/event_log_lines.parquet")
    plan = plan_of(ingest.ods_events(lines, dims))
    # The only exchanges feed the broadcast dimensions; events stay in their scan partitions.
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "EvalPython" not in plan


def test_day_filter_reaches_the_scan(spark, small):
    lines = ingest.read_lines(spark, small, ["2026-03-05"])
    plan = plan_of(lines.select("value"))
    assert "PushedFilters: [IsNotNull(log_day), In(log_day, [2026-03-05])]" in plan or "EqualTo(log_day,2026-03-05)" in plan
    assert "ReadSchema: struct<log_day:string,value:string>" in plan


def test_report_reads_only_needed_columns(spark, small):
    plan = plan_of(warehouse.reject_summary_daily(spark, small))
    assert "ReadSchema: struct<log_day:string,value:string>" in plan
