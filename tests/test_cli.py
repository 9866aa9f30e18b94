from wharf.__main__ import main
from wharf.plans import ingest, traffic, warehouse
from wharf.plans.workspace import fresh_dir
from wharf.sources import files, logs


def test_daily_jobs_from_the_command_line(spark, small):
    root = fresh_dir(spark, "cli")
    folders = f"{root}/logs"
    logs.write_log_folders(spark.read.parquet(f"{small}/event_log_lines.parquet"), folders, compression="gzip")
    main(["ingest", "--tables", small, "--log-folders", folders,
          "--ods", f"{root}/ods", "--quarantine", f"{root}/q", "--unresolved", f"{root}/u"])
    ods = ingest.read_ods(spark, f"{root}/ods")
    assert ods.count() == warehouse._ods(spark, small).count()
    files.write_url_rules_csv(spark.read.parquet(f"{small}/url_rules.parquet"), f"{root}/rules")
    main(["traffic", "--ods", f"{root}/ods", "--rules-csv", f"{root}/rules", "--tz", "Asia/Shanghai",
          "--out", f"{root}/dwd"])
    assert traffic.read_traffic(spark, f"{root}/dwd").count() == warehouse._dwd(spark, small).count()
    main(["area-dictionary", "--points", f"{small}/area_points.parquet", "--out", f"{root}/dict"])
    assert spark.read.parquet(f"{root}/dict").count() > 0
    spark.read.parquet(f"{small}/area_dump_lines.parquet").coalesce(1).write.text(f"{root}/dump")
    main(["area-dump", "--dump", f"{root}/dump", "--out", f"{root}/areas"])
    assert spark.read.parquet(f"{root}/areas").count() > 0
    main(["query", "table_row_count", "--tables", small, "--out", f"{root}/counts"])
    assert spark.read.parquet(f"{root}/counts").count() == 8
