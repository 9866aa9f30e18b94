"""Results must not depend on session time zone or shuffle partition count."""

from wharf.plans import warehouse


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_flagship_ignores_zone_and_partitions(spark, small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    base = rows(warehouse.daily_traffic_by_category(spark, small))
    base_late = rows(warehouse.late_event_report(spark, small))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows(warehouse.daily_traffic_by_category(spark, small)) == base
        assert rows(warehouse.late_event_report(spark, small)) == base_late
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
