"""Warehouse queries over a folder of input tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
must write (ODS, DWD, quarantine, dictionaries) write under a fresh folder in
the cluster's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import local_date
from wharf.operators import catalogue, geo, identity, keywords, parsing, urls
from wharf.plans import ingest, reports, traffic
from wharf.plans.versions import VersionedTable
from wharf.plans.workspace import fresh_dir
from wharf.sources import files
from wharf.sources import tables as T

SHANGHAI = reports.SHANGHAI


# ---------------------------------------------------------------- inputs


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_lines(spark, tables_dir)


def _ods(spark: SparkSession, tables_dir: str, with_lexicon: bool = False) -> DataFrame:
    dims = ingest.load_dimensions(spark, tables_dir, with_lexicon)
    return ingest.ods_events(_lines(spark, tables_dir), dims)


def _placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ODS rows whose titles are not tagged."""
    return ingest.placed_events(_lines(spark, tables_dir), ingest.load_dimensions(spark, tables_dir))


def _dwd(spark: SparkSession, tables_dir: str, tz: str = SHANGHAI) -> DataFrame:
    return traffic.traffic_detail(_placed(spark, tables_dir), traffic.load_rules(spark, tables_dir), tz)


def _page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.page_views(_placed(spark, tables_dir))


# ---------------------------------------------------------------- parsing


def event_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that parse into the 22 typed event columns (before identity and range checks)."""
    return parsing.parsed_events(_lines(spark, tables_dir))


def identity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events that carry at least one usable identifier."""
    kept = parsing.identity_filter(parsing.parsed_events(_lines(spark, tables_dir)))
    return kept.select(
        "log_day", *parsing.IDENTITY_COLUMNS, "commit_time"
    )


def event_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that cannot become an event, with its first failing reason.

    The rejects are also written to a quarantine folder partitioned by ``log_day``.
    """
    rejects = parsing.rejected_lines(parsing.classify_lines(_lines(spark, tables_dir)))
    stored = ingest.quarantine(spark, fresh_dir(spark, "quarantine"))
    stored.replace(rejects)
    return stored.read()


def reject_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected lines per folder day and reason."""
    classified = parsing.classify_lines(_lines(spark, tables_dir))
    reason = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return classified.groupBy("log_day", reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def payload_field_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the log payloads per event type, with its value types and first and last day."""
    return catalogue.field_catalogue(_lines(spark, tables_dir))


def row_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exact raw row occurs."""
    return _lines(spark, tables_dir).groupBy("log_day", "source_file", "value").agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------- ODS


def ods_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest over every folder day and return the ODS table read back.

    Writes ODS (partitioned by dt), the quarantine and the unresolved export.
    """
    dims = ingest.load_dimensions(spark, tables_dir)
    root = fresh_dir(spark, "ingest")
    paths = ingest.IngestPaths(ods=f"{root}/ods", quarantine=f"{root}/quarantine", unresolved=f"{root}/unresolved")
    ingest.run_ingest(_lines(spark, tables_dir), dims, paths)
    return ingest.read_ods(spark, paths.ods)


def ods_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ODS partitioned by dt and read it back with the declared schema."""
    stored = VersionedTable(spark, fresh_dir(spark, "ods"))
    stored.replace(_ods(spark, tables_dir))
    return stored.read()


def ods_day_rerun(spark: SparkSession, tables_dir: str, day: str = "2026-03-05") -> DataFrame:
    """Ingest every day, then ingest ``day`` again; the table must not change."""
    dims = ingest.load_dimensions(spark, tables_dir)
    root = fresh_dir(spark, "rerun")
    paths = ingest.IngestPaths(ods=f"{root}/ods", quarantine=f"{root}/quarantine", unresolved=f"{root}/unresolved")
    ingest.run_ingest(_lines(spark, tables_dir), dims, paths)
    ingest.run_ingest(ingest.read_lines(spark, tables_dir, [day]), dims, paths)
    return ingest.read_ods(spark, paths.ods)


def ods_partition_compaction(spark: SparkSession, tables_dir: str, day: str = "2026-03-05", max_files: int = 4) -> DataFrame:
    """Write ODS, then rewrite partition ``day`` into at most ``max_files`` files."""
    table = VersionedTable(spark, fresh_dir(spark, "compaction"))
    table.replace(_ods(spark, tables_dir))
    table.compact(day, max_files)
    return table.read()


def unresolved_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of accepted events whose province is blank; also written as 'lng,lat' text."""
    path = fresh_dir(spark, "unresolved")
    ingest.export_unresolved(_placed(spark, tables_dir), path)
    return ingest.read_unresolved(spark, path)


def unresolved_gps_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved coordinates per geohash-5 cell."""
    return geo.unresolved_cells(geo.unresolved_points(_placed(spark, tables_dir)))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.accepted_events(parsing.classify_lines(_lines(spark, tables_dir)))


def geo_biz_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted event's geohash-6 cell looked up in the business-district dictionary."""
    dims = ingest.load_dimensions(spark, tables_dir)
    looked = geo.lookup_biz(geo.with_cells(_accepted(spark, tables_dir)), dims.biz)
    return looked.select(
        F.col("longtitude").alias("lng"),
        F.col("latitude").alias("lat"),
        "geo6",
        "biz_province",
        "biz_city",
        "biz_district",
        F.col("biz_biz").alias("biz"),
    )


def geo_area_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted event's geohash-5 cell looked up in the area dictionary."""
    dims = ingest.load_dimensions(spark, tables_dir)
    looked = geo.lookup_area(geo.with_cells(_accepted(spark, tables_dir)), dims.area)
    return looked.select(
        F.col("longtitude").alias("lng"),
        F.col("latitude").alias("lat"),
        "geo5",
        "area_province",
        "area_city",
        "area_district",
    )


def geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place each accepted event with the fine-to-coarse fallback."""
    dims = ingest.load_dimensions(spark, tables_dir)
    placed = geo.enrich(_accepted(spark, tables_dir), dims.biz, dims.area)
    return placed.select(
        F.col("longtitude").alias("lng"), F.col("latitude").alias("lat"), "province", "city", "district", "biz"
    )


def geo_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per folder day and placement kind."""
    dims = ingest.load_dimensions(spark, tables_dir)
    placed = geo.enrich(_accepted(spark, tables_dir), dims.biz, dims.area, keep_placement=True)
    return reports.geo_resolution_rate(placed)


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct commit time rendered as a UTC and an Asia/Shanghai date."""
    times = _accepted(spark, tables_dir).select("commit_time").distinct()
    return times.select(
        "commit_time",
        local_date(F.col("commit_time"), "UTC").alias("date_utc"),
        local_date(F.col("commit_time"), SHANGHAI).alias("date_shanghai"),
    )


# ---------------------------------------------------------------- keywords


def stop_word_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word file as a set of exact words."""
    return keywords.stop_word_set(T.read_table(spark, tables_dir, T.STOP_WORDS))


def _titles_of_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accepted(spark, tables_dir).select("event")


def title_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of each distinct title of accepted events."""
    stop_words = T.read_table(spark, tables_dir, T.STOP_WORDS)
    return keywords.title_keyword_table(_titles_of_accepted(spark, tables_dir), stop_words)


def title_keywords_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of each distinct title, with Han runs segmented by the lexicon."""
    stop_words, lexicon = (T.read_table(spark, tables_dir, t) for t in (T.STOP_WORDS, T.LEXICON_WORDS))
    return keywords.title_keyword_table(_titles_of_accepted(spark, tables_dir), stop_words, lexicon)


def keyword_trends_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most frequent title keywords per local day."""
    return reports.keyword_trends_daily(_ods(spark, tables_dir))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred keyword pairs most often found in the same title."""
    return reports.keyword_cooccurrence(_ods(spark, tables_dir))


def title_keywords_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent title keywords per URL category."""
    views = traffic.page_view_rows(_ods(spark, tables_dir)).select(
        F.col("event").getItem("url").alias("url"), F.col("event").getItem("title_kwds").alias("title_kwds")
    )
    categorised = urls.categorise(views, "url", traffic.load_rules(spark, tables_dir))
    return reports.title_keywords_by_category(categorised)


# ---------------------------------------------------------------- URLs and traffic


def page_view_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view events carrying a URL."""
    return _page_views(spark, tables_dir)


def url_rule_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One category per distinct rule prefix."""
    return traffic.load_rules(spark, tables_dir)


def url_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each distinct page-view URL by longest matching prefix."""
    return urls.url_categories(_page_views(spark, tables_dir), traffic.load_rules(spark, tables_dir))


def url_category_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the URL rules as a headerless CSV file and categorise page views with the rules read from it."""
    path = fresh_dir(spark, "rules")
    files.write_url_rules_csv(T.read_table(spark, tables_dir, T.URL_RULES), path)
    rules = urls.rule_dictionary(files.read_url_rules_csv(spark, path)).cache()
    return urls.winning_rules(_page_views(spark, tables_dir), rules)


def url_rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views won by each rule, zero for rules that never win."""
    return urls.rule_coverage(_page_views(spark, tables_dir), traffic.load_rules(spark, tables_dir))


def traffic_detail(spark: SparkSession, tables_dir: str, tz: str = SHANGHAI) -> DataFrame:
    """Build DWD from the ODS of every day, write it partitioned by dt and read it back."""
    path = fresh_dir(spark, "dwd")
    traffic.write_traffic(_dwd(spark, tables_dir, tz), path)
    return traffic.read_traffic(spark, path)


def traffic_detail_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page-view detail table with local dates in the job's default zone, UTC."""
    return _dwd(spark, tables_dir, "UTC")


def traffic_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write DWD partitioned by dt and read it back with its declared schema."""
    path = fresh_dir(spark, "dwd")
    traffic.write_traffic(_dwd(spark, tables_dir), path)
    return traffic.read_traffic(spark, path)


def daily_traffic_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per local day, URL category and province: the flagship report."""
    return reports.daily_traffic_by_category(_dwd(spark, tables_dir))


def daily_page_views_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct visitors per local day, province and city."""
    return reports.daily_page_views_by_province(_dwd(spark, tables_dir))


def daily_traffic_by_biz_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct visitors per local day and business district."""
    return reports.daily_traffic_by_biz_district(_dwd(spark, tables_dir))


def channel_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct visitors per local day, release channel and promotion channel."""
    return reports.channel_daily_traffic(_dwd(spark, tables_dir))


def top_urls_per_category_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most viewed URLs per local day and category."""
    views = _dwd_urls(spark, tables_dir)
    return reports.top_urls_per_category_day(views)


def _dwd_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    views = traffic.page_view_rows(_placed(spark, tables_dir)).select(
        F.col("event").getItem("url").alias("url"), local_date(F.col("commit_time"), SHANGHAI).alias("dateStr")
    )
    return urls.categorise(views, "url", traffic.load_rules(spark, tables_dir))


def approx_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each local day's heavily viewed URLs."""
    views = _page_views(spark, tables_dir).select("url", local_date(F.col("commit_time"), SHANGHAI).alias("dateStr"))
    return reports.heavy_urls(views)


def approx_views_per_cookie_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of page views per visitor per local day."""
    return reports.approx_views_per_cookie_quantiles(_dwd(spark, tables_dir))


# ---------------------------------------------------------------- ODS reports


def daily_active_cookies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct visitors and distinct signed-in accounts per local day."""
    return reports.daily_active_cookies(_placed(spark, tables_dir))


def approx_daily_active_cookies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct visitors per local day and province."""
    return reports.approx_daily_active_cookies(_placed(spark, tables_dir))


def event_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per local day and exact event type."""
    return reports.event_type_daily_counts(_placed(spark, tables_dir))


def device_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct visitors per local day, operating system, maker and app version."""
    return reports.device_mix_daily(_placed(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app session: events, page views, first and last time, duration and visitors."""
    return reports.session_summary(_placed(spark, tables_dir))


def cookie_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of each first-seen day who are active again a given number of days later."""
    return reports.cookie_retention_cohorts(_placed(spark, tables_dir))


def hot_cookie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest visitors and their share of all accepted events."""
    return reports.hot_cookie_report(_placed(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per folder day and days of lag behind their local event day."""
    return reports.late_event_report(_placed(spark, tables_dir))



# ---------------------------------------------------------------- identities and counts


def cookie_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of identifiers that co-occur in ODS events."""
    return identity.identity_components(_placed(spark, tables_dir))


def table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table."""
    counts = [
        T.read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in T.INPUT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

ROW_FREQUENCY_SQL = """
SELECT log_day, source_file, value, COUNT(*) AS copies
FROM event_log_lines
GROUP BY log_day, source_file, value
"""

STOP_WORD_SET_SQL = """
SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
"""

URL_RULE_DICTIONARY_SQL = """
SELECT prefix, MAX(ct) AS ct FROM url_rules WHERE prefix IS NOT NULL GROUP BY prefix
"""

TABLE_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM {name}" for name in T.INPUT_TABLES
)


# The ingest restated in DuckDB SQL over the raw tables, for the reports below.
# Asia/Shanghai has kept UTC+8 without daylight saving since 1991, so local
# dates of these events are the UTC date of commit_time + 8 hours.
_JAVA_NON_SPACE = r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num_ok(path: str) -> str:
    return (
        f"(json_type(p, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(p, '{path}') = 'VARCHAR' "
        f"AND (regexp_matches(json_extract_string(p, '{path}'), '{_DECIMAL}') OR json_extract_string(p, '{path}') = 'NaN')))"
    )


_ODS_CTE = rf"""
lines AS (
  SELECT row_number() OVER () AS rid, log_day, source_file, value,
         CASE WHEN strpos(value, ' --> ') > 0 THEN substr(value, strpos(value, ' --> ') + 5) END AS payload
  FROM event_log_lines
),
checked AS (
  SELECT *, payload IS NOT NULL AS has_delim,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
  FROM lines
),
parsed AS (
  SELECT *,
    COALESCE(json_type(p, '$.u') = 'OBJECT' AND json_type(p, '$.u.phone') = 'OBJECT'
      AND json_type(p, '$.u.app') = 'OBJECT' AND json_type(p, '$.u.loc') = 'OBJECT'
      AND json_type(p, '$.event') = 'OBJECT'
      AND {_num_ok('$.commit_time')} AND {_num_ok('$.u.loc.longtitude')} AND {_num_ok('$.u.loc.latitude')}, false) AS fields_ok,
    json_extract_string(p, '$.u.cookieid') AS cookieid,
    json_extract_string(p, '$.u.account') AS account,
    json_extract_string(p, '$.u.sessionId') AS sessionId,
    json_extract_string(p, '$.u.phone.imei') AS imei,
    json_extract_string(p, '$.u.phone.osName') AS osName,
    json_extract_string(p, '$.u.phone.osVer') AS osVer,
    json_extract_string(p, '$.u.phone.resolution') AS resolution,
    json_extract_string(p, '$.u.app.appid') AS appid,
    json_extract_string(p, '$.u.loc.areacode') AS areacode,
    json_extract_string(p, '$.u.loc.carrier') AS carrier,
    json_extract_string(p, '$.u.loc.netType') AS netType,
    json_extract_string(p, '$.u.phone.androidId') AS androidId,
    json_extract_string(p, '$.u.phone.manufacture') AS manufacture,
    json_extract_string(p, '$.u.phone.deviceId') AS deviceId,
    json_extract_string(p, '$.u.app.appVer') AS appVer,
    json_extract_string(p, '$.u.app.release_ch') AS release_ch,
    json_extract_string(p, '$.u.app.promotion_ch') AS promotion_ch,
    json_extract_string(p, '$.logType') AS eventType,
    TRY_CAST(json_extract_string(p, '$.commit_time') AS BIGINT) AS commit_time,
    TRY_CAST(json_extract_string(p, '$.u.loc.longtitude') AS DOUBLE) AS lng,
    TRY_CAST(json_extract_string(p, '$.u.loc.latitude') AS DOUBLE) AS lat
  FROM (SELECT *, CASE WHEN is_object THEN payload END AS p FROM checked)
),
classified AS (
  SELECT *,
    CASE
      WHEN NOT has_delim THEN 'no_delimiter'
      WHEN NOT is_object THEN 'bad_json'
      WHEN NOT fields_ok THEN 'missing_field'
      WHEN NOT regexp_matches(replace(concat(COALESCE(account, 'null'), COALESCE(androidId, 'null'),
             COALESCE(cookieid, 'null'), COALESCE(imei, 'null'), COALESCE(sessionId, 'null'),
             COALESCE(deviceId, 'null')), 'null', ''), '{_JAVA_NON_SPACE}') THEN 'no_identity'
      WHEN isnan(lat) OR isnan(lng) OR lat NOT BETWEEN -90 AND 90 OR lng NOT BETWEEN -180 AND 180 THEN 'bad_coordinate'
    END AS reject_reason
  FROM parsed
),
event_entries AS (
  SELECT c.rid, e.key, e.value, e.type, row_number() OVER (PARTITION BY c.rid, e.key ORDER BY e.id DESC) AS last
  FROM classified c, json_each(json_extract(c.p, '$.event')) e
  WHERE c.reject_reason IS NULL
),
event_fields AS (
  SELECT rid,
    MAX(CASE WHEN key = 'url' AND type <> 'NULL' THEN CASE WHEN type = 'VARCHAR' THEN json_extract_string(value, '$') ELSE CAST(value AS VARCHAR) END END) AS url,
    MAX(CASE WHEN key = 'title' AND type <> 'NULL' THEN CASE WHEN type = 'VARCHAR' THEN json_extract_string(value, '$') ELSE CAST(value AS VARCHAR) END END) AS title,
    MAX(CASE WHEN key = 'title_kwds' AND type <> 'NULL' THEN CASE WHEN type = 'VARCHAR' THEN json_extract_string(value, '$') ELSE CAST(value AS VARCHAR) END END) AS old_kwds,
    BOOL_OR(key = 'url' AND type <> 'NULL') AS has_url
  FROM event_entries WHERE last = 1 GROUP BY rid
),
stop_list AS (SELECT list(DISTINCT word) AS stops FROM stop_words WHERE word IS NOT NULL),
event_kwds AS (
  SELECT ef.*, CASE WHEN ef.title IS NOT NULL THEN array_to_string(list_filter(
           regexp_extract_all(ef.title, '[\p{{L}}\p{{Nd}}]+'), lambda t: length(t) > 1 AND NOT list_contains(sl.stops, t)), ' ')
         ELSE ef.old_kwds END AS title_kwds
  FROM event_fields ef, stop_list sl
),
biz AS ({{biz_dictionary}}),
area AS (
  SELECT geo, MAX((province, city, district))[1] AS province, MAX((province, city, district))[2] AS city,
         MAX((province, city, district))[3] AS district
  FROM ({{area_dictionary}}) GROUP BY geo
),
cells AS (
  SELECT c.*, {{geohash6}} AS geo6 FROM classified c WHERE reject_reason IS NULL
),
ods AS (
  SELECT c.rid, c.log_day AS dt, c.cookieid, c.account, c.imei, c.osName, c.osVer, c.resolution, c.androidId,
         c.manufacture, c.deviceId, c.appid, c.appVer, c.release_ch, c.promotion_ch, c.areacode,
         c.lng AS longtitude, c.lat AS latitude, c.carrier, c.netType, c.sessionId, c.eventType, c.commit_time,
         ef.url, ef.title, ef.title_kwds, COALESCE(ef.has_url, false) AS has_url,
         CASE WHEN b.geo IS NOT NULL AND b.province <> '' THEN 'biz' WHEN b.geo IS NOT NULL AND a.geo IS NOT NULL THEN 'biz_area'
              WHEN b.geo IS NOT NULL THEN 'biz_only' WHEN a.geo IS NOT NULL THEN 'area' ELSE 'none' END AS placement,
         CASE WHEN b.geo IS NOT NULL AND b.province <> '' THEN b.province WHEN a.geo IS NOT NULL THEN a.province ELSE '' END AS province,
         CASE WHEN b.geo IS NOT NULL AND b.province <> '' THEN b.city WHEN a.geo IS NOT NULL THEN a.city ELSE '' END AS city,
         CASE WHEN b.geo IS NOT NULL AND b.province <> '' THEN b.district WHEN a.geo IS NOT NULL THEN a.district ELSE '' END AS district,
         CASE WHEN b.geo IS NOT NULL THEN b.biz ELSE '' END AS biz,
         strftime(epoch_ms(c.commit_time + 28800000), '%Y-%m-%d') AS dateStr
  FROM cells c
  LEFT JOIN event_kwds ef ON ef.rid = c.rid
  LEFT JOIN biz b ON b.geo = c.geo6
  LEFT JOIN area a ON a.geo = substr(c.geo6, 1, 5)
),
rules AS (SELECT prefix, MAX(ct) AS ct FROM url_rules WHERE prefix IS NOT NULL GROUP BY prefix),
views AS (SELECT * FROM ods WHERE eventType = 'pg_view' AND has_url),
view_rules AS (
  SELECT v.rid, arg_max(r.prefix, length(r.prefix)) AS rule_prefix
  FROM views v JOIN rules r ON starts_with(v.url, r.prefix) GROUP BY v.rid
),
dwd AS (
  SELECT v.*, vr.rule_prefix, COALESCE(r.ct, '其他') AS urlct
  FROM views v LEFT JOIN view_rules vr ON vr.rid = v.rid LEFT JOIN rules r ON r.prefix = vr.rule_prefix
)
"""


def _with_ods(select: str) -> str:
    from wharf.plans import areas as _areas

    cte = (
        _ODS_CTE.replace("{biz_dictionary}", _areas.BIZ_DICTIONARY_SQL)
        .replace("{area_dictionary}", _areas.AREA_DICTIONARY_SQL)
        .replace("{geohash6}", _areas.geohash_sql("c.lat", "c.lng", 6))
    )
    return "WITH " + cte + select


REJECT_SUMMARY_DAILY_SQL = _with_ods(
    "SELECT log_day, COALESCE(reject_reason, 'accepted') AS reason, COUNT(*) AS lines FROM classified GROUP BY ALL"
)
EVENT_TYPE_DAILY_COUNTS_SQL = _with_ods("SELECT dateStr, eventType, COUNT(*) AS events FROM ods GROUP BY ALL")
DAILY_ACTIVE_COOKIES_SQL = _with_ods(
    "SELECT dateStr, COUNT(*) AS events, COUNT(DISTINCT cookieid) AS cookies, COUNT(DISTINCT account) AS accounts FROM ods GROUP BY ALL"
)
DEVICE_MIX_DAILY_SQL = _with_ods(
    "SELECT dateStr, osName, manufacture, appVer, COUNT(*) AS events, COUNT(DISTINCT cookieid) AS cookies FROM ods GROUP BY ALL"
)
LATE_EVENT_REPORT_SQL = _with_ods(
    "SELECT dt AS log_day, CAST(date_diff('day', CAST(dateStr AS DATE), CAST(dt AS DATE)) AS INTEGER) AS lag_days, "
    "COUNT(*) AS rows FROM ods GROUP BY ALL"
)
GEO_RESOLUTION_RATE_SQL = _with_ods("SELECT dt AS log_day, placement, COUNT(*) AS rows FROM ods GROUP BY ALL")
DAILY_TRAFFIC_BY_CATEGORY_SQL = _with_ods(
    "SELECT dateStr, urlct, province, COUNT(*) AS page_views FROM dwd GROUP BY ALL"
)
DAILY_PAGE_VIEWS_BY_PROVINCE_SQL = _with_ods(
    "SELECT dateStr, province, city, COUNT(*) AS page_views, COUNT(DISTINCT cookieid) AS cookies FROM dwd GROUP BY ALL"
)
DAILY_TRAFFIC_BY_BIZ_DISTRICT_SQL = _with_ods(
    "SELECT dateStr, biz, COUNT(*) AS page_views, COUNT(DISTINCT cookieid) AS cookies FROM dwd WHERE biz <> '' GROUP BY ALL"
)
CHANNEL_DAILY_TRAFFIC_SQL = _with_ods(
    "SELECT dateStr, release_ch, promotion_ch, COUNT(*) AS page_views, COUNT(DISTINCT cookieid) AS cookies FROM dwd GROUP BY ALL"
)
PAGE_VIEW_FILTER_SQL = _with_ods("SELECT cookieid, commit_time, url, title FROM views")
URL_CATEGORY_SQL = _with_ods("SELECT DISTINCT url, urlct FROM dwd")
URL_RULE_COVERAGE_SQL = _with_ods(
    "SELECT r.prefix, r.ct, COUNT(d.rid) AS page_views FROM rules r LEFT JOIN dwd d ON d.rule_prefix = r.prefix GROUP BY ALL"
)
UNRESOLVED_GPS_SQL = _with_ods(
    f"SELECT longtitude AS lng, latitude AS lat FROM ods WHERE NOT regexp_matches(province, '{_JAVA_NON_SPACE}')"
)
SESSION_SUMMARY_SQL = _with_ods(
    "SELECT sessionId, COUNT(*) AS events, COUNT(*) FILTER (WHERE eventType = 'pg_view') AS page_views, "
    "MIN(commit_time) AS first_ms, MAX(commit_time) AS last_ms, MAX(commit_time) - MIN(commit_time) AS duration_ms, "
    f"COUNT(DISTINCT cookieid) AS cookies FROM ods WHERE regexp_matches(COALESCE(sessionId, ''), '{_JAVA_NON_SPACE}') GROUP BY ALL"
)
HOT_COOKIE_REPORT_SQL = _with_ods(
    "SELECT CAST(row_number() OVER (ORDER BY events DESC, cookieid) AS INTEGER) AS rank, cookieid, events, "
    "events / (SELECT COUNT(*) FROM ods) AS share "
    "FROM (SELECT cookieid, COUNT(*) AS events FROM ods WHERE cookieid IS NOT NULL GROUP BY cookieid) QUALIFY rank <= 20"
)
EVENT_DATE_SQL = _with_ods(
    "SELECT DISTINCT commit_time, strftime(epoch_ms(commit_time), '%Y-%m-%d') AS date_utc, dateStr AS date_shanghai FROM ods"
)
IDENTITY_FILTER_SQL = _with_ods(
    "SELECT log_day, account, androidId, cookieid, imei, sessionId, deviceId, commit_time FROM classified "
    "WHERE reject_reason IS NULL OR reject_reason = 'bad_coordinate'"
)
UNRESOLVED_GPS_CELLS_SQL = _with_ods(
    "SELECT geo5, COUNT(*) AS points, COUNT(DISTINCT (lng, lat)) AS distinct_points FROM ("
    f"SELECT longtitude AS lng, latitude AS lat, substr(geo6, 1, 5) AS geo5 FROM ods JOIN cells USING (rid) "
    f"WHERE NOT regexp_matches(province, '{_JAVA_NON_SPACE}')) GROUP BY geo5"
)
TOP_URLS_PER_CATEGORY_DAY_SQL = _with_ods(
    "SELECT dateStr, urlct, CAST(row_number() OVER (PARTITION BY dateStr, urlct ORDER BY page_views DESC, url) AS INTEGER) AS rank, "
    "url, page_views FROM (SELECT dateStr, urlct, url, COUNT(*) AS page_views FROM dwd GROUP BY ALL) QUALIFY rank <= 10"
)
TITLE_KEYWORDS_SQL = _with_ods(
    "SELECT DISTINCT ef.title, array_to_string(list_filter(regexp_extract_all(ef.title, '[\\p{L}\\p{Nd}]+'), "
    "lambda t: length(t) > 1 AND NOT list_contains(sl.stops, t)), ' ') AS title_kwds "
    "FROM event_fields ef, stop_list sl WHERE ef.title IS NOT NULL"
)
KEYWORD_TRENDS_DAILY_SQL = _with_ods(
    "SELECT dateStr, CAST(row_number() OVER (PARTITION BY dateStr ORDER BY occurrences DESC, keyword) AS INTEGER) AS rank, "
    "keyword, occurrences FROM (SELECT dateStr, keyword, COUNT(*) AS occurrences FROM "
    "(SELECT dateStr, unnest(string_split(title_kwds, ' ')) AS keyword FROM ods "
    "WHERE eventType = 'pg_view' AND title_kwds IS NOT NULL AND title_kwds <> '') GROUP BY ALL) QUALIFY rank <= 20"
)
TITLE_KEYWORDS_BY_CATEGORY_SQL = _with_ods(
    "SELECT urlct, CAST(row_number() OVER (PARTITION BY urlct ORDER BY occurrences DESC, keyword) AS INTEGER) AS rank, "
    "keyword, occurrences FROM (SELECT urlct, keyword, COUNT(*) AS occurrences FROM "
    "(SELECT urlct, unnest(string_split(title_kwds, ' ')) AS keyword FROM dwd "
    "WHERE title_kwds IS NOT NULL AND title_kwds <> '') GROUP BY ALL) QUALIFY rank <= 10"
)
COOKIE_RETENTION_COHORTS_SQL = _with_ods(
    "SELECT cohort_date, CAST(date_diff('day', CAST(cohort_date AS DATE), CAST(day AS DATE)) AS INTEGER) AS day_offset, "
    "COUNT(*) AS cookies FROM (SELECT DISTINCT cookieid, dateStr AS day FROM ods WHERE cookieid IS NOT NULL) active "
    "JOIN (SELECT cookieid, MIN(dateStr) AS cohort_date FROM ods WHERE cookieid IS NOT NULL GROUP BY cookieid) first "
    "USING (cookieid) GROUP BY ALL"
)
EVENT_LOG_REJECTS_SQL = _with_ods(
    "SELECT log_day, source_file, value, reject_reason FROM classified WHERE reject_reason IS NOT NULL"
)
GEO_BIZ_LOOKUP_SQL = _with_ods(
    "SELECT c.lng, c.lat, c.geo6, b.province AS biz_province, b.city AS biz_city, b.district AS biz_district, b.biz "
    "FROM cells c LEFT JOIN biz b ON b.geo = c.geo6"
)
GEO_AREA_LOOKUP_SQL = _with_ods(
    "SELECT c.lng, c.lat, substr(c.geo6, 1, 5) AS geo5, a.province AS area_province, a.city AS area_city, "
    "a.district AS area_district FROM cells c LEFT JOIN area a ON a.geo = substr(c.geo6, 1, 5)"
)
GEO_ENRICH_SQL = _with_ods("SELECT longtitude AS lng, latitude AS lat, province, city, district, biz FROM ods")

_DWD_COLUMNS_SQL = (
    "cookieid, account, imei, osName, osVer, resolution, androidId, manufacture, deviceId, appid, appVer, "
    "release_ch, promotion_ch, areacode, longtitude, latitude, carrier, netType, sessionId, eventType, commit_time, "
    "province, city, district, biz, urlct, dateStr, dt"
)
TRAFFIC_DETAIL_SQL = _with_ods(f"SELECT {_DWD_COLUMNS_SQL} FROM dwd")
HOURLY_PAGE_VIEWS_SQL = _with_ods(
    "SELECT strftime(epoch_ms(commit_time + 28800000), '%Y-%m-%d %H:00') AS hour, urlct, COUNT(*) AS page_views "
    "FROM dwd GROUP BY ALL"
)
UNRESOLVED_GPS_COUNTS_SQL = _with_ods(
    "SELECT longtitude AS lng, latitude AS lat, COUNT(*) AS points FROM ods "
    f"WHERE NOT regexp_matches(province, '{_JAVA_NON_SPACE}') GROUP BY ALL"
)
SESSION_WINDOWS_SQL = _with_ods(
    "SELECT cookieid, MIN(commit_time) AS session_start, MAX(commit_time) AS session_end, COUNT(*) AS events FROM ("
    "SELECT cookieid, commit_time, SUM(CASE WHEN gap IS NULL OR gap > 1800000 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY cookieid ORDER BY commit_time ROWS UNBOUNDED PRECEDING) AS session FROM ("
    "SELECT cookieid, commit_time, commit_time - lag(commit_time) OVER (PARTITION BY cookieid ORDER BY commit_time) AS gap "
    "FROM ods WHERE cookieid IS NOT NULL)) GROUP BY cookieid, session"
)
LINE_DEDUP_SQL = """
SELECT value, MIN(log_day) AS log_day, COUNT(*) AS copies FROM event_log_lines GROUP BY value
"""
LOG_TEXT_SCAN_SQL = """
SELECT log_day, value FROM event_log_lines
"""
AREA_JDBC_SCAN_SQL = """
SELECT lng, lat, province, city, district FROM area_points WHERE lng IS NOT NULL AND lat IS NOT NULL
"""


def _title_keywords_lexicon_sql() -> str:
    from wharf.plans import text as _text

    return _with_ods(
        "SELECT DISTINCT ef.title, array_to_string(list_filter(regexp_extract_all(ef.title, "
        f"{_text._FMM_PATTERN_SQL}), lambda t: length(t) > 1 AND NOT list_contains(sl.stops, t)), ' ') AS title_kwds "
        "FROM event_fields ef, stop_list sl WHERE ef.title IS NOT NULL"
    )


TITLE_KEYWORDS_LEXICON_SQL = _title_keywords_lexicon_sql()
KEYWORD_COOCCURRENCE_SQL = _with_ods(
    "SELECT w[i] AS word_a, w[j] AS word_b, COUNT(*) AS titles FROM ("
    "SELECT list_sort(list_distinct(string_split(title_kwds, ' '))) AS w FROM ods "
    "WHERE eventType = 'pg_view' AND title_kwds IS NOT NULL AND title_kwds <> '') t, "
    "range(1, len(w) + 1) a(i), range(1, len(w) + 1) b(j) WHERE i < j "
    "GROUP BY ALL ORDER BY titles DESC, word_a, word_b LIMIT 100"
)
TRAFFIC_DETAIL_UTC_SQL = TRAFFIC_DETAIL_SQL.replace(
    "strftime(epoch_ms(c.commit_time + 28800000), '%Y-%m-%d') AS dateStr",
    "strftime(epoch_ms(c.commit_time), '%Y-%m-%d') AS dateStr",
)
