"""Queries compared with their reference SQL run in DuckDB over the same tables."""

import math

import duckdb
import pytest

from wharf.plans import areas, text, warehouse
from wharf.sources import tables as T

CASES = [
    (warehouse.row_frequency, warehouse.ROW_FREQUENCY_SQL),
    (warehouse.stop_word_set, warehouse.STOP_WORD_SET_SQL),
    (warehouse.url_rule_dictionary, warehouse.URL_RULE_DICTIONARY_SQL),
    (warehouse.table_row_count, warehouse.TABLE_ROW_COUNT_SQL),
    (areas.geohash_cells, areas.GEOHASH_CELLS_SQL),
    (areas.area_dictionary, areas.AREA_DICTIONARY_SQL),
    (areas.area_dictionary_conflicts, areas.AREA_DICTIONARY_CONFLICTS_SQL),
    (areas.table_preview, areas.TABLE_PREVIEW_SQL),
    (areas.biz_dictionary, areas.BIZ_DICTIONARY_SQL),
    (areas.area_dump_statements, areas.AREA_DUMP_STATEMENTS_SQL),
    (warehouse.reject_summary_daily, warehouse.REJECT_SUMMARY_DAILY_SQL),
    (warehouse.event_type_daily_counts, warehouse.EVENT_TYPE_DAILY_COUNTS_SQL),
    (warehouse.daily_active_cookies, warehouse.DAILY_ACTIVE_COOKIES_SQL),
    (warehouse.device_mix_daily, warehouse.DEVICE_MIX_DAILY_SQL),
    (warehouse.late_event_report, warehouse.LATE_EVENT_REPORT_SQL),
    (warehouse.geo_resolution_rate, warehouse.GEO_RESOLUTION_RATE_SQL),
    (warehouse.daily_traffic_by_category, warehouse.DAILY_TRAFFIC_BY_CATEGORY_SQL),
    (warehouse.daily_page_views_by_province, warehouse.DAILY_PAGE_VIEWS_BY_PROVINCE_SQL),
    (warehouse.daily_traffic_by_biz_district, warehouse.DAILY_TRAFFIC_BY_BIZ_DISTRICT_SQL),
    (warehouse.channel_daily_traffic, warehouse.CHANNEL_DAILY_TRAFFIC_SQL),
    (warehouse.page_view_filter, warehouse.PAGE_VIEW_FILTER_SQL),
    (warehouse.url_category, warehouse.URL_CATEGORY_SQL),
    (warehouse.url_rule_coverage, warehouse.URL_RULE_COVERAGE_SQL),
    (warehouse.unresolved_gps, warehouse.UNRESOLVED_GPS_SQL),
    (warehouse.session_summary, warehouse.SESSION_SUMMARY_SQL),
    (warehouse.hot_cookie_report, warehouse.HOT_COOKIE_REPORT_SQL),
    (warehouse.event_date, warehouse.EVENT_DATE_SQL),
    (warehouse.identity_filter, warehouse.IDENTITY_FILTER_SQL),
    (warehouse.unresolved_gps_cells, warehouse.UNRESOLVED_GPS_CELLS_SQL),
    (warehouse.top_urls_per_category_day, warehouse.TOP_URLS_PER_CATEGORY_DAY_SQL),
    (warehouse.title_keywords, warehouse.TITLE_KEYWORDS_SQL),
    (warehouse.keyword_trends_daily, warehouse.KEYWORD_TRENDS_DAILY_SQL),
    (warehouse.title_keywords_by_category, warehouse.TITLE_KEYWORDS_BY_CATEGORY_SQL),
    (warehouse.cookie_retention_cohorts, warehouse.COOKIE_RETENTION_COHORTS_SQL),
    (warehouse.event_log_rejects, warehouse.EVENT_LOG_REJECTS_SQL),
    (warehouse.geo_biz_lookup, warehouse.GEO_BIZ_LOOKUP_SQL),
    (warehouse.geo_area_lookup, warehouse.GEO_AREA_LOOKUP_SQL),
    (warehouse.geo_enrich, warehouse.GEO_ENRICH_SQL),
    (areas.unresolved_gps_nearest_area, areas.UNRESOLVED_GPS_NEAREST_AREA_SQL),
    (areas.area_dump_ingest, areas.AREA_DUMP_INGEST_SQL),
    (areas.dump_number_parse, areas.DUMP_NUMBER_PARSE_SQL),
    (areas.area_orphans, areas.AREA_ORPHANS_SQL),
    (warehouse.traffic_detail, warehouse.TRAFFIC_DETAIL_SQL),
    (text.document_word_tokens, text.DOCUMENT_WORD_TOKENS_SQL),
    (text.word_count, text.WORD_COUNT_REFERENCE_SQL),
    (text.word_count_sql, text.WORD_COUNT_REFERENCE_SQL),
    (text.document_sentences, text.DOCUMENT_SENTENCES_SQL),
    (warehouse.title_keywords_lexicon, warehouse.TITLE_KEYWORDS_LEXICON_SQL),
    (warehouse.keyword_cooccurrence, warehouse.KEYWORD_COOCCURRENCE_SQL),
    (areas.area_hierarchy_paths, areas.AREA_HIERARCHY_PATHS_SQL),
    (areas.area_dictionary_from_dump, areas.AREA_DICTIONARY_FROM_DUMP_SQL),
    (areas.area_level_mismatches, areas.AREA_LEVEL_MISMATCHES_SQL),
    (warehouse.traffic_detail_utc, warehouse.TRAFFIC_DETAIL_UTC_SQL),
]


def norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for name in T.INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{T.table_path(folder, name)}')")
    expect = sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((norm(tuple(r)) for r in query(spark, folder).collect()), key=repr)
    assert got == expect
