"""Area reference data: geohash dictionaries, the area SQL dump and nearest-area lookup.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators import dump, geo, nearest, zones
from wharf.plans import ingest
from wharf.plans.versions import VersionedTable
from wharf.plans.workspace import fresh_dir
from wharf.sources import tables as T

DICTIONARY_SCHEMA = "geo string, province string, city string, district string"
NEAREST_LIMIT_KM = 50.0


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.AREA_POINTS)


def build_area_dictionary(points: DataFrame, path: str) -> DataFrame:
    """Build the geohash-5 area dictionary from ``points`` and overwrite the folder ``path``.

    Overwriting (not appending) makes reruns replace the previous build.
    """
    geo.area_dictionary(points).write.mode("overwrite").parquet(path)
    return points.sparkSession.read.schema(DICTIONARY_SCHEMA).parquet(path)


def area_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geohash-5 keyed area dictionary, written to (and read back from) its Parquet folder."""
    return build_area_dictionary(_points(spark, tables_dir), fresh_dir(spark, "area_dict"))


def area_dictionary_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the area dictionary twice into one folder; the folder holds one build."""
    path = fresh_dir(spark, "area_dict")
    build_area_dictionary(_points(spark, tables_dir), path)
    return build_area_dictionary(_points(spark, tables_dir), path)


def area_dictionary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geohash-5 cells mapped to more than one place."""
    return geo.area_conflicts(geo.area_dictionary(_points(spark, tables_dir)))


def biz_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business districts reduced to one entry per geohash-6 key."""
    return geo.biz_dictionary(T.read_table(spark, tables_dir, T.BIZ_DISTRICTS))


def geohash_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid area points keyed by geohash-5 and geohash-6 cells."""
    return geo.geohash_cells(_points(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of the area dictionary in (geo, province, city, district) order; printed untruncated."""
    ordered = geo.area_dictionary(_points(spark, tables_dir)).orderBy("geo", "province", "city", "district").limit(n)
    ordered.show(n, truncate=False)
    return ordered


def unresolved_gps_nearest_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest area point within 50 km for each distinct unresolved coordinate.

    Candidates are the area dictionary's points: valid coordinates, names with NULL as "".
    """
    dims = ingest.load_dimensions(spark, tables_dir)
    ods = ingest.ods_events(ingest.read_lines(spark, tables_dir), dims)
    return nearest_areas(spark, tables_dir, geo.unresolved_points(ods).distinct())


def nearest_areas(spark: SparkSession, tables_dir: str, points: DataFrame) -> DataFrame:
    """Nearest area point within 50 km of each of the distinct ``points`` (``lng, lat``)."""
    valid = _points(spark, tables_dir).filter(geo.in_coordinate_range(F.col("lat"), F.col("lng")))
    named = valid.select("lng", "lat", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in geo.NAMES])
    return nearest.nearest_within(points, named, NEAREST_LIMIT_KM)


def biz_district_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones where many visitors gather but the business-district dictionary has no entry."""
    dims = ingest.load_dimensions(spark, tables_dir)
    events = ingest.placed_events(ingest.read_lines(spark, tables_dir), dims)
    return zones.new_zones(events.select("cookieid", "longtitude", "latitude"), dims.biz, dims.area)


def ods_geo_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ODS, locate its unresolved coordinates at the nearest area, and bring those places back."""
    table = VersionedTable(spark, fresh_dir(spark, "backfill"))
    table.replace(ingest.ods_events(ingest.read_lines(spark, tables_dir), ingest.load_dimensions(spark, tables_dir)))
    points = geo.unresolved_points(table.read()).distinct()
    ingest.fill_places(table, nearest_areas(spark, tables_dir, points))
    return table.read()


# ---------------------------------------------------------------- dump


def _dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_spread(spark, tables_dir, T.AREA_DUMP_LINES)


def _areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.distinct_areas(dump.area_rows(_dump_lines(spark, tables_dir)))


def area_dump_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed areas from the INSERT lines of the dump."""
    return dump.area_rows(_dump_lines(spark, tables_dir))


def area_dump_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines counted per kind (blank, comment, insert, other)."""
    return dump.statement_kinds(_dump_lines(spark, tables_dir))


def dump_number_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coordinate texts of the dump and the numbers they hold."""
    return dump.coordinate_texts(_dump_lines(spark, tables_dir))


def area_hierarchy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's ancestor chain: root, depth, name path and completeness."""
    return dump.hierarchy_paths(_areas(spark, tables_dir))


def area_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas whose parent is missing from the dump."""
    return dump.orphans(_areas(spark, tables_dir))


def area_level_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of the dump whose level does not follow their parent's (an audit of the hierarchy)."""
    return dump.level_mismatches(_areas(spark, tables_dir))


def area_dictionary_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geohash-5 dictionary of districts and townships named by their ancestors."""
    return dump.dictionary_from_dump(_areas(spark, tables_dir))



# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)


def geohash_sql(lat: str, lng: str, precision: int) -> str:
    """Geohash of (lat, lng) as a DuckDB expression, by the same quantise-and-interleave rule."""
    total = 5 * precision
    lng_bits, lat_bits = (total + 1) // 2, total // 2
    qlng = f"LEAST(CAST(FLOOR(({lng} + 180.0) / 360.0 * {2 ** lng_bits}.0) AS BIGINT), {2 ** lng_bits - 1})"
    qlat = f"LEAST(CAST(FLOOR(({lat} + 90.0) / 180.0 * {2 ** lat_bits}.0) AS BIGINT), {2 ** lat_bits - 1})"
    terms = []
    for n in range(total):
        src, width, idx = (qlng, lng_bits, n // 2) if n % 2 == 0 else (qlat, lat_bits, n // 2)
        terms.append(f"(((({src}) >> {width - 1 - idx}) & 1) << {total - 1 - n})")
    value = " + ".join(terms)
    chars = [
        f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((({value}) >> {5 * (precision - 1 - k)}) & 31) + 1 AS INTEGER), 1)"
        for k in range(precision)
    ]
    return " || ".join(chars)


_VALID_POINTS = "lng IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"

GEOHASH_CELLS_SQL = f"""
SELECT lng, lat, {geohash_sql('lat', 'lng', 5)} AS geo5, {geohash_sql('lat', 'lng', 6)} AS geo6
FROM area_points WHERE {_VALID_POINTS}
"""

AREA_DICTIONARY_SQL = f"""
SELECT {geohash_sql('lat', 'lng', 5)} AS geo,
       COALESCE(province, '') AS province, COALESCE(city, '') AS city, COALESCE(district, '') AS district
FROM area_points WHERE {_VALID_POINTS}
"""

AREA_DICTIONARY_CONFLICTS_SQL = f"""
WITH d AS ({AREA_DICTIONARY_SQL})
SELECT geo, COUNT(DISTINCT (province, city, district)) AS variants,
       MAX((province, city, district))[1] AS province,
       MAX((province, city, district))[2] AS city,
       MAX((province, city, district))[3] AS district
FROM d GROUP BY geo HAVING COUNT(DISTINCT (province, city, district)) >= 2
"""

TABLE_PREVIEW_SQL = f"""
SELECT * FROM ({AREA_DICTIONARY_SQL}) ORDER BY geo, province, city, district LIMIT 10
"""

BIZ_DICTIONARY_SQL = """
SELECT geo,
       MAX((COALESCE(province, ''), COALESCE(city, ''), COALESCE(district, ''), COALESCE(biz, '')))[1] AS province,
       MAX((COALESCE(province, ''), COALESCE(city, ''), COALESCE(district, ''), COALESCE(biz, '')))[2] AS city,
       MAX((COALESCE(province, ''), COALESCE(city, ''), COALESCE(district, ''), COALESCE(biz, '')))[3] AS district,
       MAX((COALESCE(province, ''), COALESCE(city, ''), COALESCE(district, ''), COALESCE(biz, '')))[4] AS biz
FROM biz_districts WHERE geo IS NOT NULL GROUP BY geo
"""

AREA_DUMP_STATEMENTS_SQL = r"""
SELECT CASE
         WHEN NOT regexp_matches(line, '\S') THEN 'blank'
         WHEN regexp_matches(line, '^\s*--') THEN 'comment'
         WHEN regexp_matches(line, '(?i)^\s*INSERT\s+INTO\b') AND regexp_matches(line, '\((.*)\)\s*;?\s*$')
              AND len(regexp_extract_all(regexp_extract(line, '\((.*)\)\s*;?\s*$', 1),
                                         '''(?:[^''\\]|\\.|'''')*''|[^,''\s][^,'']*')) = 12 THEN 'insert'
         ELSE 'other'
       END AS kind,
       COUNT(*) AS lines
FROM area_dump_lines
GROUP BY kind
"""


def _unresolved_points_sql() -> str:
    from wharf.plans import warehouse

    return warehouse._with_ods(
        "SELECT DISTINCT longtitude AS lng, latitude AS lat FROM ods "
        f"WHERE NOT regexp_matches(province, '{warehouse._JAVA_NON_SPACE}')"
    )


_HAVERSINE = (
    "2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(p.lat) - radians(u.lat)) / 2), 2) "
    "+ cos(radians(u.lat)) * cos(radians(p.lat)) * pow(sin((radians(p.lng) - radians(u.lng)) / 2), 2))))"
)

UNRESOLVED_GPS_NEAREST_AREA_SQL = f"""
WITH u AS ({_unresolved_points_sql()}),
p AS (SELECT lng, lat, COALESCE(province, '') AS province, COALESCE(city, '') AS city,
             COALESCE(district, '') AS district FROM area_points WHERE {_VALID_POINTS}),
near AS (
  SELECT u.lng, u.lat, MIN(({_HAVERSINE}, p.province, p.city, p.district)) AS b
  FROM u, p WHERE {_HAVERSINE} <= 50.0 GROUP BY u.lng, u.lat
)
SELECT u.lng, u.lat, near.b[2] AS province, near.b[3] AS city, near.b[4] AS district, near.b[1] AS distance_km
FROM u LEFT JOIN near ON near.lng = u.lng AND near.lat = u.lat
"""

_DUMP_VALUE = r"""'(?:[^'\\]|\\.|'')*'|[^,'\s][^,']*"""
_DUMP_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _unquoted(v: str) -> str:
    return f"regexp_replace({v}, '^''(.*)''$', '\\1')"


def _dump_int(v: str) -> str:
    u = _unquoted(v)
    return (
        f"CASE WHEN regexp_matches({u}, '^[+-]?[0-9]+$') THEN TRY_CAST({u} AS BIGINT) "
        f"WHEN regexp_matches({u}, '{_DUMP_DECIMAL}') THEN TRY_CAST(trunc(TRY_CAST({u} AS DOUBLE)) AS BIGINT) END"
    )


def _dump_double(v: str) -> str:
    u = _unquoted(v)
    return f"CASE WHEN regexp_matches({u}, '{_DUMP_DECIMAL}') THEN TRY_CAST({u} AS DOUBLE) END"


_DUMP_INSERTS = (
    "SELECT list_transform(regexp_extract_all(regexp_extract(line, '\\((.*)\\)\\s*;?\\s*$', 1), "
    f"'{_DUMP_VALUE.replace(chr(39), chr(39) * 2)}'), lambda v: trim(v)) AS vals FROM area_dump_lines "
    "WHERE regexp_matches(line, '(?i)^\\s*INSERT\\s+INTO\\b') AND regexp_matches(line, '\\((.*)\\)\\s*;?\\s*$')"
)

AREA_DUMP_INGEST_SQL = f"""
SELECT {_dump_int('vals[1]')} AS id,
       CASE WHEN vals[2] <> 'NULL' THEN regexp_replace({_unquoted('vals[2]')}, '\\\\''|''''', '''', 'g') END AS name,
       {_dump_int('vals[3]')} AS parent_id,
       CAST({_dump_int('vals[5]')} AS INTEGER) AS level,
       {_dump_double('vals[11]')} AS lng,
       {_dump_double('vals[12]')} AS lat
FROM ({_DUMP_INSERTS}) WHERE len(vals) = 12
"""

DUMP_NUMBER_PARSE_SQL = f"""
SELECT raw, {_dump_double('raw')} AS value
FROM (SELECT DISTINCT unnest(vals[7:12]) AS raw FROM ({_DUMP_INSERTS}) WHERE len(vals) = 12)
"""

_DISTINCT_AREAS = f"""
SELECT id, arg_max(struct_pack(name := name, parent_id := parent_id, level := level),
                   (name IS NOT NULL, COALESCE(name, ''), parent_id IS NOT NULL, COALESCE(parent_id, 0),
                    level IS NOT NULL, COALESCE(level, 0), lng IS NOT NULL, COALESCE(lng, 0), lat IS NOT NULL,
                    COALESCE(lat, 0))) AS a
FROM ({AREA_DUMP_INGEST_SQL}) WHERE id IS NOT NULL GROUP BY id
"""

AREA_ORPHANS_SQL = f"""
WITH areas AS (SELECT id, a.name AS name, a.parent_id AS parent_id, a.level AS level FROM ({_DISTINCT_AREAS}))
SELECT id, name, parent_id, level FROM areas
WHERE parent_id IS NOT NULL AND parent_id <> 0 AND parent_id NOT IN (SELECT id FROM areas)
"""

_ANCESTOR_WALK = f"""
WITH RECURSIVE areas AS (
  SELECT id, a.name AS name, a.parent_id AS parent_id, a.level AS level FROM ({_DISTINCT_AREAS})
),
walk AS (
  SELECT id, id AS cur, 0 AS depth, [id] AS seen, name, level, parent_id FROM areas
  UNION ALL
  SELECT w.id, a.id, w.depth + 1, list_append(w.seen, a.id), a.name, a.level, a.parent_id
  FROM walk w JOIN areas a ON a.id = w.parent_id WHERE NOT list_contains(w.seen, a.id)
)
"""

AREA_HIERARCHY_PATHS_SQL = _ANCESTOR_WALK + """
SELECT id, arg_max(cur, depth) AS root_id, CAST(MAX(depth) AS INTEGER) AS depth,
       string_agg(COALESCE(name, ''), '/' ORDER BY depth DESC) AS path,
       COALESCE(arg_max(parent_id, depth) = 0, false) AS complete
FROM walk GROUP BY id
"""

AREA_DICTIONARY_FROM_DUMP_SQL = _ANCESTOR_WALK + f"""
, named AS (
  SELECT id, COALESCE(arg_min(name, depth) FILTER (WHERE level = 1), '') AS province,
         COALESCE(arg_min(name, depth) FILTER (WHERE level = 2), '') AS city,
         COALESCE(arg_min(name, depth) FILTER (WHERE level = 3), '') AS district
  FROM walk GROUP BY id
),
placed AS (
  SELECT id, a.lng AS lng, a.lat AS lat FROM (
    SELECT id, arg_max(struct_pack(level := level, lng := lng, lat := lat),
                       (name IS NOT NULL, COALESCE(name, ''), parent_id IS NOT NULL, COALESCE(parent_id, 0),
                        level IS NOT NULL, COALESCE(level, 0), lng IS NOT NULL, COALESCE(lng, 0), lat IS NOT NULL,
                        COALESCE(lat, 0))) AS a
    FROM ({AREA_DUMP_INGEST_SQL}) WHERE id IS NOT NULL GROUP BY id)
  WHERE a.level IN (3, 4) AND a.lng IS NOT NULL AND a.lat IS NOT NULL AND NOT isnan(a.lat) AND NOT isnan(a.lng)
    AND a.lat BETWEEN -90 AND 90 AND a.lng BETWEEN -180 AND 180
)
SELECT p.id, {geohash_sql('p.lat', 'p.lng', 5)} AS geo, n.province, n.city, n.district
FROM placed p JOIN named n USING (id)
"""

AREA_LEVEL_MISMATCHES_SQL = f"""
WITH areas AS (SELECT id, a.name AS name, a.parent_id AS parent_id, a.level AS level FROM ({_DISTINCT_AREAS}))
SELECT c.id, c.name, c.level, c.parent_id, p.level AS parent_level
FROM areas c JOIN areas p ON p.id = c.parent_id
WHERE NOT COALESCE(c.level = p.level + 1, false)
"""
