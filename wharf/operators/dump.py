"""Administrative areas loaded from lines of a SQL dump.

An area row comes from a line that, after leading white space, starts with
``INSERT INTO`` (any case) and holds one parenthesised list of 12 values.
Values split at commas outside single quotes; quotes are removed and ``\\'``
and ``''`` inside names become ``'``.  Value 0 is the id, 1 the name, 2 the
parent id, 4 the level and 10/11 the last longitude/latitude pair.

Parsing is regular-expression work per line; the hierarchy walk is an
iterative join that doubles the covered chain each round, so its cost grows
with log(depth), not depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.geohash import geohash, in_coordinate_range
from wharf.functions.numbers import decimal_or_null, integer_or_null, unquote
from wharf.plans.workspace import materialize

VALUE_COUNT = 12
# A comma and the value after it: a quoted string (with \' or '' escapes), bare text or nothing.
# Possessive repeats keep the matcher's stack flat for names of any length.
_VALUE = r"(?s),\s*+('(?:[^'\\]|\\.|'')*+'|[^,']*+)"
_INSERT = r"(?i)^\s*INSERT\s+INTO\b"
_LIST = r"(?s)\((.*)\)\s*;?\s*$"


def _values(line: Column) -> Column:
    body = F.regexp_extract(line, _LIST, 1)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_VALUE), 1), lambda v: F.trim(v))


def _unescape(text: Column) -> Column:
    """Unquote, then turn each escaped quote (backslash-quote or doubled quote) into one quote.

    One left-to-right pass, so an escape produced by undoing another is never undone again.
    """
    return F.regexp_replace(unquote(text), r"\\'|''", "'")


def insert_values(lines: DataFrame) -> DataFrame:
    """Lines that are 12-value INSERT statements, with their raw values (``vals``)."""
    candidates = lines.filter(F.col("line").rlike(_INSERT) & F.col("line").rlike(_LIST))
    with_vals = candidates.select("line", _values(F.col("line")).alias("vals"))
    return with_vals.filter(F.size("vals") == VALUE_COUNT)


def _number_value(raw: Column) -> Column:
    return decimal_or_null(unquote(raw))


def _integer_value(raw: Column) -> Column:
    return integer_or_null(unquote(raw))


def area_rows(lines: DataFrame) -> DataFrame:
    """Typed areas: ``id, name, parent_id, level, lng, lat``; repeated statements repeat rows."""
    v = F.col("vals")
    return insert_values(lines).select(
        _integer_value(F.get(v, 0)).alias("id"),
        F.when(F.get(v, 1) != "NULL", _unescape(F.get(v, 1))).alias("name"),
        _integer_value(F.get(v, 2)).alias("parent_id"),
        _integer_value(F.get(v, 4)).try_cast("int").alias("level"),
        _number_value(F.get(v, 10)).alias("lng"),
        _number_value(F.get(v, 11)).alias("lat"),
    )


def statement_kinds(lines: DataFrame) -> DataFrame:
    """Lines per kind: blank, comment, insert (yields an area row) or other."""
    line = F.col("line")
    vals = F.when(line.rlike(_INSERT) & line.rlike(_LIST), F.size(_values(line)))
    kind = (
        F.when(~line.rlike(r"\S"), F.lit("blank"))
        .when(line.rlike(r"^\s*--"), F.lit("comment"))
        .when(F.coalesce(vals == VALUE_COUNT, F.lit(False)), F.lit("insert"))
        .otherwise(F.lit("other"))
    )
    return lines.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("lines"))


def coordinate_texts(lines: DataFrame) -> DataFrame:
    """Distinct raw texts of values 6..11 and the number each holds (NULL if not a decimal number)."""
    raws = insert_values(lines).select(F.explode(F.slice(F.col("vals"), 7, 6)).alias("raw")).distinct()
    return raws.select("raw", _number_value(F.col("raw")).alias("value"))


def distinct_areas(areas: DataFrame) -> DataFrame:
    """One row per non-NULL id: the greatest (name, parent_id, level, lng, lat) tuple, NULL lowest."""
    tup = F.struct("name", "parent_id", "level", "lng", "lat")
    best = areas.filter(F.col("id").isNotNull()).groupBy("id").agg(F.max(tup).alias("t"))
    return best.select("id", *[F.col("t")[c].alias(c) for c in ["name", "parent_id", "level", "lng", "lat"]])


def orphans(areas: DataFrame) -> DataFrame:
    """Areas whose parent id is neither 0 nor NULL and matches no area."""
    ids = areas.select(F.col("id").alias("parent_id"))
    candidates = areas.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != 0))
    return candidates.join(ids, "parent_id", "left_anti").select("id", "name", "parent_id", "level")


def level_mismatches(areas: DataFrame) -> DataFrame:
    """Areas whose parent exists but whose level is not the parent's level + 1."""
    parents = areas.select(F.col("id").alias("parent_id"), F.col("level").alias("parent_level"))
    joined = areas.join(parents, "parent_id")
    bad = ~F.coalesce(F.col("level") == F.col("parent_level") + 1, F.lit(False))
    return joined.filter(bad).select("id", "name", "level", "parent_id", "parent_level")


_CHAIN_TYPE = "array<struct<id:bigint,name:string,level:int,parent_id:bigint>>"


def ancestor_chains(areas: DataFrame) -> DataFrame:
    """Each area's chain of ancestors, following parent links while the parent exists.

    Returns ``id`` and ``chain``: an array of ``struct(id, name, level, parent_id)``
    from the area itself up to its root, stopping before a repeated id.

    Pointer doubling: every row keeps the chain it has covered; each round
    joins the chain of its top's parent and appends it (cut before the first
    id already covered), so the covered length doubles per round.  A chain is
    complete when its top has no parent, when it was cut, or when a complete
    chain was appended.  Complete chains are set aside and only looked up, so
    they do not all meet at the missing parent of their roots.  Each round is
    written to the shared folder, which cuts lineage.
    """
    node = F.struct("id", "name", "level", "parent_id")
    parents = areas.select(F.col("id").alias("_tid"))
    chains = areas.join(parents, F.col("parent_id") == F.col("_tid"), "left").select(
        "id", F.array(node).cast(_CHAIN_TYPE).alias("chain"), F.col("_tid").isNull().alias("complete")
    )
    latest = materialize(chains, "chains")
    complete = latest.filter("complete")
    while not latest.filter("NOT complete").isEmpty():
        growing = latest.filter("NOT complete")
        tops = complete.unionByName(growing).select(
            F.col("id").alias("_tid"), F.col("chain").alias("_tchain"), F.col("complete").alias("_tcomplete")
        )
        joined = growing.select("id", "chain").join(tops, F.element_at(F.col("chain"), -1)["parent_id"] == F.col("_tid"))
        seen = F.transform(F.col("chain"), lambda x: x["id"])
        repeat_at = F.array_position(F.transform(F.col("_tchain"), lambda x: F.array_contains(seen, x["id"])), F.lit(True))
        appended = F.when(repeat_at > 0, F.slice(F.col("_tchain"), 1, (repeat_at - 1).cast("int"))).otherwise(F.col("_tchain"))
        whole = F.size("chain") + F.size("_tchain")
        grown = joined.select("id", F.concat(F.col("chain"), appended).alias("chain"), "_tcomplete", whole.alias("_whole"))
        was_cut = F.size("chain") < F.col("_whole")
        latest = materialize(grown.select("id", "chain", (F.col("_tcomplete") | was_cut).alias("complete")), "chains")
        complete = complete.unionByName(latest.filter("complete"))
    return complete.select("id", "chain")


def hierarchy_paths(areas: DataFrame) -> DataFrame:
    """Per area: root id, depth (steps), '/'-joined names from root down, and completeness."""
    chains = ancestor_chains(areas)
    root = F.element_at(F.col("chain"), -1)
    names = F.array_join(F.reverse(F.transform(F.col("chain"), lambda x: F.coalesce(x["name"], F.lit("")))), "/")
    return chains.select(
        "id",
        root["id"].alias("root_id"),
        (F.size("chain") - 1).cast("int").alias("depth"),
        names.alias("path"),
        F.coalesce(root["parent_id"] == 0, F.lit(False)).alias("complete"),
    )


def dictionary_from_dump(areas: DataFrame) -> DataFrame:
    """Geohash-5 dictionary of level 3 and 4 areas, named by the nearest ancestors at levels 1-3.

    The area itself counts as its own ancestor; a level with no ancestor gives "".
    """
    placed = areas.filter(F.col("level").isin(3, 4) & in_coordinate_range(F.col("lat"), F.col("lng")))
    chains = ancestor_chains(areas)

    def name_at(level: int) -> Column:
        hit = F.filter(F.col("chain"), lambda x: x["level"] == level)
        return F.coalesce(F.get(hit, 0)["name"], F.lit(""))

    named = placed.select("id", "lng", "lat").join(chains, "id")
    return named.select(
        "id",
        geohash(F.col("lat"), F.col("lng"), 5).alias("geo"),
        name_at(1).alias("province"),
        name_at(2).alias("city"),
        name_at(3).alias("district"),
    )
