from wharf.operators import dump

# A made-up dump line in the shape of the area dump.
SAMPLE = ("INSERT INTO `areas` VALUES (77001002, '云溪镇', 77001, '云溪', 4, 1, 111.5, 22.25, "
          "111.75, 22.5, 111.625, 22.375);")


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_insert_line(spark):
    names = ("insert into t VALUES (1, 'a, b', 0, 's', 1, 0, NULL, 'x', 1, 2, '123.a5', '1');"
             " ", "  INSERT INTO t VALUES (2, 'Xi\\'an', 1, '', 2, 0, 1, 2, 3, 4, 5, 6);",
             "INSERT INTO t VALUES (3, 'Xi''an', 1, '', 2, 0, 1, 2, 3, 4, 5, 6);")
    rows = dump.area_rows(lines(spark, [SAMPLE, *names, "-- comment", "", "CREATE TABLE x (", "INSERT INTO t VALUES (1, 2);"])).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        (1, "a, b", 0, 1, None, 1.0),
        (2, "Xi'an", 1, 2, 5.0, 6.0),
        (3, "Xi'an", 1, 2, 5.0, 6.0),
        (77001002, "云溪镇", 77001, 4, 111.625, 22.375),
    ]


def test_odd_values_keep_the_line(spark):
    # made-up lines: empty values, a very long name, a level beyond 32 bits
    long = "名" * 100_000
    values = [
        "INSERT INTO t VALUES (1, '', 0, , 1, 0, , , , , , 6);",
        f"INSERT INTO t VALUES (2, '{long}', 0, 's', 123456789012, 0, 1, 2, 3, 4, 5, 6);",
        "INSERT INTO t VALUES (, 'x', 0, 's', 1, 0, 1, 2, 3, 4, 5, );",
    ]
    got = [tuple(r) for r in dump.area_rows(lines(spark, values)).collect()]
    assert got == [(1, "", 0, 1, None, 6.0), (2, long, 0, None, 5.0, 6.0), (None, "x", 0, 1, 5.0, None)]


def test_statement_kinds_match_ingest(spark, medium):
    df = spark.read.parquet(f"{medium}/area_dump_lines.parquet")
    kinds = {r.kind: r.lines for r in dump.statement_kinds(df).collect()}
    assert sum(kinds.values()) == df.count()
    assert kinds["insert"] == dump.area_rows(df).count()


def test_hierarchy_with_cycle_and_orphan(spark):
    areas = spark.createDataFrame(
        [(1, "P", 0, 1), (2, "C", 1, 2), (3, "D", 2, 3), (4, "T", 3, 4), (5, "X", 6, 3), (6, "Y", 5, 2), (7, "O", 99, 3)],
        "id long, name string, parent_id long, level int",
    ).selectExpr("id", "name", "parent_id", "level", "cast(null as double) lng", "cast(null as double) lat")
    got = {r.id: (r.root_id, r.depth, r.path, r.complete) for r in dump.hierarchy_paths(areas).collect()}
    assert got[4] == (1, 3, "P/C/D/T", True)
    assert got[1] == (1, 0, "P", True)
    assert got[5] == (6, 1, "Y/X", False)
    assert got[7] == (7, 0, "O", False)
    assert [r.id for r in dump.orphans(areas).collect()] == [7]


def test_long_chain_converges(spark):
    # a made-up chain of 21 areas, each the parent of the next
    rows = [(i, f"n{i}", i - 1 if i > 1 else 0, min(i, 4)) for i in range(1, 22)]
    areas = spark.createDataFrame(rows, "id long, name string, parent_id long, level int").selectExpr(
        "id", "name", "parent_id", "level", "cast(null as double) lng", "cast(null as double) lat"
    )
    got = {r.id: (r.root_id, r.depth, r.complete) for r in dump.hierarchy_paths(areas).collect()}
    assert all(got[i] == (1, i - 1, True) for i in range(1, 22))
    assert got_path(spark, areas, 21) == "/".join(f"n{i}" for i in range(1, 22))


def got_path(spark, areas, area_id):
    return [r.path for r in dump.hierarchy_paths(areas).filter(f"id = {area_id}").collect()][0]
