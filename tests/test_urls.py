from wharf.operators import urls


def test_longest_prefix(spark):
    rules = spark.createDataFrame(
        [("/a", "X"), ("/a/b", "Y"), ("/a/b", "Z"), ("/n", None), (None, "bad"), ("/p%_", "P"), ("/a", "X")],
        "prefix string, ct string",
    )
    d = urls.rule_dictionary(rules)
    assert sorted(tuple(r) for r in d.collect()) == [("/a", "X"), ("/a/b", "Z"), ("/n", None), ("/p%_", "P")]
    views = spark.createDataFrame([(u,) for u in ["/a/b/1", "/a/c", "/A", "", "/n/1", "/p%_x", "/pxyz"]], "url string")
    got = {r.url: r.urlct for r in urls.categorise(views, "url", d).collect()}
    assert got == {"/a/b/1": "Z", "/a/c": "X", "/A": "其他", "": "其他", "/n/1": "其他", "/p%_x": "P", "/pxyz": "其他"}


def test_coverage_lists_every_rule(spark):
    rules = spark.createDataFrame([("/a", "X"), ("/a/b", "Y"), ("/q", "Q")], "prefix string, ct string")
    views = spark.createDataFrame([("/a/b/1",), ("/a/b/1",), ("/a/c",)], "url string")
    got = {r.prefix: r.page_views for r in urls.rule_coverage(views, urls.rule_dictionary(rules)).collect()}
    assert got == {"/a": 1, "/a/b": 2, "/q": 0}


def test_join_path_matches_length_joins(spark, medium):
    """Rule tables past the prefix-length bound take the join path; categories must not change."""

    from wharf.plans import traffic, warehouse

    views = traffic.page_views(warehouse._ods(spark, medium)).select("url")
    rules = traffic.load_rules(spark, medium)
    a = sorted(tuple(r) for r in urls.categorise(views, "url", rules).collect())
    b = sorted(tuple(r) for r in urls.categorise(views, "url", rules, max_lengths=1).collect())
    assert a == b and len(a) == views.count()
    empty = spark.createDataFrame([("", "E"), ("/a", "A")], "prefix string, ct string")
    small = spark.createDataFrame([("/a/1",), ("x",), ("",)], "url string")
    got = {r.url: r.urlct for r in urls.categorise(small, "url", urls.rule_dictionary(empty), max_lengths=1).collect()}
    assert got == {"/a/1": "A", "x": "E", "": "E"}
