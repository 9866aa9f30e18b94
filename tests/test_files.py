from wharf.plans.workspace import fresh_dir
from wharf.plans import warehouse
from wharf.sources import files, logs


def test_url_rules_csv_round_trip(spark, small):
    rules = spark.read.parquet(f"{small}/url_rules.parquet")
    path = fresh_dir(spark, "rules-csv")
    files.write_url_rules_csv(rules, path)
    back = files.read_url_rules_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rules.collect()), key=repr)


def test_word_and_dump_files(spark, small):
    words = spark.read.parquet(f"{small}/stop_words.parquet")
    path = fresh_dir(spark, "words")
    words.coalesce(1).write.text(path)
    assert sorted(r.word for r in files.read_word_file(spark, path).collect()) == sorted(r.word for r in words.collect())
    dump = spark.read.parquet(f"{small}/area_dump_lines.parquet")
    dpath = fresh_dir(spark, "dump")
    dump.coalesce(1).write.text(dpath)
    assert files.read_dump_file(spark, dpath).count() == dump.count()


def test_log_lines_carry_their_file(spark, small):
    lines = spark.read.parquet(f"{small}/event_log_lines.parquet")
    root = fresh_dir(spark, "logs")
    logs.write_log_folders(lines, root, compression="gzip")
    back = files.read_log_lines(spark, root)
    assert back.count() == lines.count()
    assert all(r.source_file.endswith(".gz") and f"log_day={r.log_day}/" in r.source_file for r in back.limit(50).collect())


def test_rules_survive_a_csv_file(spark, tmp_path):
    values = [None, "", " a ", "a,b", 'say "x"', "back\\slash", "two\nlines", "cr\r\nlf", "#", "\\", '"', "NULL", "\\N", "\\\\N", "\\N "]
    rules = spark.createDataFrame([(a, b) for a in values for b in values] * 2, "prefix string, ct string")
    files.write_url_rules_csv(rules, str(tmp_path / "rules"))
    back = files.read_url_rules_csv(spark, str(tmp_path / "rules"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rules.collect()))


def test_categories_from_a_csv_file(spark, small):
    rows = warehouse.url_category_csv_scan(spark, small).collect()
    assert sorted((r.url, r.urlct) for r in rows) == sorted(map(tuple, warehouse.url_category(spark, small).collect()))
    assert all(r.prefix is None or r.url.startswith(r.prefix) for r in rows)
