import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wharf.operators.topk import top_k, top_k_per_group
from wharf.sources.tables import spread_over_cores


def test_two_pass_top_k_equals_window_rank(spark):
    rng = random.Random(11)
    # made-up counts; group "hot" holds most rows, with many ties
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}", f"k{i}", rng.randint(0, 30)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, k string, n long")
    order = [F.col("n").desc(), F.col("k").asc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 10, ["k"], buckets=16).select("g", "rank", "k", "n").collect())
    w = Window.partitionBy("g").orderBy(*order)
    expect = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(w)).filter("rank <= 10").select("g", "rank", "k", "n").collect())
    assert got == expect
    flat = sorted(tuple(r) for r in top_k(df, order, 5).select("rank", "k", "n").collect())
    best = sorted(rows, key=lambda r: (-r[2], r[1]))[:5]
    assert flat == [(i + 1, k, n) for i, (_, k, n) in enumerate(best)]


def test_spread_only_when_too_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    many = spark.range(100).repartition(cores * 3)
    assert spread_over_cores(few).rdd.getNumPartitions() == 2 * cores
    assert spread_over_cores(many).rdd.getNumPartitions() == cores * 3
