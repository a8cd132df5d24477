"""The bucketed neighbour and prefix helpers equal a plain per-series window, also
when one series holds most rows and spans many buckets. Rows are made up."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from weatherwire.operators.scan import PART, cut, equal_runs, prefix_aggregate, with_neighbors


def _rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.7 else rnd.randint(2, 6)  # one hot series
        bucket = rnd.randint(0, 40) if key == 1 else rnd.randint(0, 3)
        order = bucket * 1000 + rnd.randint(0, 999)
        value = None if rnd.random() < 0.05 else rnd.choice([1.0, 1.0, 2.0, rnd.random()])
        rows.append((key, bucket, order, i, value))
    return rows


def test_neighbors_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k int, b int, o int, id int, v double")
    got = with_neighbors(df, ["k"], "b", ["o", "id"], ["id", "v"], before=3, after=2).select(
        "id", F.transform("_before", lambda x: x["id"]).alias("bf"),
        F.transform("_after", lambda x: x["id"]).alias("af"),
    )
    w = Window.partitionBy("k").orderBy("o", "id")
    want = df.select(
        "id",
        F.collect_list("id").over(w.rowsBetween(-3, -1)).alias("bf"),
        F.collect_list("id").over(w.rowsBetween(1, 2)).alias("af"),
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_prefix_sum_and_max_match_plain_window(spark):
    df = spark.createDataFrame(_rows(5), "k int, b int, o int, id int, v double")
    for how, fn in (("sum", F.sum), ("max", F.max)):
        for inclusive in (True, False):
            got = prefix_aggregate(df, ["k"], "b", ["o", "id"], "v", how=how, inclusive=inclusive, out="p")
            w = Window.partitionBy("k").orderBy("o", "id").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
            want = df.withColumn("p", fn("v").over(w))
            if how == "sum":
                want = want.withColumn("p", F.coalesce("p", F.lit(0.0)))
            assert_same_rows([tuple(r) for r in got.select("id", "p").collect()],
                             [tuple(r) for r in want.select("id", "p").collect()], rel=1e-9)


def test_one_busy_series_spreads_over_parts(spark):
    df = spark.range(20_000).select(F.lit(1).alias("k"), (F.col("id") % 5000).alias("o"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these rows would fit in one part
    try:
        parts = cut(df, ["k"], ["o"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in parts.groupBy(PART).count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) == 8 and max(sizes) < 5_000
    assert parts.groupBy("o").agg(F.count_distinct(PART).alias("n")).where("n > 1").count() == 0


def test_runs_match_a_plain_scan(spark):
    rnd = random.Random(11)
    rows = []
    for k in (1, 2, 3):
        state = None
        for o in range(600 if k == 1 else 25):
            if rnd.random() < (0.02 if k == 2 else 0.4):
                state = rnd.choice([None, "a", "b"])
            rows.append((k, o // 7, o, state, rnd.random()))
    df = spark.createDataFrame(rows, "k int, b int, o int, s string, v double")
    got = equal_runs(df, ["k"], "b", ["o"], "s", "v").select(
        "k", "s", "first.o", "last.o", "length", "low", "high", "next.o"
    )
    want = []
    for i, (k, _, o, s, v) in enumerate(rows):
        same = i and rows[i - 1][0] == k and rows[i - 1][3] == s
        if not same:
            if i and rows[i - 1][0] == k:
                want[-1][7] = o
            want.append([k, s, o, o, 0, v, v, None])
        run = want[-1]
        run[3], run[4], run[5], run[6] = o, run[4] + 1, min(run[5], v), max(run[6], v)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want])
