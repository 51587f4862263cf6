import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from zonedispatch.operators.scan import Running, rank_within, running, small_groups

from helpers import rows_of


def _rows(n, groups, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = rnd.choice(groups)
        out.append((g, i * 7 + rnd.randint(0, 5) * 0, rnd.randint(-3, 3), rnd.choice([None, 1, 2])))
    rnd.shuffle(out)
    return out


def test_rank_matches_row_number(spark):
    rows = _rows(500, ["E"] * 8 + ["N", "S", None], 1)
    df = spark.createDataFrame(rows, "g string, k long, v long, w long")
    got = rank_within(df, ["g"], ["k"], rows_per_bucket=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert rows_of(got, ["g", "k", "rank"]) == rows_of(want, ["g", "k", "rank"])


def test_running_aggregates_match_windows(spark):
    rows = _rows(400, ["a"] * 5 + ["b"], 2)
    df = spark.createDataFrame(rows, "g string, k long, v long, w long")
    specs = [
        Running("s_in", "sum", F.col("v")),
        Running("s_ex", "sum", F.col("v"), inclusive=False),
        Running("mn", "min", F.col("v"), inclusive=False),
        Running("mx", "max", F.col("v")),
        Running("last_w", "last", F.col("w"), inclusive=False),
    ]
    got = running(df, ["g"], ["k"], specs, rows_per_bucket=10)
    w = Window.partitionBy("g").orderBy("k")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = (
        df.withColumn("s_in", F.sum("v").over(upto))
        .withColumn("s_ex", F.coalesce(F.sum("v").over(before), F.lit(0)))
        .withColumn("mn", F.min("v").over(before))
        .withColumn("mx", F.max("v").over(upto))
        .withColumn("last_w", F.lag("w").over(w))
    )
    cols = ["g", "k", "s_in", "s_ex", "mn", "mx", "last_w"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_global_rank_without_groups(spark):
    df = spark.range(0, 300).withColumn("k", (F.col("id") * 13) % 1000)
    got = rank_within(df, [], ["k"], rows_per_bucket=7)
    assert [r.rank for r in got.orderBy("k").collect()] == list(range(1, 301))


def test_mixed_id_schemes_still_give_balanced_buckets(spark):
    from collections import Counter

    from zonedispatch.operators.scan import _BUCKET, bucketize

    # Small sequential ids next to large clock-style ids, in one hot group and one small group.
    ids = [i for i in range(1, 601)] + [139_900_000_000_000_000 + 37 * i for i in range(600)]
    rows = [("E" if i % 5 else "N", k) for i, k in enumerate(ids)]
    df = spark.createDataFrame(rows, "g string, k long")
    sizes = Counter(r[0] for r in bucketize(df, "k", 50).select(_BUCKET).collect())
    assert len(sizes) >= 20 and max(sizes.values()) <= 100
    got = rank_within(df, ["g"], ["k"], rows_per_bucket=50)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert rows_of(got, ["g", "k", "rank"]) == rows_of(want, ["g", "k", "rank"])


def test_null_keys_rank_first_at_every_size(spark):
    rows = [("E" if i % 9 else "N", None if i % 50 == 0 else i, i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k long, tie long")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k", "tie")))
    for size in (16, 1000):
        got = rank_within(df, ["g"], ["k", "tie"], rows_per_bucket=size)
        assert rows_of(got, ["g", "tie", "rank"]) == rows_of(want, ["g", "tie", "rank"])


def test_groups_are_small_if_none_fills_much_of_a_bucket(spark):
    df = spark.range(0, 4000).select((F.col("id") % 500).alias("even"), F.when(F.col("id") < 800, 0).otherwise(F.col("id")).alias("hot"))
    assert small_groups(df, "even", 800) and not small_groups(df, "hot", 800)
    assert small_groups(df.where("even < 0"), "even", 800)
