import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stridelake.operators.sequence import carry_forward, number_rows, rolling_mean


def _rows(n_hot=400, n_cold=30, seed=7):
    rnd = random.Random(seed)
    rows = []
    for u, n in [("hot", n_hot)] + [(f"u{i}", rnd.randint(1, n_cold)) for i in range(12)]:
        for i in range(n):
            v = None if rnd.random() < 0.3 else rnd.randint(0, 99)
            rows.append((u, rnd.randint(0, 10_000), f"r{i:05d}", v))
    return rows


def test_number_rows_matches_window(spark):
    df = spark.createDataFrame(_rows(), "user_id string, t int, rid string, v int")
    got = number_rows(df, "user_id", ["t", "rid"], "seq", partitions=7)
    w = Window.partitionBy("user_id").orderBy("t", "rid")
    want = df.withColumn("seq", F.row_number().over(w).cast("bigint"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_carry_forward_and_rolling_match_brute_force(spark):
    df = spark.createDataFrame(_rows(), "user_id string, t int, rid string, v int")
    w = Window.partitionBy("user_id").orderBy("t", "rid")
    seqd = df.withColumn("seq", F.row_number().over(w).cast("bigint")).withColumn("one", F.lit(1))
    got = carry_forward(seqd, "user_id", "seq", fills={"v_ff": "v"}, sums={"n": "one"}, block=16)
    three = carry_forward(seqd, "user_id", "seq", fills={"v_ff": "v"}, sums={"n": "one"}, block=4, levels=3)
    one = carry_forward(seqd, "user_id", "seq", fills={"v_ff": "v"}, sums={"n": "one"}, block=16, levels=1)
    got = rolling_mean(got, "user_id", "seq", {"avg_v": F.coalesce(F.col("v"), F.lit(0))}, window=5, block=16)
    upto = Window.partitionBy("user_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    frame = Window.partitionBy("user_id").orderBy("seq").rowsBetween(-4, 0)
    want = seqd.select("*", F.last("v", True).over(upto).alias("v_ff"), F.sum("one").over(upto).alias("n"),
                       F.avg(F.coalesce(F.col("v"), F.lit(0))).over(frame).alias("avg_v"))
    cols = ["user_id", "seq", "v_ff", "n", "avg_v"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    plain = ["user_id", "seq", "v_ff", "n"]
    for other in (three, one):
        assert sorted(other.select(*plain).collect()) == sorted(want.select(*plain).collect())


def test_hot_key_is_cut_across_partitions(spark):
    """One user with 90% of the rows lands in many range partitions, none of them
    much larger than an even share, and is still numbered exactly."""
    from stridelake.operators.sequence import range_sorted
    rows = [("hot", i, f"r{i:06d}") for i in range(9000)] + [(f"u{i % 50}", i, f"r{i:06d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "user_id string, t int, rid string")
    parts = range_sorted(df, "user_id", ["t", "rid"], partitions=16)
    hot_parts = parts.where("user_id = 'hot'").select("_part").distinct().count()
    biggest = parts.groupBy("_part").count().agg(F.max("count")).first()[0]
    assert hot_parts >= 12 and biggest < 2 * len(rows) / 16
    got = number_rows(df, "user_id", ["t", "rid"], "seq", partitions=16).where("user_id = 'hot'")
    assert got.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first() == (1, 9000, 9000)
