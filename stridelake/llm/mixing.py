"""Mix sources of documents to target weights, as shards that all have the mixture's proportions.

Each source is permuted by hash and cut into blocks of about equal size. A source's
target says how many times all of its blocks are taken, how many of them once more,
and which documents of one last block. The blocks are then split among the output
shards: a tree halves the shards, and at every fork the left half draws its number of
blocks without replacement, so each source's share there follows a multivariate
hypergeometric distribution and all quotas stay exact. Shards take their quotas from
the permuted blocks in turn and are shuffled each on its own. Everything is planned
on blocks, in Spark's own functions; documents only look up where their block went.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.tables import read, stored

WORD = r"[^\x20\x09-\x0D]+"
DEVIATIONS = 20  # a draw further from its mean has a probability below 1e-80


def measured(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc``, a struct of all columns, with ``source``, ``size`` in words (0 for a null text) and a random ``key``."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).cast("string").alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("key"))


def targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source_no, source, source_size, target``: all words shared out by weight, no source above ``most`` times its size.

    ``weights`` repeat over the sources in order of name, null last. What a full source
    cannot take goes to the others by weight. So every source gets its weight times a
    common level or is full, and the level is the highest that the sources, fullest
    first, allow. Works on one row per source.
    """
    by_name, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    numbered = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name) - 1)
                .withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("source_no", F.lit(len(weights)))))
                .withColumn("full", F.col("source_size") * float(most)))
    fullest = Window.orderBy(F.col("full") / F.col("weight"), "source_no")
    given = F.coalesce(F.sum("full").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(every) - given) / F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    return numbered.withColumn("level", level).select(
        "source_no", "source", "source_size", F.least("full", F.max("level").over(every) * F.col("weight")).alias("target"))


def hypergeometric(total: Column, marked: Column, taken: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` are in a draw of ``taken``, for a uniform ``chance``."""
    n, k, m = (c.cast("double") for c in (total, marked, taken))
    mean = m * k / F.greatest(n, F.lit(1.0))
    reach = DEVIATIONS * F.sqrt(mean * (n - k) * (n - m) / F.greatest(n * (n - 1), F.lit(1.0))) + 1
    low = F.greatest(F.lit(0), taken - (total - marked), F.floor(mean - reach)).cast("long")
    high = F.least(taken, marked, F.ceil(mean + reach)).cast("long")
    ways = F.sequence(low, F.greatest(low, high))

    def odds(i: Column) -> Column:  # of i + 1 against i
        return (k - i) * (m - i) / ((i + 1) * (n - k - m + i + 1))

    one = F.struct(F.lit(1.0).alias("odds"), F.lit(0.0).alias("sum"))
    everything = F.aggregate(ways, one, lambda s, i: F.struct((s["odds"] * odds(i)).alias("odds"), (s["sum"] + s["odds"]).alias("sum")),
                             lambda s: s["sum"])
    start = F.struct(F.lit(1.0).alias("odds"), (everything * chance).alias("left"), low.alias("drawn"))
    return F.aggregate(ways, start, lambda s, i: F.struct(
        (s["odds"] * odds(i)).alias("odds"), (s["left"] - s["odds"]).alias("left"),
        F.when(s["left"] > 0, i).otherwise(s["drawn"]).alias("drawn")), lambda s: s["drawn"])


def split_among_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``source_no, shard, blocks`` from one row of ``quotas``, an array of block counts by source.

    Every level of the tree halves the shards of each node; the left half draws from
    the node's blocks source by source.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("shards"), F.col("quotas"))
    for level in range((shards - 1).bit_length()):
        half = F.floor((F.col("shards") + 1) / 2).cast("long")
        everything = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q)
        start = F.struct(F.floor(everything * half / F.col("shards")).cast("long").alias("taken"), everything.alias("total"),
                         F.array().cast("array<long>").alias("left"))

        def draw(state: Column, i: Column) -> Column:
            quota = F.element_at("quotas", i)
            chance = (F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "first", i), F.lit(1 << 53)) + 0.5) / float(1 << 53)
            own = hypergeometric(state["total"], quota, state["taken"], chance)
            return F.struct((state["taken"] - own).alias("taken"), (state["total"] - quota).alias("total"),
                            F.concat(state["left"], F.array(own)).alias("left"))

        left = F.aggregate(F.sequence(F.lit(1), F.size("quotas")), start, draw, lambda s: s["left"])
        forked = nodes.select("*", half.alias("half"), left.alias("left"))
        sides = F.array(F.struct("first", F.col("half").alias("shards"), F.col("left").alias("quotas")),
                        F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("shards") - F.col("half")).alias("shards"),
                                 F.zip_with("quotas", "left", lambda q, l: q - l).alias("quotas")))
        nodes = forked.select(F.explode(sides).alias("node")).select("node.*").where("shards > 0")
    return nodes.select(F.col("first").alias("shard"), F.posexplode("quotas").alias("source_no", "blocks"))


def fill(candidates: DataFrame, passes: int = 4) -> DataFrame:
    """``source_no, key`` of documents whose sizes sum up closely to their source's ``gap``.

    Each pass takes documents in turn while they fit, and leaves a gap smaller than the
    first that did not; the smallest one left is added if that brings the sum nearer.
    """
    source = Window.partitionBy("source_no")
    rows = candidates.groupBy("source_no", "gap", "key").agg(F.sum("size").alias("size")).withColumn("taken", F.lit(False))
    left = F.col("gap") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).over(source)
    for _ in range(passes):
        rows = rows.withColumn("left", left).withColumn("fits", ~F.col("taken") & (F.col("size") <= F.col("left")))
        turn = F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(source.orderBy("key"))
        rows = rows.withColumn("taken", F.col("taken") | (F.col("fits") & (turn <= F.col("left"))))
    smallest = F.min(F.when(~F.col("taken"), F.struct("size", "key"))).over(source)
    rows = rows.withColumn("left", left).withColumn("smallest", smallest)
    nearer = (F.col("smallest.key") == F.col("key")) & (F.col("size") < 2 * F.col("left"))
    return rows.where(F.col("taken") | F.coalesce(nearer, F.lit(False))).select("source_no", "key")


def place(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, block_words: int = 1 << 19, shard_words: int = 1 << 23,
          seed: int = 0, **columns: str) -> DataFrame:
    """``doc, size, source_size, target, taken, shards`` of every document.

    ``size`` counts words, ``target`` is what its source should take, ``taken`` what the
    mixture takes of the document, repeats counted, and ``shards`` names the output shard
    of each of its copies, ``most`` at most. Null texts have no words; documents without a
    source are a source of their own; rows that are equal in id and text are taken
    together. The same table gives the same mixture again.
    """
    sizes = stored(measured(docs, seed, **columns).select("source", "size", "key"), "sizes")
    aims = stored(targets(sizes, weights, most).withColumns({
        "blocks": F.floor(F.col("source_size") / block_words) + 1,
        "copies": F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)),
    }).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "mix-targets")

    def in_blocks(rows: DataFrame) -> DataFrame:
        return (rows.join(aims.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
                .withColumn("block", F.pmod("key", "blocks")))

    before = Window.partitionBy("source_no").orderBy("block")
    edges = (in_blocks(sizes).groupBy("source_no", "rest", "block").agg(F.sum("size").alias("size"))
             .withColumn("end", F.sum("size").over(before)).where("end > rest").groupBy("source_no")
             .agg(F.min_by(F.struct(F.col("block").alias("edge"), (F.col("rest") - F.col("end") + F.col("size")).alias("gap")), "block").alias("e"))
             .select("source_no", "e.*"))
    edges = stored(edges, "mix-edges")
    last = in_blocks(sizes.where("size > 0")).join(edges, "source_no").where("block = edge and gap > 0")
    extra = stored(fill(last), "mix-last-documents").withColumn("chosen", F.lit(True))

    total = aims.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    units = F.col("copies") * F.col("blocks") + F.coalesce(F.col("edge") + F.when(F.col("gap") > 0, 1).otherwise(0), F.lit(0))
    quotas = (aims.join(edges, "source_no", "left").agg(F.sort_array(F.collect_list(F.struct("source_no", units.alias("units")))).alias("q"))
              .select(F.col("q.units").alias("quotas")))
    draws = split_among_shards(quotas, int(total // shard_words) + 1, seed)
    upto = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    turns = (draws.withColumn("upto", upto).where("blocks > 0")
             .select("source_no", "shard", F.explode(F.sequence(F.col("upto") - F.col("blocks"), F.col("upto") - 1)).alias("turn")))
    drawn = stored(turns.join(aims.select("source_no", "blocks"), "source_no")
                   .groupBy("source_no", F.pmod("turn", "blocks").alias("block"))
                   .agg(F.sort_array(F.collect_list(F.struct(F.floor(F.col("turn") / F.col("blocks")).alias("copy"), "shard"))).alias("draws")),
                   "mix-blocks")

    whole = (F.col("block") < F.col("edge")) | F.col("chosen")
    mine = F.filter("draws", lambda d: (d["copy"] < F.col("copies")) | F.coalesce(whole, F.lit(False)))
    shards = F.coalesce(F.transform(mine, lambda d: d["shard"]), F.array().cast("array<long>"))
    return (in_blocks(measured(docs, seed, **columns)).join(edges.select("source_no", "edge"), "source_no", "left")
            .join(drawn, ["source_no", "block"], "left").join(extra, ["source_no", "key"], "left").withColumn("shards", shards)
            .select("doc", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards", "key"))


def mixture(placed: DataFrame, seed: int = 0) -> DataFrame:
    """``shard`` and the documents' own columns, one row per copy; every shard lies in one partition, in random order."""
    rows = placed.select(F.posexplode("shards").alias("copy", "shard"), "doc", "key")
    return (rows.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "key", "copy"))
            .select("shard", "doc.*"))


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source weights 1, 2, 3, none taken more than 3 times."""
    placed = place(read(spark, root, "documents").select("doc_id", "source", "text"))
    return placed.select("doc.doc_id", "size", "source_size", "target", "taken", "shards")
