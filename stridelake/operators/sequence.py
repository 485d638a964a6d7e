"""Skew-safe per-key sequence operators.

Per-user sequences (step numbers, as-of fills, rolling windows) would normally
be a window partitioned by user. One user can hold a third of all rows, and a
window partition is processed by a single task, so these operators never
partition by the user alone:

* :func:`number_rows` range-partitions on ``(key, order...)`` so a hot key is
  spread over many partitions, then turns per-partition counts (a small
  aggregate) into exact offsets.
* :func:`carry_forward` scans fixed-size blocks of a numbered sequence
  (``(key, block)`` partitions are bounded) and stitches blocks together with a
  small per-block summary.
* :func:`rolling_mean` copies the last ``window - 1`` rows of each block into
  the next block as halo rows, so bounded block windows see the full frame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.session import checkpoint_dir

DEFAULT_BLOCK = 16384


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; only when unset, fall back to a
    folder under the SQL warehouse location (shared storage on a cluster)."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = checkpoint_dir(spark)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = os.path.join(warehouse, "_checkpoints")
    sc.setCheckpointDir(configured)


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def range_sorted(df: DataFrame, keys, order: list, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``(keys, order...)``, tagged with their
    partition (``_part``) and position (``_pos``). Range bounds come from a sample,
    so a key holding most rows is cut across many partitions."""
    keys = _cols(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return (df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
              .sortWithinPartitions(*[F.col(k) for k in keys], *order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))


def number_rows(df: DataFrame, keys, order: list, out: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number per ``keys`` following ``order``.

    ``order`` must be unique within a key (add an id as the last tie-break).
    The sorted, range-partitioned rows are checkpointed so the partition
    positions the offsets are computed from stay fixed if a task is retried.
    """
    keys = _cols(keys)
    ensure_checkpoint_dir(df)
    ranged = range_sorted(df, keys, order, partitions).checkpoint(eager=True)
    counts = ranged.groupBy("_part", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (ranged.join(offsets, ["_part", *keys])
            .withColumn(out, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_pos", "_first", "_before"))


def block_of(seq: Column | str, block: int) -> Column:
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.floor((s - 1) / F.lit(block)).cast("bigint")


def carry_forward(df: DataFrame, keys, seq: str, fills: dict[str, str] | None = None,
                  sums: dict[str, str] | None = None, block: int = DEFAULT_BLOCK,
                  levels: int = 2, peaks: dict[str, str] | None = None) -> DataFrame:
    """Per key, along ``seq`` (1, 2, 3, ...): last non-null value so far (``fills``),
    running totals (``sums``) and greatest value so far (``peaks``), each
    ``{output: input column}``, inclusive of the row.

    Rows are scanned in ``(key, block)`` partitions; each block's carry-in comes
    from a summary row per block. With ``levels`` > 1 those summaries are carried
    the same way (blocks of blocks), so no task ever orders more than
    ``rows / block ** levels`` summaries of one key.
    """
    keys = _cols(keys)
    fills, sums, peaks = fills or {}, sums or {}, peaks or {}
    d = df.withColumn("_blk", block_of(seq, block))
    upto = Window.partitionBy(*keys, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    local = d.select("*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_l_{o}") for o, c in fills.items()],
                     *[F.sum(c).over(upto).alias(f"_s_{o}") for o, c in sums.items()],
                     *[F.max(c).over(upto).alias(f"_m_{o}") for o, c in peaks.items()])
    # Summaries come from the windowed rows, which are already partitioned by
    # (keys, _blk): no second scan of the input and no extra shuffle.
    summary = local.groupBy(*keys, "_blk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(seq))).alias(f"_b_{o}") for o, c in fills.items()],
        *[F.sum(c).alias(f"_t_{o}") for o, c in sums.items()],
        *[F.max(c).alias(f"_p_{o}") for o, c in peaks.items()])
    carry = _block_carry(summary, keys, list(fills), list(sums), list(peaks), block, levels)
    joined = local.join(carry, [*keys, "_blk"], "left")
    return joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_l_{o}"), F.col(f"_c_{o}")).alias(o) for o in fills],
        *[(F.coalesce(F.col(f"_s_{o}"), F.lit(0)) + F.coalesce(F.col(f"_cs_{o}"), F.lit(0))).alias(o)
          for o in sums],
        *[F.greatest(F.col(f"_m_{o}"), F.col(f"_cm_{o}")).alias(o) for o in peaks])


def _block_carry(summary: DataFrame, keys: list[str], fills: list[str], sums: list[str], peaks: list[str],
                 block: int, levels: int) -> DataFrame:
    """Carry-in of every block: last non-null, totals and greatest values over the key's earlier blocks."""
    if levels <= 1:
        earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        return summary.select(
            *keys, "_blk",
            *[F.last(f"_b_{o}", ignorenulls=True).over(earlier).alias(f"_c_{o}") for o in fills],
            *[F.coalesce(F.sum(f"_t_{o}").over(earlier), F.lit(0)).alias(f"_cs_{o}") for o in sums],
            *[F.max(f"_p_{o}").over(earlier).alias(f"_cm_{o}") for o in peaks])
    # Carry the summaries themselves (inclusive), then hand block j the result of block j - 1.
    s = summary.withColumnRenamed("_blk", "_outer").withColumn("_oseq", F.col("_outer") + 1)
    inclusive = carry_forward(s, keys, "_oseq", fills={f"_c_{o}": f"_b_{o}" for o in fills},
                              sums={f"_cs_{o}": f"_t_{o}" for o in sums}, block=block, levels=levels - 1,
                              peaks={f"_cm_{o}": f"_p_{o}" for o in peaks})
    return inclusive.select(*keys, (F.col("_outer") + 1).alias("_blk"),
                            *[f"_c_{o}" for o in fills], *[f"_cs_{o}" for o in sums], *[f"_cm_{o}" for o in peaks])


def with_halo(df: DataFrame, keys, seq: str, halo: int, block: int) -> DataFrame:
    """Rows tagged with their block, plus copies of each block's last ``halo``
    rows tagged with the next block (``_halo`` true).

    The copies come from one generator over each row (no union), so the input
    plan is computed once.
    """
    blk = block_of(seq, block)
    tags = [F.struct(blk.alias("_blk"), F.lit(False).alias("_halo"))]
    if halo > 0:
        in_tail = F.pmod(F.col(seq) - 1, F.lit(block)) >= block - halo
        tags.append(F.when(in_tail, F.struct((blk + 1).alias("_blk"), F.lit(True).alias("_halo"))))
    return df.select("*", F.inline(F.array_compact(F.array(*tags))))


def rolling_mean(df: DataFrame, keys, seq: str, cols: dict[str, Column], window: int,
                 block: int = DEFAULT_BLOCK, keep_block: bool = False) -> DataFrame:
    """Mean of each expression over the row and up to ``window - 1`` preceding
    rows of the same key (fewer at the start), ``{output: expression}``.

    With ``keep_block`` the output keeps ``_blk`` and stays partitioned by
    ``(keys, _blk)``, so later windows over the same blocks need no shuffle.
    """
    keys = _cols(keys)
    if block < window:
        block = window
    base = df.select("*", *[e.alias(f"_v_{o}") for o, e in cols.items()])
    h = with_halo(base, keys, seq, window - 1, block)
    frame = Window.partitionBy(*keys, "_blk").orderBy(seq).rowsBetween(-(window - 1), 0)
    rolled = h.select("*", *[F.avg(f"_v_{o}").over(frame).alias(o) for o in cols])
    out = rolled.where(~F.col("_halo")).drop("_halo", *[f"_v_{o}" for o in cols])
    return out if keep_block else out.drop("_blk")
