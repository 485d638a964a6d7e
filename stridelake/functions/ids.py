"""Stream entry ids and first-delivery deduplication.

Entry ids are ``<millis>-<sequence>`` text and order as two numbers, never as text
(``5-10`` comes after ``5-9``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entry_millis(entry_id: Column | str) -> Column:
    c = F.col(entry_id) if isinstance(entry_id, str) else entry_id
    return F.split_part(c, F.lit("-"), F.lit(1)).try_cast("bigint")


def entry_seq(entry_id: Column | str) -> Column:
    c = F.col(entry_id) if isinstance(entry_id, str) else entry_id
    return F.split_part(c, F.lit("-"), F.lit(2)).try_cast("bigint")


def entry_order(entry_id: Column | str = "entry_id") -> list[Column]:
    """Sort keys that order entry ids as (millis, sequence)."""
    return [entry_millis(entry_id), entry_seq(entry_id)]


def first_delivery(df: DataFrame, record_key: str, entry_col: str = "entry_id") -> DataFrame:
    """Keep one row per record id: the delivery with the smallest entry id.

    Exact repeats and re-deliveries under a later entry id both collapse. The
    window is partitioned by the record id, which is spread evenly, so the
    shuffle has no hot key; the ``row_number() = 1`` filter lets Spark apply a
    partial group limit before the exchange.
    """
    w = Window.partitionBy(record_key).orderBy(*[o.asc_nulls_last() for o in entry_order(entry_col)],
                                               F.col(entry_col).asc_nulls_last())
    return (df.withColumn("_first_rn", F.row_number().over(w))
              .where(F.col("_first_rn") == 1)
              .drop("_first_rn"))


def last_delivery(df: DataFrame, key: str | list[str], entry_col: str = "entry_id") -> DataFrame:
    """Keep one row per key: the delivery with the greatest entry id (latest wins)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in entry_order(entry_col)],
                                          F.col(entry_col).desc_nulls_last())
    return (df.withColumn("_last_rn", F.row_number().over(w))
              .where(F.col("_last_rn") == 1)
              .drop("_last_rn"))
