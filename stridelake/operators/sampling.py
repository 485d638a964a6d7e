"""Deterministic random sampling by hashing ids with a seed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.ids import first_delivery
from stridelake.functions.metrics import clean_activity

_SPAN = 1 << 40


def uniform(seed: int, *ids) -> F.Column:
    """A value in [0, 1) fixed by the seed and the ids, spread uniformly."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(i) if isinstance(i, str) else i for i in ids])
    return F.pmod(h, F.lit(_SPAN)).cast("double") / float(_SPAN)


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """A fixed-size sample: the ``n`` rows with the smallest seeded hash of ``key``.

    Every row has the same chance; the same seed and input give the same rows.
    Planned as a per-partition top-``n`` and one merge of at most ``n`` rows
    per partition.
    """
    return df.orderBy(uniform(seed, key), F.col(key)).limit(int(n))


def sample_users(users: DataFrame, n: int = 100, seed: int = 42, goal_type: str | None = None) -> DataFrame:
    if goal_type is not None:
        users = users.where(F.col("goal_type") == F.lit(goal_type))
    return sample_n(users, n, "user_id", seed)


def sample_active(fitness: DataFrame, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Non-rest events kept with probability ``fraction``, decided by event id and seed."""
    ev = first_delivery(fitness, "event_id")
    act = clean_activity("activity_type")
    eligible = ev.where(act.isNotNull() & (act != "rest"))
    return eligible.where(uniform(seed, "event_id") < fraction)
