"""Find out which of a block's keys other blocks have too.

Documents are dealt to blocks of a few megabytes of text. A block sends its distinct
keys to hash buckets, a few bytes each, and gets one bit back per key. A key that a
third of all documents share is sent once per block, and no task sees more than
a block or a bucket. The bits are a filter: now and then they also name a key
that only seems to be shared, so what follows must compare the real thing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.tables import return_memory

BLOCK_BYTES, BUCKET_BYTES = 2 << 20, 2 << 20  # text per block and per bucket
KEYS, SHARED = "bucket long, block long, keys binary", "block long, bucket long, shared binary"


def in_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """``block`` and all columns, partitioned by block, and the number of buckets to use.

    Several steps of one query can read the result; Spark shuffles the texts once.
    """
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(total // BLOCK_BYTES + 1)).alias("block")
    return texts.select(block, "*").repartition(parts, "block"), total // BUCKET_BYTES + 1


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of 40-bit keys, ascending with the key."""
    return ((keys >> np.uint64(8)) * np.uint64(buckets)) >> np.uint64(32)


def by_bucket(buckets: np.ndarray) -> list[tuple[int, int, int]]:
    """``(bucket, from, to)`` of the runs in an ascending array."""
    if not len(buckets):
        return []
    cuts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    return list(zip(buckets[cuts].tolist(), cuts.tolist(), np.append(cuts[1:], len(buckets)).tolist(), strict=True))


def send_keys(block: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """Rows as in ``KEYS`` of a block's distinct ascending 40-bit keys, five bytes each."""
    return_memory()
    runs = by_bucket(bucket_of(keys, buckets))
    packed = [keys[a:b].view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for _, a, b in runs]
    return pa.table({"bucket": pa.array([r[0] for r in runs], pa.int64()), "block": pa.array([block] * len(runs), pa.int64()),
                     "keys": pa.array(packed, pa.binary())})


def shared_keys(rows: pa.Table) -> pa.Table:
    """Answer the blocks' keys in a bucket, one bit each: does another block have it too?"""
    return_memory()
    packed = [np.frombuffer(keys, np.uint8).reshape(-1, 5) for keys in rows.column("keys").to_pylist()]
    keys = np.zeros((sum(map(len, packed)), 8), np.uint8)
    keys[:, :5] = np.concatenate(packed)
    _, which, times = np.unique(keys.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
    several = np.split(times[which] > 1, np.cumsum([len(part) for part in packed])[:-1])
    return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"),
                     "shared": pa.array([np.packbits(bits).tobytes() for bits in several], pa.binary())})


def read_shared(replies: pa.Table, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The answers to ``send_keys`` with the same keys, as one flag per key."""
    bits = dict(zip(replies.column("bucket").to_pylist(), replies.column("shared").to_pylist(), strict=True))
    shared = np.zeros(len(keys), bool)
    for bucket, a, b in by_bucket(bucket_of(keys, buckets)):
        shared[a:b] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=b - a)
    return shared
