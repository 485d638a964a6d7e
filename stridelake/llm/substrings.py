"""Remove long passages that an earlier document already has.

The method is prefix-free parsing, on all documents at once. Window hashes pick
triggers so that every string of ``LENGTH`` bytes holds one, and the strings that
share a trigger form a phrase. Repetitive text turns into repeated phrases:

1. Blocks of documents send the keys of their triggers; only triggers that a
   second place has too can lie in a repeated string.
2. The dictionary gets each block's distinct phrases around such triggers, with the
   smallest document that has them, and puts their suffixes in order. Equal
   neighbours are repeated strings, of which the smallest document is then known.
   (Order is needed to ``LENGTH`` bytes only, so a phrase carries that much of the
   text behind it, and no order of the whole parse is built.)
3. The parse, the places where a block has its phrases, travels along and brings
   the answer back to the texts.

All exchanges are between blocks of texts and hash buckets, each of bounded size: a
passage that a third of all documents share is one phrase per block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.llm.blocks import KEYS, SHARED, bucket_of, by_bucket, in_blocks, read_shared, send_keys, shared_keys
from stridelake.llm.tables import read

LENGTH = 50  # bytes of a string that counts as repeated
TRIGGER = 20  # bytes of a trigger
STARTS = LENGTH - TRIGGER + 1  # most strings in a phrase
WIDTH = LENGTH + STARTS - 1  # most bytes of a phrase
SEGMENT = 1 << 18  # bytes hashed at a time

#: A phrase: its number of strings, where its trigger is, and its bytes, padded.
PHRASE = np.dtype([("starts", "u1"), ("trigger", "u1"), ("bytes", "S%d" % WIDTH)])
WHOLE = "S%d" % PHRASE.itemsize  # the same as one string; the padding is known from its first byte


def window_hashes(x: np.ndarray) -> np.ndarray:
    """Hash of every ``TRIGGER`` bytes, with its low 24 bits free for a position."""
    two = x[:-1].astype(np.uint64) | (x[1:].astype(np.uint64) << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    eight = four[:-4] | (four[4:] << np.uint64(32))
    n = len(x) - TRIGGER + 1
    mixed = (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:8 + n] + np.uint64(0xD6E8FEB86659FD93))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ four[16:16 + n] ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(32))) & ~np.uint64(0xFFFFFF)


class Block:
    """Some documents laid end to end, always in the same order."""

    def __init__(self, rows: pa.Table):
        rows_ = zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), range(rows.num_rows), strict=True)
        held = sorted(((i, text.encode(), row) for i, text, row in rows_), key=lambda held: (held[0] is None, held[0] or 0, held[1]))
        self.ids, self.texts, self.order = zip(*held, strict=True) if held else ((), (), ())
        self.ends = np.cumsum([len(text) for text in self.texts] or [0])
        self.x = np.frombuffer(b"".join(self.texts), np.uint8)
        self.known = np.array([i for i in self.ids if i is not None], np.int64)

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First start, number of starts, trigger place and trigger key of each phrase.

        Documents without an id have none: they are neither earlier nor later.
        """
        found = []
        stop = self.ends[len(self.known) - 1] if len(self.known) else 0
        for low in range(0, max(0, int(stop) - LENGTH + 1), SEGMENT):
            part = self.x[low:min(stop, low + SEGMENT + LENGTH - 1)]
            key = window_hashes(part)
            key |= np.arange(len(key), dtype=np.uint64)
            count = len(part) - LENGTH + 1
            padded = np.concatenate([key, np.full(-len(key) % STARTS, ~np.uint64(0))]).reshape(-1, STARTS)
            ahead = np.minimum.accumulate(padded, axis=1).ravel()
            behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
            least = np.minimum(behind[:count], ahead[STARTS - 1:STARTS - 1 + count])
            inside = np.ones(count, bool)
            cut = self.ends[(self.ends > low) & (self.ends < low + len(part))] - low
            over = (cut[:, None] - np.arange(1, LENGTH)).ravel()
            inside[over[(over >= 0) & (over < count)]] = False
            change = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]))
            size = np.diff(np.append(change, count))
            real = inside[change]
            first, size, least = change[real], size[real], least[change[real]]
            found.append((first + low, size, (least & np.uint64(0xFFFFFF)).astype(np.int64) + low, least >> np.uint64(24)))
        if not found:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def squeeze(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 1)


def expand(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def dictionary_entries(texts: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct phrases around shared triggers, and where the block has them."""
    names = ["bucket", "block", "phrases", "first_docs", "places", "counts"]
    schema = pa.schema([(n, pa.int64() if n in names[:2] else pa.binary()) for n in names])
    if not texts.num_rows:
        return schema.empty_table()
    block = Block(texts)
    first, size, trigger, key = block.phrases()
    keys, which = np.unique(key, return_inverse=True)
    shared = read_shared(replies, keys, buckets)
    doc = block.known[np.searchsorted(block.ends[:len(block.known)], first, side="right")]
    least, most = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
    np.minimum.at(least, which, doc)
    np.maximum.at(most, which, doc)
    wanted = np.flatnonzero((shared | (least < most))[which])
    if not len(wanted):
        return schema.empty_table()
    first, size, trigger, key, doc = (column[wanted] for column in (first, size, trigger, key, doc))
    record = np.zeros(len(first), PHRASE)
    record["starts"], record["trigger"] = size, trigger - first
    padded = np.concatenate([block.x, np.zeros(WIDTH, np.uint8)])
    window = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[first]
    window = np.where(np.arange(WIDTH) < (size + LENGTH - 1)[:, None], window, 0).astype(np.uint8)
    record["bytes"] = np.ascontiguousarray(window).view("S%d" % WIDTH).ravel()
    order = np.lexsort((first, record.view(WHOLE), key))
    record, first, doc, key = record[order], first[order], doc[order], key[order]
    whole = record.view(WHOLE)
    new = np.concatenate([[True], (whole[1:] != whole[:-1]) | (key[1:] != key[:-1])])
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(doc, starts)
    places = (first * 2 + (doc > least[np.cumsum(new) - 1])).astype(np.int64)
    counts = np.diff(np.append(starts, len(first))).astype(np.int32)
    edges = np.append(starts, len(first))
    runs = by_bucket(bucket_of(key[starts], buckets))
    number = texts.column("block")[0].as_py()
    columns = [[r[0] for r in runs], [number] * len(runs), [squeeze(record[starts[a:b]]) for _, a, b in runs],
               [squeeze(least[a:b]) for _, a, b in runs], [squeeze(places[edges[a]:edges[b]]) for _, a, b in runs],
               [squeeze(counts[a:b]) for _, a, b in runs]]
    return pa.table([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)


def earliest(phrases: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each phrase, bit s: its string at start s is also in a document before ``docs``.

    Phrases with a trigger of their own need no order. The suffixes of the others are
    sorted; equal neighbours are one string, whose smallest document is then known.
    """
    _, one, which = np.unique(phrases.view(WHOLE), return_index=True, return_inverse=True)
    kinds = phrases[one]
    least = np.full(len(kinds), np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    rows = np.arange(len(kinds))
    text = np.ascontiguousarray(kinds["bytes"]).view(np.uint8).reshape(-1, WIDTH)
    trigger = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, TRIGGER, axis=1)[rows, kinds["trigger"]])
    _, group, alike = np.unique(trigger.view("S%d" % TRIGGER).ravel(), return_inverse=True, return_counts=True)
    several = rows[alike[group] > 1]
    row = np.zeros(len(kinds), np.int64)
    row[several] = np.arange(len(several))
    first_doc = np.repeat(least[several, None], STARTS, axis=1)
    strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH, axis=1)
    for back in range(STARTS):  # equal strings have their trigger in the same place
        start = kinds["trigger"][several].astype(np.int64) - back
        inside = (start >= 0) & (start < kinds["starts"][several])
        owner, start = several[inside], start[inside]
        if len(owner):
            suffix = np.ascontiguousarray(strings[owner, start]).view("S%d" % LENGTH).ravel()
            order = np.argsort(suffix, kind="stable")
            suffix, owner, start = suffix[order], owner[order], start[order]
            new = np.concatenate([[True], suffix[1:] != suffix[:-1]])
            first_doc[row[owner], start] = np.minimum.reduceat(least[owner], np.flatnonzero(new))[np.cumsum(new) - 1]
    bits = np.zeros(len(phrases), np.uint32)
    for start in range(STARTS):
        smallest = least.copy()
        smallest[several] = first_doc[:, start]
        bits |= ((smallest[which] < docs) & (start < phrases["starts"])).astype(np.uint32) << np.uint32(start)
    return bits


def order_dictionary(rows: pa.Table) -> pa.Table:
    """Answer a bucket's phrases: back go their places, each with the repeated strings' bits."""
    phrases = [expand(data, PHRASE) for data in rows.column("phrases").to_pylist()]
    docs = [expand(data, np.int64) for data in rows.column("first_docs").to_pylist()]
    bits = np.split(earliest(np.concatenate(phrases), np.concatenate(docs)), np.cumsum([len(part) for part in docs])[:-1])
    out = []
    for own, repeated, places, counts in zip(phrases, bits, rows.column("places").to_pylist(),
                                             rows.column("counts").to_pylist(), strict=True):
        place, count = expand(places, np.int64), expand(counts, np.int32)
        every = ((np.uint64(1) << own["starts"].astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
        answer = np.where(place & 1, np.repeat(every, count), np.repeat(repeated, count)).astype(np.int64)
        hit = answer > 0
        out.append(squeeze(np.column_stack([place[hit] >> 1, answer[hit]])))
    return pa.table({"block": rows.column("block"), "repeated": pa.array(out, pa.binary())})


def cut_out(texts: pa.Table, replies: pa.Table) -> pa.Table:
    """A block's documents without the bytes that repeated strings cover; their other columns follow."""
    block, rows, begin = Block(texts), [], 0
    edge = np.zeros(len(block.x) + 1, np.int32)
    for data in replies.column("repeated").to_pylist():
        place, bits = expand(data, np.int64).reshape(-1, 2).T
        row, start = np.nonzero((bits[:, None] >> np.arange(STARTS)) & 1)
        np.add.at(edge, place[row] + start, 1)
        np.add.at(edge, place[row] + start + LENGTH, -1)
    covered = np.cumsum(edge[:-1]) > 0
    for text, end in zip(block.texts, block.ends.tolist(), strict=False):
        gone = covered[begin:end]
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = block.x[begin:end][~gone].tobytes() if spans else text
        rows.append((len(text), len(text) - len(kept), spans, kept))
        begin = end
    kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
    found = {name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(kinds.items())}
    others = texts.drop_columns(["block", "doc_id", "text"]).take(pa.array(block.order, pa.int64()))
    return pa.table({"doc_id": pa.array(block.ids, pa.int64())} | found | dict(zip(others.column_names, others.columns, strict=True)))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", also: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: texts without what an earlier document has.

    Every byte goes that lies in a string of ``LENGTH`` bytes which also starts in a
    document with a smaller id; texts are taken as UTF-8 and judged as given.
    ``kept`` holds the remaining bytes. Ids must be whole numbers. Null texts are
    empty; rows that repeat an id are never earlier than each other; rows without
    an id stay whole. Columns named in ``also`` come along in a struct, ``also``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        *[F.struct(*also).alias("also")] * bool(also))
    texts, buckets = in_blocks(texts)
    by_block = texts.groupBy("block")

    def keys(rows: pa.Table) -> pa.Table:
        return send_keys(rows.column("block")[0].as_py(), np.unique(Block(rows).phrases()[3]), buckets)

    def entries(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return dictionary_entries(rows, replies, buckets)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = by_block.applyInArrow(keys, KEYS).groupBy("bucket").applyInArrow(shared_keys, SHARED)
    repeated = (by_block.cogroup(shared.groupBy("block")).applyInArrow(
        entries, "bucket long, block long, phrases binary, first_docs binary, places binary, counts binary")
        .repartition(parts, "bucket").groupBy("bucket").applyInArrow(order_dictionary, "block long, repeated binary"))
    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return by_block.cogroup(repeated.groupBy("block")).applyInArrow(cut_out, T.StructType(schema.fields + texts.schema.fields[3:]))


def whole_characters(column: str) -> Column:
    """Bytes as text, without characters of which some bytes are missing."""
    known = r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
    one_per_byte = F.decode(F.col(column), "ISO-8859-1")
    whole = F.regexp_replace(one_per_byte, f"({known})|[\\x80-\\xFF]", "$1")
    return F.encode(whole, "ISO-8859-1").cast("string")


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of earlier ones, as a digest."""
    return remove_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
