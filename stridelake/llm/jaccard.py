"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

The join works on inverted lists and skips by relations between sets:

* Lists hold a set only under its rarest shingles: of two sets as alike as the
  threshold asks, each has one of its rarest in the other's. Rarity comes from a
  fixed-size count of all shingles. Shingles that no other set has are left out.
* Lists are skipped by position: entries are matched by size band, and only where the
  places of the common shingle leave enough behind it to reach the threshold. The
  join also weighs 512 parity bits per set, whose differences are members not shared.
* A set takes over the answers of sets that are very similar to it. Every list first
  compares its sets with a few of them; linked sets then share one answer, their
  component, and only sets with different answers are compared further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.blocks import KEYS, SHARED, in_blocks, read_shared, send_keys, shared_keys
from stridelake.llm.components import components
from stridelake.llm.tables import read, return_memory, share, shared_value, slices, stored, texts_of

WORDS = 5
COUNTERS, CHUNK = 1 << 21, 1 << 15
PIECE = 1 << 18
FACTOR = np.uint64(0x9E3779B97F4A7C15 - 0x10)  # odd, so that its powers can be undone
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTES[65:91] = BYTES[97:123]  # A-Z count as a-z
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(x: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each of the words ``x[start:end]``, from running sums over ``PIECE`` bytes at a time."""
    hashes, first = np.empty(len(start), np.uint64), 0
    while first < len(start):
        low = start[first]
        last = max(first + 1, int(np.searchsorted(end, low + PIECE, side="right")))
        own, a, b = x[low:end[last - 1]], start[first:last] - low, end[first:last] - low
        powers = np.full(len(own), FACTOR)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[own] * powers)])
        powers[1:] = INVERSE
        np.multiply.accumulate(powers, out=powers)
        hashes[first:last] = mix((sums[b] - sums[a]) * powers[a] + (b - a).astype(np.uint64))
        first = last
    return hashes


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, hash)`` of every text's distinct shingles, ascending.

    A shingle is ``WORDS`` words in a row; fewer words are one shingle.
    """
    raw = [text.encode() for text in texts]
    x = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    space = SPACE[x]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    edge = np.concatenate([[0], edge]) if len(x) and not space[0] else edge
    start, end = edge[::2], edge[1::2]
    word = word_hashes(x, start, end)
    owner = np.searchsorted(np.cumsum([len(part) + 1 for part in raw]), start, side="right")
    count = np.bincount(owner, minlength=len(texts))
    nth = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    first = np.flatnonzero((nth <= count[owner] - WORDS) | (nth == 0))
    padded = np.concatenate([word, np.zeros(WORDS, np.uint64)])
    many = np.minimum(count[owner[first]], WORDS)
    shingle = many.astype(np.uint64)
    for k in range(WORDS):
        shingle = mix(shingle * np.uint64(31) + np.where(k < many, padded[first + k], np.uint64(0)))
    owner = owner[first]
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return owner[new], shingle[new]


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many sets hold a shingle, at least: ``COUNTERS`` counters over all texts, shared by hash.

    The size of what tasks send and of the result does not depend on the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        counts = np.zeros(COUNTERS, np.uint64)
        for _, part in slices(batches):
            np.add.at(counts, (shingle_sets(part)[1] % np.uint64(COUNTERS)).astype(np.int64), np.uint64(1))
        chunks = [zstandard.compress(chunk.tobytes(), 1) for chunk in counts.reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int64()), pa.array(chunks, pa.binary())], ["chunk", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.uint64)
        for part in parts:
            for data in part.column("counts").to_pylist():
                total += np.frombuffer(zstandard.decompress(data), np.uint64)
        packed = np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([packed], pa.binary())], ["chunk", "counts"])

    rows = texts.mapInArrow(count, "chunk long, counts binary").groupBy("chunk").applyInArrow(add, "chunk long, counts binary")
    found = {row["chunk"]: row["counts"] for row in rows.collect()}
    return np.frombuffer(b"".join(found.get(i, bytes(4 * CHUNK)) for i in range(COUNTERS // CHUNK)), np.uint32)


class Sets:
    """The shingle sets of a block's documents, in order of document, and their rarest members."""

    def __init__(self, rows: pa.Table, counts: np.ndarray, percent: int):
        pairs = sorted(zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True),
                       key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        self.ids = [i for i, _ in pairs]
        self.owner, self.shingle = shingle_sets([text for _, text in pairs])
        self.size = np.bincount(self.owner, minlength=len(pairs))
        self.begin = np.cumsum(self.size) - self.size
        often = counts[(self.shingle % np.uint64(COUNTERS)).astype(np.int64)]
        order = np.lexsort((self.shingle, often, self.owner))
        place = np.arange(len(order)) - self.begin[self.owner]
        least_common = -(-self.size * percent // 100)
        rare = place <= (self.size - least_common)[self.owner]
        self.rare, self.rare_owner, self.rare_place = self.shingle[order][rare], self.owner[rare], place[rare]
        self.names = [hashlib.blake2b(self.shingle[b:b + n].tobytes(), digest_size=16).digest() if n else None
                      for b, n in zip(self.begin.tolist(), self.size.tolist(), strict=True)]

    def keys(self) -> np.ndarray:
        return np.unique(self.rare >> np.uint64(24))


SIGNATURES = "doc_id long, n_shingles long, name binary, rare binary, cells binary, parity array<long>"
CELLS = 512


def signatures(rows: pa.Table, replies: pa.Table, counts: np.ndarray, percent: int, buckets: int) -> pa.Table:
    """One row per document; a set that may have a partner comes with its list entries and cells, once per block.

    ``cells`` counts the shingles by hash, in bytes where they suffice. Two sets share no
    more than the sum of the smaller counts, which rules most pairs out before any set is
    sent. ``parity`` says which counts are odd.
    """
    out = []
    if rows.num_rows:
        sets = Sets(rows, counts, percent)
        keys, which = np.unique(sets.rare >> np.uint64(24), return_inverse=True)
        shared = read_shared(replies, keys, buckets)
        first: dict[bytes | None, int] = {None: -1}
        holder = np.array([first.setdefault(name, i) == i for i, name in enumerate(sets.names)], bool)
        shared |= np.bincount(which[holder[sets.rare_owner]], minlength=len(keys)) > 1
        entry = np.flatnonzero(shared[which] & holder[sets.rare_owner])
        cuts = np.searchsorted(sets.rare_owner[entry], np.arange(len(sets.ids) + 1))
        for i, doc in enumerate(sets.ids):
            own = entry[cuts[i]:cuts[i + 1]]
            lists = np.column_stack([sets.rare[own].view(np.int64), sets.rare_place[own]]).tobytes() if len(own) else None
            members = (sets.shingle[sets.begin[i]:sets.begin[i] + sets.size[i]] % np.uint64(CELLS)).astype(np.int64)
            cells = np.bincount(members, minlength=CELLS)
            parity = np.packbits(cells & 1).view(np.int64).tolist() if len(own) else None
            cells = cells.astype(np.uint8 if cells.max() < 256 else np.uint32).tobytes() if len(own) else None
            out.append((doc, int(sets.size[i]), sets.names[i], lists, cells, parity))
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.table([pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)],
                    names=["doc_id", "n_shingles", "name", "rare", "cells", "parity"])


def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List entries of sets: ``shingle, id, n, place``."""
    for batch in batches:
        lists = [np.frombuffer(data, np.int64).reshape(-1, 2) for data in batch.column("rare").to_pylist()]
        times = pa.array(np.repeat(np.arange(len(lists)), [len(part) for part in lists]))
        both = np.concatenate(lists) if lists else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), batch.column("doc_id").take(times), batch.column("n_shingles").take(times),
                                          pa.array(both[:, 1])], ["shingle", "id", "n", "place"])


def both_sides(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs ``a, b`` with ``column`` of both as ``one`` and ``other``."""
    one, other = (sets.select(F.col("doc_id").alias(end), F.col(column).alias(side)) for end, side in (("a", "one"), ("b", "other")))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")


def cells_allow(rows: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose cells allow a similarity of ``percent``."""
    def counts(side: pa.Scalar) -> np.ndarray:
        data = side.as_buffer()
        return np.frombuffer(data, np.uint8 if len(data) == CELLS else np.uint32)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = counts(one), counts(other)
                common, total = int(np.minimum(x, y).sum()), int(x.sum()) + int(y.sum())
                keep.append(100 * common >= percent * (total - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows.mapInArrow(check, "a long, b long")


def linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, most_sent: int = 2_000_000) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are alike enough.

    Only texts of pairs that their cells leave are read again. Their ids are broadcast
    up to ``most_sent``; beyond that the texts are shuffled to them.
    """
    pairs = stored(cells_allow(both_sides(pairs, sets, "cells"), percent), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = F.broadcast(wanted) if 2 * pairs.count() <= most_sent else wanted

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in slices(batches):
            owner, shingle = shingle_sets(part)
            cuts = np.searchsorted(owner, np.arange(len(part) + 1))
            members = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, members], ["doc_id", "shingles"])

    chosen = texts.join(wanted, "doc_id", "left_semi").mapInArrow(members, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])
    common = F.size(F.array_intersect("one", "other")).cast("long")
    alike = 100 * common >= percent * (F.size("one") + F.size("other") - common)
    return both_sides(pairs, chosen, "shingles").where(alike).select("a", "b")


def as_links(answer: DataFrame) -> DataFrame:
    return answer.select(F.col("node").alias("a"), F.col("component").alias("b"))


def unsettled(lists: DataFrame, answer: DataFrame) -> DataFrame:
    """Entries, with their set's ``answer``, of the lists whose sets don't all have the same one."""
    rows = (lists.join(answer, lists["id"] == answer["node"], "left")
            .select("shingle", "id", "n", "place", F.coalesce("component", "id").alias("answer")))
    differ = rows.groupBy("shingle").agg(F.min("answer").alias("low"), F.max("answer").alias("high")).where("low < high")
    return rows.join(differ.select("shingle"), "shingle")


def with_two(lists: DataFrame, draw: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of each list's sets with two of them, drawn by hash, where answers differ and sizes fit.

    Draw 0 ranks sets alike in all lists, so that lists of the same sets give the same pairs; in draw 1 each list has its own.
    """
    drawn = F.struct(F.xxhash64(*["shingle"] * (draw > 0), "id", F.lit(draw)).alias("draw"), "id", "n", "answer")
    chosen = lists.groupBy("shingle").agg(F.min(drawn).alias("low"), F.max(drawn).alias("high")).where("low.id <> high.id")
    fits = f"answer <> other.answer and n * 100 >= other.n * {percent} and other.n * 100 >= n * {percent}"
    return (lists.join(chosen, "shingle").select("id", "n", "answer", F.explode(F.array("low", "high")).alias("other")).where(fits)
            .select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by a Jaccard similarity of ``percent`` or more.

    Words are what stands between ASCII white space, A-Z in lower case. The component's
    id is its smallest document id. Texts without words, null ones too, have no
    shingles and no links. Rows with a null id keep it and stand alone; rows that
    repeat an id share its component if they are equal. Ids must be whole numbers.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    counts = share(spark, shingle_counts(texts))
    blocked, buckets = in_blocks(texts)
    by_block = blocked.groupBy("block")

    def keys(rows: pa.Table) -> pa.Table:
        return send_keys(rows.column("block")[0].as_py(), Sets(rows, shared_value(counts), percent).keys(), buckets)

    def sign(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return signatures(rows, replies, shared_value(counts), percent, buckets)

    shared = by_block.applyInArrow(keys, KEYS).groupBy("bucket").applyInArrow(shared_keys, SHARED)
    signed = stored(by_block.cogroup(shared.groupBy("block")).applyInArrow(sign, SIGNATURES), "shingle-sets")
    named = signed.where("name is not null and doc_id is not null").groupBy("name").agg(F.min("doc_id").alias("first"))
    sets = (signed.where("rare is not null").join(named, "name").where("doc_id = first")
            .select("doc_id", "n_shingles", "rare", "cells", "parity").dropDuplicates(["doc_id"]))
    lists = stored(sets.select("doc_id", "n_shingles", "rare").mapInArrow(entries, "shingle long, id long, n long, place long"), "lists")

    # Two sets per list stand for all: linear in the lists' length.
    # A second draw is for the sets that the first has not linked to the rest of their lists.
    answer = components(linked(with_two(lists.withColumn("answer", F.col("id")), 0, percent), sets, texts, percent))
    found = linked(with_two(unsettled(lists, answer), 1, percent), sets, texts, percent)
    answer = components(as_links(answer).unionAll(found))

    # What is left: sets in one list with different answers.
    band = F.floor(F.log(F.col("n").cast("double")) / np.log(100 / percent) + 1e-9)
    open_ = stored(unsettled(lists, answer).withColumn("band", band).join(sets.select(F.col("doc_id").alias("id"), "parity"), "id"), "open-lists")
    # The smaller set of a pair has more in common, relative to its size, so fewer of its rarest shingles suffice.
    first = open_.where(f"place * (100 + {percent}) <= n * (100 - {percent})")
    right = first.select("shingle", F.col("id").alias("with"), F.col("n").alias("m"), F.col("place").alias("at"),
                         F.col("answer").alias("own"), F.col("parity").alias("bits"), F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1)))).alias("band"))
    enough = (100 + percent) * F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at")) >= percent * (F.col("n") + F.col("m"))
    # Every bit that differs is a member of one set only.
    apart = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("bits")[k])) for k in range(CELLS // 64)), F.lit(0))
    enough &= (100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("m"))
    rest = (open_.join(right, ["shingle", "band"]).where((F.struct("m", "with") < F.struct("n", "id")) & (F.col("answer") != F.col("own")) & enough)
            .select(F.least("id", "with").alias("a"), F.greatest("id", "with").alias("b")).distinct())
    answer = components(as_links(answer).unionAll(linked(rest, sets, texts, percent)))
    return (signed.join(named, "name", "left").join(answer, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share at least 80% of their five-word shingles."""
    return near_duplicates(read(spark, root, "documents"))
