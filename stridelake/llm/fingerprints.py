"""Text fingerprints from improbable features, compared by bit overlap.

Every window of 64 bytes has an entropy; the rarer that entropy is in the corpus,
the more a window says about its text. Windows that are the rarest of their
neighbourhood again and again are a text's features. Their hashes go into a chain
of Bloom filters, each taking a fixed number of features. Two fingerprints are
alike as far as their filters share more set bits than chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stridelake.llm.tables import share, shared_value, slices, texts_of

WIDTH = 64  # bytes of a feature
LEVELS = 1024  # entropies told apart
POPULARITY = 16  # neighbourhoods, of 64, that a feature must win
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
SEGMENT = 1 << 20  # bytes worked on at a time
NEVER = np.int64(1) << 40

#: c * log2(c) in whole numbers, so that a running sum never drifts.
TERMS = np.array([0] + [round(c * np.log2(c) * 1024) for c in range(1, WIDTH + 1)], np.int64)


def levels(x: np.ndarray) -> np.ndarray:
    """Entropy level of every window of ``WIDTH`` bytes, 0 for one repeated byte."""
    n = len(x)
    order = np.argsort(x, kind="stable")
    at = np.arange(n, dtype=np.int32)
    place = x[order].astype(np.int32) * np.int32(n + 2 * WIDTH) + order.astype(np.int32)
    reach = np.searchsorted(place, place + np.int32(WIDTH - 1), side="right")  # behind the last equal byte in a window
    earlier, later = np.empty(n, np.int32), np.empty(n, np.int32)
    earlier[order] = at - np.cumsum(np.bincount(reach, minlength=n + 1))[:n]
    later[order] = reach - at - 1
    steps = np.diff(TERMS)
    added = steps[earlier]  # when a byte enters, behind the WIDTH - 1 before it
    gone = steps[later]  # when it leaves those after it
    first = TERMS[np.bincount(x[:WIDTH], minlength=256)].sum()
    sums = first + np.concatenate([[0], np.cumsum(added[WIDTH:] - gone[:n - WIDTH])])
    return (LEVELS - 1) - sums * (LEVELS - 1) // TERMS[WIDTH]


def inside(low: int, high: int, ends: np.ndarray) -> np.ndarray:
    """Which windows of the bytes from ``low`` to ``high`` lie in one text; ``ends`` are the texts' ends."""
    whole = np.ones(high - low - WIDTH + 1, bool)
    cut = ends[(ends > low) & (ends < high)] - low
    over = (cut[:, None] - np.arange(1, WIDTH)).ravel()
    whole[over[(over >= 0) & (over < len(whole))]] = False
    return whole


def rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy level, rarest first, from every window of all texts.

    Each task returns one count per level, whatever it has read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for _, texts in slices(batches):
            raw = [text.encode() for text in texts]
            x, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(part) for part in raw])
            for low in range(0, len(x) - WIDTH + 1, SEGMENT):
                high = min(len(x), low + SEGMENT + WIDTH - 1)
                counts += np.bincount(levels(x[low:high])[inside(low, high, ends)], minlength=LEVELS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["level", "n"])

    rows = texts_of(docs, docs.columns[0], text_col).mapInArrow(count, "level long, n long")
    total = np.zeros(LEVELS, np.int64)
    for row in rows.groupBy("level").sum("n").collect():
        total[row[0]] = row[1]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), total))] = np.arange(LEVELS)
    return ranks


def feature_starts(x: np.ndarray, ranks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where features start in texts laid end to end; ``ends`` are the texts' ends.

    No window reaches over a text's end, and the starts of two texts' windows are
    never less than a neighbourhood apart, so a text's features are its own.
    """
    found = []
    for core in range(0, len(x), SEGMENT):
        low, high = max(0, core - WIDTH), min(len(x), core + SEGMENT + 2 * WIDTH)
        if high - low < WIDTH:
            continue
        rank = ranks[levels(x[low:high])]
        rank[~inside(low, high, ends)] = NEVER
        pad = np.full(WIDTH, NEVER)
        key = np.concatenate([pad, rank, pad]) * (4 * SEGMENT)
        key = np.concatenate([key, np.full(-len(key) % WIDTH, NEVER * 4 * SEGMENT)])
        key += np.arange(len(key))  # the leftmost wins among equals
        rows = key.reshape(-1, WIDTH)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        winner = np.minimum(behind[:len(key) - WIDTH + 1], ahead[WIDTH - 1:]) % (4 * SEGMENT)
        wins = np.bincount(winner, minlength=len(key))[WIDTH:WIDTH + len(rank)]
        chosen = low + np.flatnonzero((wins >= POPULARITY) & (rank < NEVER))
        found.append(chosen[(chosen >= core) & (chosen < core + SEGMENT)])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chain_filters(features: list[int]) -> np.ndarray:
    """Bloom filters, one row each, that take ``FILTER_FEATURES`` hashes in turn."""
    hashes = np.array(features, np.uint64)
    bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(FEATURE_BITS):
        bits[row, ((hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    return np.packbits(bits, axis=1)


def fingerprints_of(texts: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    """Filters of each text. A text without features counts as one feature; an empty one has no filter."""
    raw = [text.encode() for text in texts]
    ends = np.cumsum([len(part) for part in raw] or [0])
    joined = b"".join(raw)
    starts = feature_starts(np.frombuffer(joined, np.uint8), ranks, ends)
    owner = np.searchsorted(starts, np.concatenate([[0], ends]))
    hashes = [xxhash.xxh3_64_intdigest(joined[start:start + WIDTH]) for start in starts.tolist()]
    return [chain_filters(hashes[a:b] or [xxhash.xxh3_64_intdigest(part)] * bool(part))
            for part, a, b in zip(raw, owner[:-1], owner[1:], strict=True)]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """0 to 1: how far the shorter chain's filters are found in the longer one.

    A filter pair's shared bits are counted from what two unrelated filters of
    their fill would share up to all bits of the emptier one.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) > len(other):
        one, other = other, one
    filled = np.bitwise_count(other).sum(axis=1, dtype=np.int64)
    scores = []
    for part in one:
        own = int(np.bitwise_count(part).sum())
        shared = np.bitwise_count(part & other).sum(axis=1, dtype=np.int64)
        chance, most = own * filled / FILTER_BITS, np.minimum(own, filled)
        scores.append(np.clip((shared - chance) / (most - chance), 0, 1).max())
    return float(np.mean(scores))


def fingerprint(rows: DataFrame, ranks: np.ndarray, columns: dict[str, str],
                alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints and compare some of them.

    ``columns`` maps text columns to the names of their fingerprints (base64 text; a
    column mapped to "" is only compared). ``alike`` names the likeness of two text
    columns. Null texts count as empty: two empty texts are alike, an empty and
    another one are not. Equal texts have equal fingerprints. Other columns stay;
    result names must not clash with them.
    """
    shared = share(rows.sparkSession, ranks)
    alike, kept = alike or {}, [name for name in rows.columns if name not in columns]
    named = {text: name for text, name in columns.items() if name}
    schema = T.StructType([rows.schema[name] for name in kept] + [T.StructField(name, T.StringType()) for name in named.values()]
                          + [T.StructField(name, T.DoubleType()) for name in alike])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = {name: [text or "" for text in part.column(name).to_pylist()] for name in columns}
                distinct = list(dict.fromkeys(text for column in texts.values() for text in column))
                of = dict(zip(distinct, fingerprints_of(distinct, shared_value(shared)), strict=True))
                written = {text: base64.b64encode(filters.tobytes()).decode() for text, filters in of.items()}
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in kept]
                    + [pa.array([written[text] for text in texts[name]], pa.string()) for name in named]
                    + [pa.array([likeness(of[a], of[b]) for a, b in zip(texts[x], texts[y], strict=True)], pa.float64())
                       for x, y in alike.values()], schema.names)

    return rows.mapInArrow(run, schema)
