"""Byte-level BPE: text to token ids by merge ranks, and back to bytes.

Two tiers resolve a pre-token. A minimal perfect hash over the vocabulary finds
pre-tokens that are tokens as they stand. The others are merged from single
bytes: the bytes form a linked list, and a heap yields the lowest-ranked (and
then leftmost) adjacent pair. Both tiers run inside the task that reads the text,
with a bounded memory of pre-tokens already resolved.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.tables import Remembered, id_and, read, share, shared_value, slices, texts_of, vocabulary

#: Where the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def spread(hashed: int, seed: int) -> int:
    """Mix a 64-bit hash with a displacement."""
    mixed = ((hashed ^ (seed * 0x9E3779B97F4A7C15 & MASK)) * 0xBF58476D1CE4E5B9) & MASK
    return mixed ^ (mixed >> 31)


class PerfectHash:
    """Minimal perfect hash from token bytes to rank: as many slots as keys.

    Keys are dealt to buckets; each bucket stores the displacement that sends its
    keys to free slots. A bucket of one key stores its slot itself, as a negative
    number. A looked-up key is compared with the key in its slot.
    """

    def __init__(self, ranks: dict[bytes, int]):
        keys = list(ranks)
        self.size = size = len(keys)
        self.buckets = max(1, size // 3)
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, h in enumerate(hashes):
            members[h % self.buckets].append(i)
        self.displacement = [0] * self.buckets
        self.keys: list[bytes] = [b""] * size
        self.ranks = [0] * size
        taken = bytearray(size)
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        singles = []
        for bucket in order:
            own = members[bucket]
            if len(own) < 2:
                singles += [bucket] * len(own)
                continue
            seed, slots = 0, []
            while len(slots) < len(own):
                seed += 1
                slots = []
                for i in own:
                    slot = spread(hashes[i], seed) % size
                    if taken[slot] or slot in slots:
                        break
                    slots.append(slot)
            self.displacement[bucket] = seed
            for i, slot in zip(own, slots, strict=True):
                taken[slot] = 1
                self.keys[slot], self.ranks[slot] = keys[i], ranks[keys[i]]
        free = (slot for slot in range(size) if not taken[slot])
        for bucket, slot in zip(singles, free, strict=True):
            i = members[bucket][0]
            self.displacement[bucket] = -slot - 1
            self.keys[slot], self.ranks[slot] = keys[i], ranks[keys[i]]

    def get(self, key: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacement[h % self.buckets]
        slot = -d - 1 if d < 0 else spread(h, d) % self.size
        return self.ranks[slot] if self.keys[slot] == key else None


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge a pre-token's bytes, lowest rank first and leftmost among equals."""
    n = len(token)
    rank_of, push, pop = ranks.get, heapq.heappush, heapq.heappop
    after, before = list(range(1, n + 2)), list(range(-1, n))
    stop = after[:]  # where the part starting here ends; 0 once it is part of another
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(token[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, end = pop(heap)
        right = after[left]
        if not stop[left] or right >= n or stop[right] != end:
            continue  # one of the two parts has changed since
        stop[left], stop[right] = end, 0
        after[left] = following = after[right]
        before[following] = left
        if following < n and (rank := rank_of(token[left:stop[following]])) is not None:
            push(heap, (rank, left, stop[following]))
        if left and (rank := rank_of(token[before[left]:end])) is not None:
            push(heap, (rank, before[left], end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[token[i:stop[i]]])
        i = after[i]
    return ids


class Encoder:
    """Texts to ids; each worker remembers what it has resolved.

    A text is first cut at its single spaces between two other characters, where
    the pattern always starts a new match. What stands between two such cuts is
    resolved once, by the pattern and the two tiers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.vocabulary, self.pattern = ranks, PerfectHash(ranks), pattern
        self.tokens, self.words = Remembered(max_chars=4_000_000), Remembered(max_chars=12_000_000)

    def resolve(self, tokens: list[str]) -> Iterator[bytes]:
        for token in tokens:
            raw = token.encode()
            rank = self.vocabulary.get(raw)
            yield np.array([rank] if rank is not None else merge_bytes(raw, self.ranks), "<u4").tobytes()

    def matches(self, texts: list[str]) -> list[bytes]:
        split = list(map(regex.compile(self.pattern).findall, texts))
        self.tokens.learn(chain.from_iterable(split), self.resolve)
        return [b"".join(map(self.tokens.__getitem__, tokens)) for tokens in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [text.split(" ") for text in texts]
        self.words.learn(chain.from_iterable(words[1:] for words in split),
                         lambda words: self.matches([" " + word for word in words]))
        single = [not any(map(touches_space, set(words))) for words in split]
        starts = iter(self.matches([words[0] if alone else text for words, alone, text in zip(split, single, texts, strict=True)]))
        return [b"".join([next(starts), *(map(self.words.__getitem__, words[1:]) if alone else ())])
                for words, alone in zip(split, single, strict=True)]


def touches_space(word: str) -> bool:
    """Whether white space stands next to the space that ended or began this word."""
    return not word or word[0].isspace() or word[-1].isspace()


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: token ids of every text as little-endian 32-bit integers.

    Null and empty texts give no ids. Strings that name special tokens are
    ordinary text. Rows are encoded one by one; other columns are ignored.
    """
    shared = share(docs.sparkSession, Encoder(read_ranks(ranks_path), pattern))
    rows = texts_of(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(shared_value(shared).encode(texts), pa.binary())], ["doc_id", "ids"])

    return rows.mapInArrow(run, id_and(rows, "ids binary"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, bytes``: the bytes that the ids stand for."""
    shared = share(encoded.sparkSession, {rank: token for token, rank in read_ranks(ranks_path).items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = shared_value(shared).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                text = [b"".join(map(token_of, np.frombuffer(ids, "<u4").tolist())) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.select(["doc_id", "ids"]).columns, pa.array(text, pa.binary())],
                                                 ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, id_and(encoded, "ids binary, bytes binary"))


def digests(decoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded and decoded texts."""
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def run_byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return digests(decode(encode(read(spark, root, "documents"), ranks), ranks))
