"""Pack tokenized documents into fixed-length training sequences.

Best-fit packing needs only how many pieces there are of each length, and there
are at most ``max_tokens`` lengths. So the plan is made on that histogram, with
counts in place of documents, and says for the n-th piece of a length where it
goes. Pieces then take their places by a join on their rank within their length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridelake.llm.tables import Remembered, id_and, read, share, shared_value, slices, stored, texts_of, vocabulary

#: Words that the vocabulary's pattern splits as ``UNIT`` does, once they are in lower case: ASCII and accented Latin letters.
PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ž]*")
UNIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^a-zß-öø-ž0-9]+")
WORD_END = "</w>"  # how the last token of every unit ends
PLACES = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def ids_of(library: Tokenizer, text: str) -> np.ndarray:
    return np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


class WordEncoder:
    """Texts to token ids through the library, which sees each distinct unit once per worker.

    For vocabularies whose pre-tokens never hold white space: the ids of a text are
    then the ids of its words, one after the other. Many words differ only in case or
    in punctuation, so a new word is put together from its units, which are runs of
    letters or of other characters.
    """

    def __init__(self, definition: str, max_chars: int = 12_000_000):
        self.definition, self.library, self.for_units, self.ends = definition, None, None, None
        self.words, self.units = Remembered({"": b""}, max_chars=max_chars), Remembered(max_chars=max_chars // 2)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"library": None, "for_units": None, "ends": None}

    def open_library(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        by_space = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
        bare = json.loads(self.definition) | {"normalizer": None, "pre_tokenizer": by_space}  # units are split and in lower case
        self.library, self.for_units = Tokenizer.from_str(self.definition), Tokenizer.from_str(json.dumps(bare))
        for library in (self.library, self.for_units):
            library.no_truncation()
            library.no_padding()
        self.ends = np.zeros(self.library.get_vocab_size(), bool)
        self.ends[[i for token, i in self.library.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encode_units(self, units: list[str]) -> Iterator[bytes]:
        """Ids of units of one kind of character each; every one ends at its only word-end token."""
        for start in range(0, len(units), 200):
            ids = ids_of(self.for_units, " ".join(units[start:start + 200]))
            ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
            packed = ids.tobytes()
            yield from (packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        if self.library is None:
            self.open_library()
        plain = [PLAIN.fullmatch(word) is not None and "<|" not in word and "|>" not in word for word in words]
        split = [UNIT.findall(word.lower()) if easy else () for word, easy in zip(words, plain, strict=True)]
        found = iter(self.units.look_up(list(chain.from_iterable(split)), self.encode_units))
        for word, easy, units in zip(words, plain, split, strict=True):
            yield b"".join(islice(found, len(units))) if easy else ids_of(self.library, word).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        found = iter(self.words.look_up(list(chain.from_iterable(split)), self.encode_words))
        return [b"".join(islice(found, len(words))) for words in split]


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 4096, keep_ids: bool = False,
               id_col: str = "doc_id", text_col: str = "text", known_chars: int = 12_000_000) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``): documents as pieces of at most ``max_tokens``.

    Every document, an empty or null one too, ends with ``end_id``. Only documents
    longer than a sequence are cut. With ``keep_ids`` the packed ids come along.
    Workers remember ``known_chars`` characters of words; fewer save memory and take longer.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = share(docs.sparkSession, WordEncoder(file.read(), known_chars))
    rows = texts_of(docs, id_col, text_col)
    schema = id_and(rows, "piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)
    width, end = 4 * max_tokens, end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            source, piece, parts = [], [], []
            for i, packed in enumerate(shared_value(shared).encode(texts)):
                packed += end
                for start in range(0, len(packed), width):
                    source.append(i)
                    piece.append(start // width)
                    parts.append(packed[start:start + width])
            columns = [ids.take(pa.array(source, pa.int32())), pa.array(piece, pa.int32()),
                       pa.array([p * max_tokens for p in piece], pa.int64()),
                       pa.array([len(part) // 4 for part in parts], pa.int64()),
                       pa.array(map(zlib.crc32, parts), pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns[:len(schema)], schema.names)

    return rows.mapInArrow(run, schema)


def plan_places(counts: dict[int, int], max_tokens: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over a length histogram; rows as in ``PLACES``.

    A row places pieces ``first_rank..last_rank`` of one length, ``per_sequence``
    side by side in each of consecutive sequences from ``first_sequence`` on. Runs of
    alike sequences stay together, so the plan's size depends on the number of
    lengths, never on the number of pieces.
    """
    places: list[tuple[int, ...]] = []
    room: list[int] = []  # free space that some run of sequences has, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, how many)
    sequences = 0

    def leave(free: int, first: int, many: int) -> None:
        if free and many:
            if free not in runs:
                insort(room, free)
                runs[free] = []
            heapq.heappush(runs[free], (first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(room, length)
            if k < len(room):
                free = room[k]
                first, many = heapq.heappop(runs[free])
                if not runs[free]:
                    del runs[free], room[k]
            else:
                free, first, many = max_tokens, sequences, -(-left // (max_tokens // length))
                sequences += many
            each = free // length
            full = min(many, left // each)
            if full:
                places.append((length, rank, rank + full * each - 1, each, first, max_tokens - free))
                leave(free - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many and left:  # fewer than fill one sequence
                places.append((length, rank, rank + left - 1, left, first + full, max_tokens - free))
                leave(free - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(free, first + full, many - full)
    return places


def pack(pieces: DataFrame, max_tokens: int = 4096, rows_per_group: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: sequences filled from offset 0 without gaps.

    ``pieces`` needs ``doc_id, piece, length``, lengths from 1 to ``max_tokens``; it is read
    twice, so pass a stored table. A length that most pieces have is ranked in
    hashed groups of about ``rows_per_group`` pieces, whose sizes are then summed up.
    """
    spark = pieces.sparkSession
    total = pieces.count()
    group: Column = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(total // rows_per_group + 1)).alias("part")
    sizes = pieces.groupBy("length", group).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(plan_places(counts, max_tokens), PLACES).withColumnRenamed("length", "of_length")

    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("part", group).withColumn("place", F.row_number().over(within) - 1)
              .join(starts, ["length", "part"]).withColumn("rank", F.col("place") + F.col("earlier")))
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(places), (F.col("length") == F.col("of_length"))
                        & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select(*(pieces[c] for c in pieces.columns),
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + F.pmod(nth, F.col("per_sequence")) * F.col("length")).alias("offset")))


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(read(spark, root, "documents"))


def pack_documents(docs: DataFrame, known_chars: int = 12_000_000) -> DataFrame:
    """Tokenize, cut and pack documents with the word vocabulary; documents end with token 1."""
    return pack(stored(cut_pieces(docs, vocabulary("word_bpe_49k.json"), end_id=1, known_chars=known_chars), "pieces"))
