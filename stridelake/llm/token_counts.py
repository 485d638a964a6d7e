"""Token counts per document without moving any text.

Two tiers, both inside the task that reads the text. A compact table of the
token counts of frequent pre-tokens (every whole word of the vocabulary, so its
size is bounded by the vocabulary) is broadcast; a pre-token missing there is
encoded once by the library and remembered in the worker's bounded cache.
Nothing is shuffled, and a document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.tables import Remembered, id_and, read, share, shared_value, slices, texts_of, vocabulary

SPACE = "▁"  # how the vocabulary writes a space
UNIT = re.compile(" +[^ ]*")


class PieceCounter:
    """Token counts of texts: broadcast with the frequent pre-tokens, it learns the others per worker."""

    def __init__(self, model: bytes):
        self.model, self.library = model, None
        self.counts = Remembered(frequent_words(model))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"library": None}

    def open(self) -> sentencepiece.SentencePieceProcessor:
        self.library = self.library or sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return self.library

    def encode(self, words: list[str]) -> list[int]:
        """Tokens of each word with the space before it.

        The word stands behind a letter whose own token is taken off again: at the
        start of a text the library would add a space by itself.
        """
        return [len(ids) - 1 for ids in self.open().encode(["a " + word for word in words], num_threads=1)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. One that writes a space's own sign goes to the library whole: there the sign joins real spaces."""
        split = [() if SPACE in text else words_of(text) for text in texts]
        self.counts.learn(chain.from_iterable(split), self.encode)
        return [len(self.open().encode(text)) if SPACE in text else sum(map(self.counts.__getitem__, words))
                for text, words in zip(texts, split, strict=True)]


def words_of(text: str) -> list[str]:
    """The text cut before every word, without the one space there; further spaces stay with the word."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [unit[1:] for unit in UNIT.findall(" " + text)]
    return text.split(" ") if text else []


def frequent_words(model: bytes) -> dict[str, int]:
    """Token counts of the vocabulary's whole words.

    Raises ValueError for a vocabulary with tokens that reach across the start of
    a word: there a sum over words would differ from the library's count.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary has tokens that span words")
    words = [piece[1:] for piece in pieces if piece[:1] == SPACE and SPACE not in piece[1:] and len(piece) > 1]
    return {word: len(ids) - 1 for word, ids in zip(words, library.encode(["a " + w for w in words]), strict=True)}


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row.

    Null and empty texts have no bytes and no tokens. Repeated rows and null ids
    are counted row by row; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = share(docs.sparkSession, PieceCounter(model))
    rows = texts_of(docs, id_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            tokens = pa.array(shared_value(shared).count(texts), pa.int64())
            size = pc.cast(pc.binary_length(pa.array(texts, pa.string())), pa.int64())
            yield pa.RecordBatch.from_arrays([ids, size, tokens, pc.greater(tokens, max_tokens)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, id_and(rows, "n_bytes long, n_tokens long, over_limit boolean"))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(read(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))
