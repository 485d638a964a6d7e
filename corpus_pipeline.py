"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on everything the one before has
kept. All but the last return the columns of ``docs``. ``root`` holds the tables that
a stage needs besides, such as quality labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import jaccard, packing, quality, secrets, substrings
from stridelake.llm.tables import read, stored


def with_text(docs: DataFrame, text) -> DataFrame:
    """Exchange the text, and the count of its characters where the table has one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return quality.accept(docs, quality.train(docs, read(spark, root, "labels")))


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that are equal in id and text; only rows whose id occurs again are compared."""
    again = stored(docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows")).where("_rows > 1"), "repeated-ids")
    marked = docs.join(again, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    repeated = marked.where("_rows is not null").dropDuplicates(["doc_id", "text"])
    return marked.where("_rows is null").unionAll(repeated).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates, and only one row of it."""
    others = jaccard.near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return drop_repeated_rows(docs).join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages out of a document that an earlier one has; a cut through a character removes all of it."""
    kept = substrings.remove_repeats(docs, also=[name for name in docs.columns if name != "text"])
    text = F.when(F.col("n_removed") > 0, substrings.whole_characters("kept")).otherwise(F.col("kept").cast("string"))
    return with_text(kept.select("also.*", text.alias("text")), F.col("text")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask passwords, keys and tokens; the documents stay."""
    hidden = secrets.redact(docs)
    return with_text(hidden, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens; executors still hold memory of earlier stages, so workers remember less."""
    return packing.pack_documents(docs, known_chars=4_000_000)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
