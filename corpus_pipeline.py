"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and works on all rows that the one
before it kept; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.llm.exact_dedup import exact_duplicates, normalised
from nearbands.llm.near_dedup import near_duplicates
from nearbands.llm.packing import pack_documents
from nearbands.llm.quality_rules import judged, log_ratios
from nearbands.llm.substring_dedup import remove_repeated_passages
from nearbands.llm.tables import written
from nearbands.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; texts labelled good are the trusted ones."""
    weights = log_ratios(docs, read_table(spark, folder, "labels").where("quality = 1"))
    # The columns travel as one struct, so their names cannot clash with the statistics.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    # A filter on the verdict would be pushed below the statistics and repeat their
    # nested expressions, so the verdict is stored first.
    verdicts = written(judged(rows, weights).select("document", "kept"), "verdicts")
    return verdicts.where("kept").select("document.*")


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the row with the smallest ``doc_id``, once."""

    def key(digest) -> F.Column:
        return F.concat_ws(":", digest, F.col("doc_id").cast("string")).alias("key")

    kept = exact_duplicates(docs).where("kept").select(key(F.col("text_sha256"))).distinct()
    rows = docs.select(key(F.sha2(normalised(), 256)), F.struct(*docs.columns).alias("document"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that share 80 % of their five-word shingles keep one.  Rows without ``doc_id`` stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("document"))
    return rows.join(dropped, "doc_id", "left_anti").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 35 words that occur twice or more; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs, carry=[c for c in docs.columns if c not in ("doc_id", "text")], keep_layout=True)
    rows = cut.select("doc_id", "text", "carried.*")
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", keep_one_of_equal),
    ("near dedup", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is a table that the next one reads."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
