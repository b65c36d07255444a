"""The operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.llm.byte_bpe import decode_ids, encode_texts
from nearbands.llm.exact_dedup import exact_duplicates
from nearbands.llm.license_scan import scan_licenses
from nearbands.llm.line_quality import score_quality
from nearbands.llm.main_text import extract_main_text
from nearbands.llm.near_dedup import near_duplicates
from nearbands.llm.packing import pack_documents
from nearbands.llm.quality_rules import quality_rules
from nearbands.llm.ranked_search import best_documents
from nearbands.llm.residual_packing import pack_whole_documents
from nearbands.llm.substring_dedup import remove_repeated_passages
from nearbands.llm.suffix_dedup import remove_repeated_strings
from nearbands.sources.tables import read_table


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which row of each stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document; texts labelled good are the trusted ones."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return quality_rules(read_table(spark, folder, "documents"), trusted)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of 35 words that occur twice or more."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 400 bytes that occur twice or more."""
    found = remove_repeated_strings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def pack_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in sequences of 2048."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path, with_ids=False)


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents"), path)
    return decode_ids(encoded, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles of three words."""
    return near_duplicates(read_table(spark, folder, "documents"), k=3, percent=85)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    return score_quality(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )


def pack_corpus_whole(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in sequences of 1024, cut only if it is longer."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_whole_documents(read_table(spark, folder, "documents"), path, with_ids=False)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
