"""Quality rules: text statistics and a log-likelihood ratio of hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted, one from trusted texts and one from
all texts of the corpus; a document's score is the mean over its n-grams of
``log p_trusted - log p_corpus``.  A text made of what trusted texts hardly
ever contain scores far below zero and is rejected.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbands.llm.tables import SPACE, text_or_empty

#: Buckets of the two multinomials; this bounds the weights that every task gets.
BUCKETS = 1 << 14
#: N-grams, dealt like those of the corpus, that are added to the trusted ones; with
#: few trusted texts the two multinomials are then nearly the same.
PRIOR = float(BUCKETS)
#: Documents whose mean log ratio is lower are rejected.
MIN_LOG_RATIO = -0.1
#: Words in a window whose repetition counts.
WINDOW = 8  # hashed as two, four and eight words


def word_array(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def joined_hashes(hashes: str, distance: int) -> Column:
    """Hash of each element with the one ``distance`` places on, as far as there is one."""
    n = F.greatest(F.size(hashes) - distance, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, distance + 1, n), lambda a, b: F.xxhash64(a, b))


def bucket(hash_: Column) -> Column:
    return F.pmod(hash_, F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """The weight of each bucket, from all n-grams of ``docs``.

    All texts whose ``doc_id`` is in ``trusted_ids`` make up the target.  Of every
    text only the buckets of its n-grams, two bytes each, are shuffled to meet the
    ids.  Without trusted n-grams all weights are zero.
    """
    trusted = trusted_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(1))
    hashes = F.transform(word_array(text_or_empty()), lambda w: F.xxhash64(w))
    counts = (
        docs.select("doc_id", hashes.alias("words"))
        .select("doc_id", F.concat("words", joined_hashes("words", 1)).alias("hashes"))
        .select("doc_id", F.transform("hashes", lambda h: bucket(h).cast("short")).alias("buckets"))
        .join(trusted.hint("shuffle_hash"), "doc_id", "left")  # the list of ids grows with the corpus
        .select("trusted", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("corpus"), F.count("trusted").alias("target"))
        .collect()  # at most one row for each bucket
    )
    if not any(row.target for row in counts):
        return [0.0] * BUCKETS
    total, trusted_total = sum(row.corpus for row in counts), sum(row.target for row in counts)
    weights = [0.0] * BUCKETS
    for row in counts:
        share = row.corpus / total
        weights[row.bucket] = log((row.target + PRIOR * share) / (trusted_total + PRIOR)) - log(share)
    return weights


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the hashes ``_hashes, _pairs`` of words and word pairs."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    hashed = docs.select(
        "*", word_array(text).alias("_words"), lines.alias("_lines"), symbols.cast("long").alias("n_symbols")
    ).select(
        *docs.columns,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # Only texts that repeat a window get past the first step: windows sorted by
    # hash, then the places of those whose neighbour is equal, then the words covered.
    own = [*hashed.columns, "_pairs"]
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    in_order = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = F.filter(
        "_sorted",
        lambda x, k: (k > 0) & (F.get("_sorted", k - 1)["h"] == x["h"])
        | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False)),
    )
    steps = F.transform(
        "_places", lambda p, k: F.least(F.coalesce(F.get("_places", k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))
    )
    return (
        hashed.select("*", joined_hashes("_hashes", 1).alias("_pairs"))
        .select("*", joined_hashes("_pairs", 2).alias("_fours"))
        .select(*own, joined_hashes("_fours", 4).alias("_windows"))
        .select(*own, F.when(repeats, in_order).alias("_sorted"))
        .select(*own, F.when(F.col("_sorted").isNotNull(), F.sort_array(F.transform(found, lambda x: x["i"]))).alias("_places"))
        .select(*own, F.coalesce(F.aggregate(steps, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"))
    )


def judged(docs: DataFrame, weights: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Add the statistics, ``log_ratio, base_failed`` and ``kept`` to every row of ``docs``.

    ``base_failed`` marks texts of under 20 words and texts of which over 30 %
    of the words lie in repeated windows.  Null and empty texts fail it.
    """
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda sum_, h: sum_ + F.get(table, bucket(h)))

    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        text_statistics(docs)
        .withColumn("log_ratio", (total("_hashes") + total("_pairs")) / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
        .drop("_hashes", "_pairs")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio))
    )


def quality_rules(docs: DataFrame, trusted_ids: DataFrame, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Judge every text of ``docs`` by the rules and by its mean log ratio.

    ``trusted_ids`` has the ``doc_id`` of texts known to be good.  Returns
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, log_ratio``, one row per row of ``docs``; repeated rows
    are judged alike.  With no trusted text the verdict is that of the base rules.
    """
    rows = docs.select("doc_id", "text")
    return judged(rows, log_ratios(rows, trusted_ids), min_log_ratio).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )
