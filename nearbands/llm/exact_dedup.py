"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed number of bytes.  The distinct blocks are
sorted and numbered, so equal blocks, and only they, share an integer name.
Then adjacent names are paired and the distinct pairs are numbered in the same
way, until one name is left for each document.  Unlike a digest this identity
cannot collide.  A text whose length and 64-bit hash no other text has is known
to be alone and needs no name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearbands.llm.tables import SPACE, text_or_empty, written

#: Sorting runs inside this many hash ranges, each of which is one window partition.
NAME_RANGES = 1 << 16


def normalised(text: str = "text") -> Column:
    """The text with every run of white space replaced by one space; null is empty."""
    return F.regexp_replace(text_or_empty(text), SPACE, " ")


def named(distinct_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``name``: a number that depends on the set of distinct keys only.

    Keys are spread over hash ranges and numbered in sorted order within each,
    so a name is the same on every run and no single task sorts everything.
    """
    spread = F.pmod(F.xxhash64(*keys), F.lit(NAME_RANGES))
    order = Window.partitionBy("_range").orderBy(*keys)
    return (
        distinct_keys.withColumn("_range", spread)
        .withColumn("name", F.shiftleft(F.col("_range"), 44) + F.row_number().over(order))
        .drop("_range")
    )


def text_identities(texts: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Name the texts of ``doc_id, text, text_sha256``; returns ``doc_id, text_sha256, n_blocks, name``.

    Rows have equal texts exactly when their ``n_blocks`` and ``name`` are equal.
    """
    raw = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_sha256", F.col("text").cast("binary").alias("bytes")
    )
    n_blocks = F.greatest(F.ceil(F.octet_length("bytes") / block_bytes), F.lit(1)).cast("int")
    cut = F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda i: F.substr("bytes", i * block_bytes + 1, F.lit(block_bytes)),
    )
    blocks = raw.withColumn("n_blocks", n_blocks).select(
        "row", "doc_id", "text_sha256", "n_blocks", F.posexplode(cut).alias("pos", "block")
    )
    names = named(blocks.select("block").distinct(), ["block"])
    level = written(
        blocks.join(names, "block").select(
            "row",
            "pos",
            "n_blocks",
            "name",
            # Only a document's first block carries what belongs to the document.
            F.when(F.col("pos") == 0, F.col("doc_id")).alias("doc_id"),
            F.when(F.col("pos") == 0, F.col("text_sha256")).alias("text_sha256"),
        ),
        "block-names",
    )
    heads = level.where("pos = 0").select("row", "doc_id", "text_sha256", "n_blocks", "name")
    most = level.agg(F.max("n_blocks")).first()[0] or 1
    if most == 1:
        return heads.drop("row")

    several = level.where("n_blocks > 1").select("row", "pos", "name")
    while most > 1:
        pairs = (
            several.groupBy("row", F.shiftright("pos", 1).alias("pos"))
            .agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                # An odd block at the end is paired with 0, which names nothing.
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(0)).alias("right"),
            )
        )
        pair_names = named(pairs.select("left", "right").distinct(), ["left", "right"])
        several = written(pairs.join(pair_names, ["left", "right"]).select("row", "pos", "name"), "pair-names")
        most = (most + 1) // 2
    return (
        heads.where("n_blocks > 1").drop("name").join(several.select("row", "name"), "row")
        .unionByName(heads.where("n_blocks = 1"))
        .drop("row")
    )


def exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Groups of equal texts, one row per row of ``docs``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: ``keep_id`` is
    the smallest ``doc_id`` of the group and ``kept`` marks its row.  A null
    text counts as empty.  A null ``doc_id`` is kept only if its whole group
    has none.  Rows that repeat a ``doc_id`` and its text are all marked alike.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", normalised().alias("text")).select(
        "doc_id", "text", F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("hash")
    )
    digests = written(texts.select("doc_id", "n_bytes", "hash", F.sha2("text", 256).alias("text_sha256")), "digests")
    alike = ["n_bytes", "hash"]
    shared = digests.groupBy(*alike).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*alike)
    rows = text_identities(
        texts.join(shared, alike, "left_semi").withColumn("text_sha256", F.sha2("text", 256)), block_bytes
    )
    groups = rows.groupBy("n_blocks", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    alone = digests.join(shared, alike, "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    return (
        rows.join(groups, ["n_blocks", "name"])
        .select("doc_id", "keep_id", "group_size", "text_sha256")
        .unionByName(alone)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
