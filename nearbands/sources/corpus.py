"""Corpus sources: any table of keyed texts, and several sources as one corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def documents_from_table(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Ready-made ``(key, text)`` rows from any table; the key is taken as a string."""
    return df.select(F.col(key_col).cast("string").alias("key"), F.col(text_col).cast("string").alias("text"))


def union_corpora(*sources: tuple[str, DataFrame]) -> DataFrame:
    """Concatenate ``(name, key/text DataFrame)`` sources, keeping every row and naming its source."""
    parts = [df.select("key", "text", F.lit(name).alias("source")) for name, df in sources]
    return reduce(lambda a, b: a.unionByName(b), parts)
