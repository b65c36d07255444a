"""Helpers shared by the jobs: side tables and report locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearbands.plans.store import store_root


def write_side_table(spark: SparkSession, kind: str, name: str, df: DataFrame) -> str:
    """Replace a side table (quarantine, report) of this store: ``<root>/<kind>/<name>``."""
    path = f"{store_root(spark)}/{kind}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def quarantine(spark: SparkSession, name: str, rejected: DataFrame) -> str:
    """Keep rejected input rows, with their reason, out of the results."""
    return write_side_table(spark, "quarantine", name, rejected)


def report(spark: SparkSession, name: str, df: DataFrame) -> str:
    return write_side_table(spark, "reports", name, df)
