"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nearbands.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder``; the schema comes from the table.

    The table may be one file or a folder of part files; files added to the
    folder later arrive as new micro-batches.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark takes a plain path for a folder; a pattern may also match a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Replace this batch's folder under ``base`` (idempotent under replay)."""
    df.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")


def earlier_batches(spark: SparkSession, base: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None when there are none)."""
    try:
        df = spark.read.parquet(base)
    except AnalysisException:
        return None
    return df.where(F.col("batch_id") < batch_id)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
