"""Streaming reads of feed and log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedispatch import schemas


def table_stream(
    spark: SparkSession, path: str, name: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of one table under ``path`` as a stream with the table's fixed schema.

    ``glob`` picks the table's files when a folder holds several tables; by
    default it is ``<name>.parquet``.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("pathGlobFilter", glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def trigger_options(available_now: bool = True, interval: str | None = None) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    return {"availableNow": True} if available_now or not interval else {"processingTime": interval}
