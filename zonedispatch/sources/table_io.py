"""Persisting tables to new locations and reading them back.

A location is written once and never overwritten, so a reader never sees a
half-replaced table, and a job that fails leaves earlier results intact. A set
of tables written together counts as complete only once its marker exists,
which is written after every table's own commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes a table to a location that must not exist yet."""
    df.write.format(fmt).mode("errorifexists").save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes a table to a new location and returns it read back with the same schema."""
    write_new(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_set(spark: SparkSession, location: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Writes several tables under one location, then its completion marker.

    Returns each table read back from where it was written.
    """
    out = {}
    for name, df in tables.items():
        out[name] = write_and_read(spark, df, f"{location}/{name}")
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    names.coalesce(1).write.mode("errorifexists").json(f"{location}/{COMPLETE_MARKER}")
    return out


def is_complete(spark: SparkSession, location: str) -> bool:
    """True once every table of a set written by ``write_set`` is committed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{location}/{COMPLETE_MARKER}/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    path, fs = _fs(spark, path)
    return bool(fs.exists(path))


def batch_sets(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(batch id, location) of every complete set written under ``root/batch=<id>/attempt=<x>``.

    Only the listing of directory names passes through the driver.
    """
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for batch in fs.listStatus(path):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch=")):
            continue
        for attempt in fs.listStatus(batch.getPath()):
            location = attempt.getPath().toString()
            if attempt.isDirectory() and is_complete(spark, location):
                found.append((int(name.split("=", 1)[1]), location))
    return sorted(found)
