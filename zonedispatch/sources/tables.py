"""Scans of the stored tables and feeds, always with their fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedispatch import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one table of a folder of Parquet tables with its declared schema.

    The schema is given rather than inferred, so column order and types are
    fixed and Spark only reads the columns a plan uses.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def courier_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every courier as stored."""
    return read_table(spark, folder, "couriers")


def order_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery order as stored."""
    return read_table(spark, folder, "delivery_orders")


def assignment_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every assignment, waiting rows and rows of deleted orders included."""
    return read_table(spark, folder, "assignments")


# Reference SQL (DuckDB, tables as views under their names).
COURIER_SCAN_SQL = "SELECT courier_id, name, zone, is_available FROM couriers"
ORDER_SCAN_SQL = "SELECT order_id, details, zone, added_at FROM delivery_orders"
ASSIGNMENT_SCAN_SQL = "SELECT order_id, courier_id FROM assignments"
