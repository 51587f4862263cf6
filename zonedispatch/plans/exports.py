"""Exports, persisted copies and text forms of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.functions.times import format_time
from zonedispatch.session import new_location
from zonedispatch.sources.json_export import encode, write_json_lines
from zonedispatch.sources.table_io import write_set
from zonedispatch.sources.tables import read_table

STORED = ("couriers", "delivery_orders", "assignments")


def _export(spark: SparkSession, folder: str, table: str, key: str) -> DataFrame:
    records = encode(read_table(spark, folder, table), key)
    write_json_lines(records, f"{new_location(spark, f'{table}_json')}/records")
    return records


def couriers_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON record per courier, also written as JSON lines."""
    return _export(spark, folder, "couriers", "courier_id")


def orders_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON record per order, placement time as text, also written as JSON lines."""
    return _export(spark, folder, "delivery_orders", "order_id")


def assignments_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON record per assignment, waiting rows included, also written as JSON lines."""
    return _export(spark, folder, "assignments", "order_id")


def table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the three stored tables to a new location and counts each one read back."""
    tables = {name: read_table(spark, folder, name) for name in STORED}
    back = write_set(spark, new_location(spark, "table_write"), tables)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, df in back.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def normalize_added_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's placement time as stored text, which reads back as the same timestamp."""
    orders = read_table(spark, folder, "delivery_orders")
    return orders.select("order_id", format_time(F.col("added_at")).alias("added_at_text"))


# Reference SQL (DuckDB, tables as views under their names).
TABLE_WRITE_SQL = """
SELECT 'couriers' AS table_name, count(*) AS row_count FROM couriers
UNION ALL SELECT 'delivery_orders', count(*) FROM delivery_orders
UNION ALL SELECT 'assignments', count(*) FROM assignments
"""

NORMALIZE_ADDED_AT_SQL = """
SELECT order_id,
       strftime(added_at, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN epoch_us(added_at) % 1000000 = 0 THEN ''
               ELSE '.' || rtrim(lpad(CAST(((epoch_us(added_at) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0'), '0')
          END AS added_at_text
FROM delivery_orders
"""
