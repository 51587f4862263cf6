"""Moving finished orders out of the live tables, so that retries read only what can still change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.operators.keyed import spread_join
from zonedispatch.session import new_location
from zonedispatch.sources.table_io import write_and_read, write_set
from zonedispatch.sources.tables import read_table

ORDER_DELETED, COURIER_FREE = "order_deleted", "courier_free"


def finished(assignments: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Assignments with nothing left to deliver, with their order and courier as stored.

    That is so if the order was deleted, or if its courier is available. One courier, or the waiting marker,
    may hold a large share of all assignments, so they are dealt over tasks for the join with couriers.
    """
    rows = assignments.join(orders.withColumn("_stored", F.lit(True)), "order_id", "left")
    who = couriers.select("courier_id", F.col("name").alias("courier_name"), F.col("is_available").alias("_free"))
    rows = spread_join(rows, who, ["courier_id"], "order_id", "left")
    reason = F.when(F.col("_stored").isNull(), F.lit(ORDER_DELETED)).when(F.col("_free"), F.lit(COURIER_FREE))
    rows = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return rows.select("order_id", "courier_id", "reason", "courier_name", "details", "zone", "added_at")


def archive_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Writes the archive, and the orders and assignments that stay; both follow from the written archive."""
    assignments, orders = read_table(spark, folder, "assignments"), read_table(spark, folder, "delivery_orders")
    location = new_location(spark, "archive_finished_orders")
    archive = finished(assignments, orders, read_table(spark, folder, "couriers"))
    archive = write_and_read(spark, archive, f"{location}/archive")
    moved = archive.select("order_id")
    return {"archive": archive} | write_set(spark, f"{location}/tables", {
        "delivery_orders": orders.join(moved, "order_id", "left_anti"),
        "assignments": assignments.join(moved, "order_id", "left_anti"),
    })


def archive_finished_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The archived assignments, one row each, with the reason."""
    return archive_tables(spark, folder)["archive"]


# Reference SQL (DuckDB, tables as views under their names).
ARCHIVE_FINISHED_ORDERS_SQL = f"""
SELECT a.order_id, a.courier_id, CASE WHEN o.order_id IS NULL THEN '{ORDER_DELETED}' ELSE '{COURIER_FREE}' END AS reason,
       c.name AS courier_name, o.details, o.zone, o.added_at
FROM assignments a
LEFT JOIN delivery_orders o ON a.order_id = o.order_id
LEFT JOIN couriers c ON a.courier_id = c.courier_id
WHERE o.order_id IS NULL OR c.is_available
"""
