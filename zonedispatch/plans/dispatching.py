"""Dispatch rounds: matching, placing new orders, retrying waiting ones, reserving couriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.operators import dispatch
from zonedispatch.plans.changes import ORDER_FIELDS, new_order_ids
from zonedispatch.session import new_location
from zonedispatch.sources.table_io import write_and_read, write_set
from zonedispatch.sources.tables import read_table

# Round numbers feed the courier draw, so each kind of round shuffles afresh.
PLACE_ROUND = 0
RETRY_ROUND = 1


def dispatch_orders(spark: SparkSession, folder: str, seed: int = dispatch.DEFAULT_SEED) -> DataFrame:
    """Each stored order with a distinct available courier of its zone, or -1."""
    orders = read_table(spark, folder, "delivery_orders")
    couriers = read_table(spark, folder, "couriers")
    return dispatch.match(orders.select("order_id", "zone"), couriers, "order_id", seed, PLACE_ROUND).select(
        "order_id", "courier_id"
    )


def random_courier_pick(spark: SparkSession, folder: str, seed: int = dispatch.DEFAULT_SEED) -> DataFrame:
    """One uniformly drawn available courier per zone that has one."""
    return dispatch.random_pick(read_table(spark, folder, "couriers"), seed, PLACE_ROUND)


def reserve_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """The courier table with every courier named by an assignment marked unavailable."""
    couriers = read_table(spark, folder, "couriers")
    assignments = read_table(spark, folder, "assignments")
    new = dispatch.reserve(couriers, assignments)
    return write_set(spark, new_location(spark, "reserve_couriers"), {"couriers": new})["couriers"]


def pending_with_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting orders that still exist, with their current zone."""
    return dispatch.pending_with_zone(
        read_table(spark, folder, "assignments"), read_table(spark, folder, "delivery_orders")
    )


def retry_assignments(spark: SparkSession, folder: str, seed: int = dispatch.DEFAULT_SEED) -> DataFrame:
    """Serves live waiting orders with couriers free now; returns every assignment afterwards.

    The match set is written first, and both the new assignment table and the
    reserved courier table are derived from that one written set.
    """
    assignments = read_table(spark, folder, "assignments")
    orders = read_table(spark, folder, "delivery_orders")
    couriers = read_table(spark, folder, "couriers")
    loc = new_location(spark, "retry_assignments")
    matches = write_and_read(
        spark, dispatch.retry_matches(assignments, orders, couriers, seed, RETRY_ROUND), f"{loc}/matches"
    )
    out = write_set(
        spark,
        loc,
        {
            "assignments": dispatch.apply_matches(assignments, matches),
            "couriers": dispatch.reserve(couriers, matches),
        },
    )
    return out["assignments"]


def place_orders(spark: SparkSession, folder: str, seed: int = dispatch.DEFAULT_SEED) -> DataFrame:
    """Inserts the feed's new orders, dispatches them in seq order and reserves the couriers used."""
    orders = read_table(spark, folder, "delivery_orders")
    assignments = read_table(spark, folder, "assignments")
    couriers = read_table(spark, folder, "couriers")
    inserts = read_table(spark, folder, "order_feed").where(F.col("op") == "insert").select("seq", *ORDER_FIELDS)
    new = new_order_ids(orders, assignments, inserts).select("seq", "order_id", *ORDER_FIELDS)
    loc = new_location(spark, "place_orders")
    placed = write_and_read(spark, dispatch.match(new, couriers, "order_id", seed, PLACE_ROUND), f"{loc}/placed")
    write_set(
        spark,
        loc,
        {
            "delivery_orders": orders.unionByName(placed.select("order_id", *ORDER_FIELDS)),
            "assignments": assignments.unionByName(placed.select("order_id", "courier_id")),
            "couriers": dispatch.reserve(couriers, placed),
        },
    )
    return placed.select("seq", "order_id", *ORDER_FIELDS, "courier_id")


# Reference SQL (DuckDB, tables as views under their names), seed 42.
def _ranked_candidates_sql(round_no: int) -> str:
    return f"""
  SELECT courier_id, zone, row_number() OVER (
           PARTITION BY zone
           ORDER BY substr(md5('42:{round_no}:' || CAST(courier_id AS VARCHAR)), 1, 15), courier_id) AS k
  FROM couriers WHERE is_available AND zone IS NOT NULL"""


DISPATCH_ORDERS_SQL = f"""
WITH o AS (
  SELECT order_id, zone, row_number() OVER (PARTITION BY zone ORDER BY order_id) AS k
  FROM delivery_orders WHERE zone IS NOT NULL),
c AS ({_ranked_candidates_sql(PLACE_ROUND)})
SELECT d.order_id, coalesce(c.courier_id, -1) AS courier_id
FROM delivery_orders d
LEFT JOIN o ON d.order_id = o.order_id
LEFT JOIN c ON o.zone = c.zone AND o.k = c.k
"""

RANDOM_COURIER_PICK_SQL = f"""
SELECT zone, courier_id FROM ({_ranked_candidates_sql(PLACE_ROUND)}) WHERE k = 1
"""

RESERVE_COURIERS_SQL = """
SELECT courier_id, name, zone,
       CASE WHEN courier_id IN (SELECT courier_id FROM assignments WHERE courier_id <> -1)
            THEN false ELSE is_available END AS is_available
FROM couriers
"""

PENDING_WITH_ZONE_SQL = """
SELECT a.order_id, o.zone
FROM assignments a JOIN delivery_orders o ON a.order_id = o.order_id
WHERE a.courier_id = -1
"""

RETRY_ASSIGNMENTS_SQL = f"""
WITH p AS (
  SELECT a.order_id, o.zone, row_number() OVER (PARTITION BY o.zone ORDER BY a.order_id) AS k
  FROM assignments a JOIN delivery_orders o ON a.order_id = o.order_id
  WHERE a.courier_id = -1 AND o.zone IS NOT NULL),
c AS ({_ranked_candidates_sql(RETRY_ROUND)}),
m AS (SELECT p.order_id, c.courier_id FROM p JOIN c ON p.zone = c.zone AND p.k = c.k)
SELECT a.order_id, coalesce(m.courier_id, a.courier_id) AS courier_id
FROM assignments a LEFT JOIN m ON a.order_id = m.order_id
"""

PLACE_ORDERS_SQL = f"""
WITH top AS (
  SELECT coalesce(max(order_id), 0) AS m
  FROM (SELECT order_id FROM delivery_orders UNION ALL SELECT order_id FROM assignments)),
ins AS (SELECT DISTINCT seq, details, zone, added_at FROM order_feed WHERE op = 'insert'),
n AS (SELECT seq, (SELECT m FROM top) + row_number() OVER (ORDER BY seq) AS order_id, details, zone, added_at
      FROM ins),
o AS (SELECT order_id, zone, row_number() OVER (PARTITION BY zone ORDER BY order_id) AS k
      FROM n WHERE zone IS NOT NULL),
c AS ({_ranked_candidates_sql(PLACE_ROUND)})
SELECT n.seq, n.order_id, n.details, n.zone, n.added_at, coalesce(c.courier_id, -1) AS courier_id
FROM n LEFT JOIN o ON n.order_id = o.order_id LEFT JOIN c ON o.zone = c.zone AND o.k = c.k
"""
