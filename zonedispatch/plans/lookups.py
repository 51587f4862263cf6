"""Bulk answers to the lookups the service serves one key at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.functions.routes import item_id
from zonedispatch.schemas import WAITING, ZONES
from zonedispatch.sources.tables import read_table


def requested_ids(requests: DataFrame, resource: str, name: str, method: str | None = "GET") -> DataFrame:
    """Distinct valid ids of /vN/<resource>/ID requests; repeats count once."""
    reqs = requests if method is None else requests.where(F.col("method") == method)
    ids = reqs.select(item_id(F.col("path"), resource).alias(name))
    return ids.where(F.col(name).isNotNull()).distinct()


def courier_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The stored record of every courier the request log looks up, if it exists."""
    keys = requested_ids(read_table(spark, folder, "api_requests"), "couriers", "courier_id")
    return read_table(spark, folder, "couriers").join(keys, "courier_id", "left_semi")


def order_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The stored record of every order the request log looks up, if it exists."""
    keys = requested_ids(read_table(spark, folder, "api_requests"), "orders", "order_id")
    return read_table(spark, folder, "delivery_orders").join(keys, "order_id", "left_semi")


def assignment_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """The assignment, possibly waiting, of every order the request log looks up."""
    keys = requested_ids(read_table(spark, folder, "api_requests"), "orders", "order_id")
    return read_table(spark, folder, "assignments").join(keys, "order_id", "left_semi")


def assignment_by_courier(spark: SparkSession, folder: str) -> DataFrame:
    """For every courier the log looks up, its assignment with the lowest order id.

    The minimum is taken per courier before the join, so a courier holding a
    large share of all assignments is reduced map-side and the join has unique
    keys on both sides.
    """
    keys = requested_ids(read_table(spark, folder, "api_requests"), "couriers", "courier_id")
    firsts = (
        read_table(spark, folder, "assignments")
        .where(F.col("courier_id") != F.lit(WAITING))
        .groupBy("courier_id")
        .agg(F.min("order_id").alias("order_id"))
    )
    return firsts.join(keys, "courier_id", "left_semi")


def available_by_zone(spark: SparkSession, folder: str, zone: str = "E") -> DataFrame:
    """Available couriers of one zone, compared as an exact string."""
    couriers = read_table(spark, folder, "couriers")
    return couriers.where((F.col("zone") == F.lit(zone)) & (F.col("is_available") == F.lit(True)))


def unassigned(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting assignments, those of deleted orders included."""
    return read_table(spark, folder, "assignments").where(F.col("courier_id") == F.lit(WAITING))


def invalid_zones(spark: SparkSession, folder: str, zones: tuple[str, ...] = ZONES) -> DataFrame:
    """Couriers and orders whose zone is not exactly one of the allowed codes."""
    bad = ~F.coalesce(F.col("zone").isin(*zones), F.lit(False))
    couriers = read_table(spark, folder, "couriers").where(bad)
    orders = read_table(spark, folder, "delivery_orders").where(bad)
    return couriers.select(F.lit("courier").alias("entity"), F.col("courier_id").alias("id"), "zone").unionByName(
        orders.select(F.lit("order").alias("entity"), F.col("order_id").alias("id"), "zone")
    )


def repaired_zone(zone, zones: tuple[str, ...] = ZONES):
    """The allowed code a zone becomes once outer white space goes and letters are upper-cased, else null."""
    bare = F.btrim(zone, F.lit(" \t\r\n"))
    return F.when(bare.isin(*zones, *[z.lower() for z in zones]), F.upper(bare))


def zone_repairs(spark: SparkSession, folder: str, zones: tuple[str, ...] = ZONES) -> DataFrame:
    """Couriers and orders with an invalid zone that trimming and upper-casing would make valid.

    A variant such as ' S' or 'e' never matches in dispatch; this lists each
    row where the fix is unambiguous, with the code it would become.
    """
    invalid = invalid_zones(spark, folder, zones)
    fixed = repaired_zone(F.col("zone"), zones)
    return invalid.select("entity", "id", "zone", fixed.alias("repaired_zone")).where(
        F.col("repaired_zone").isNotNull()
    )


def courier_for_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every assignment beside the record of its courier; nulls when waiting or unknown."""
    assignments = read_table(spark, folder, "assignments")
    couriers = read_table(spark, folder, "couriers")
    # Waiting orders all share one courier id, so they stay out of the join.
    waits = F.col("courier_id") == F.lit(WAITING)
    matched = assignments.where(~waits).join(couriers, "courier_id", "left")
    columns = ["order_id", "courier_id", "name", "zone", "is_available"]
    return matched.select(columns).unionByName(assignments.where(waits).select("order_id", "courier_id"), True)


def orders_for_courier(spark: SparkSession, folder: str) -> DataFrame:
    """Every existing order given to a courier, one row per courier and order."""
    matched = read_table(spark, folder, "assignments").where(F.col("courier_id") != F.lit(WAITING))
    orders = read_table(spark, folder, "delivery_orders")
    return matched.join(orders, "order_id").select("courier_id", "order_id", "details", "zone", "added_at")


# Reference SQL (DuckDB, tables as views under their names).
_GET_IDS = """
  SELECT TRY_CAST(regexp_extract(path, '^/v[12]/{resource}/([0-9]+)$', 1) AS BIGINT)
  FROM api_requests WHERE method = 'GET'"""

COURIER_BY_ID_SQL = f"""
SELECT courier_id, name, zone, is_available FROM couriers
WHERE courier_id IN ({_GET_IDS.format(resource='couriers')})
"""

ORDER_BY_ID_SQL = f"""
SELECT order_id, details, zone, added_at FROM delivery_orders
WHERE order_id IN ({_GET_IDS.format(resource='orders')})
"""

ASSIGNMENT_BY_ORDER_SQL = f"""
SELECT order_id, courier_id FROM assignments
WHERE order_id IN ({_GET_IDS.format(resource='orders')})
"""

ASSIGNMENT_BY_COURIER_SQL = f"""
SELECT courier_id, min(order_id) AS order_id FROM assignments
WHERE courier_id <> -1 AND courier_id IN ({_GET_IDS.format(resource='couriers')})
GROUP BY courier_id
"""

AVAILABLE_BY_ZONE_SQL = """
SELECT courier_id, name, zone, is_available FROM couriers WHERE zone = 'E' AND is_available
"""

UNASSIGNED_SQL = "SELECT order_id, courier_id FROM assignments WHERE courier_id = -1"

INVALID_ZONES_SQL = """
SELECT 'courier' AS entity, courier_id AS id, zone FROM couriers
WHERE zone IS NULL OR zone NOT IN ('N', 'S', 'E', 'W')
UNION ALL
SELECT 'order', order_id, zone FROM delivery_orders
WHERE zone IS NULL OR zone NOT IN ('N', 'S', 'E', 'W')
"""

COURIER_FOR_ORDER_SQL = """
SELECT a.order_id, a.courier_id, c.name, c.zone, c.is_available
FROM assignments a LEFT JOIN couriers c ON a.courier_id = c.courier_id
"""

ORDERS_FOR_COURIER_SQL = """
SELECT a.courier_id, o.order_id, o.details, o.zone, o.added_at
FROM assignments a JOIN delivery_orders o ON a.order_id = o.order_id
WHERE a.courier_id <> -1
"""

ZONE_REPAIRS_SQL = f"""
SELECT entity, id, zone, upper(regexp_replace(zone, '^\\s+|\\s+$', '', 'g')) AS repaired_zone
FROM ({INVALID_ZONES_SQL})
WHERE upper(regexp_replace(zone, '^\\s+|\\s+$', '', 'g')) IN ('N', 'S', 'E', 'W')
"""
