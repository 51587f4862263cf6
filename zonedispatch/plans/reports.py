"""Operational reports over the stored tables, the feeds and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonedispatch.functions.amounts import plain_decimal
from zonedispatch.functions.routes import item_id
from zonedispatch.functions.times import hour_start, micros_between, minutes_between
from zonedispatch.operators import dispatch
from zonedispatch.operators.keyed import one_per_seq
from zonedispatch.operators.scan import Running, running
from zonedispatch.schemas import WAITING
from zonedispatch.sources.requests import dedup_log
from zonedispatch.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 16)
# Relative rank error of the wait quantiles is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def zone_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone, live waiting orders against available couriers, and the shortfall."""
    pending = dispatch.pending_with_zone(
        read_table(spark, folder, "assignments"), read_table(spark, folder, "delivery_orders")
    )
    waiting = pending.where(F.col("zone").isNotNull()).groupBy("zone").agg(F.count(F.lit(1)).alias("waiting_orders"))
    free = (
        dispatch.candidates(read_table(spark, folder, "couriers"))
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("available_couriers"))
    )
    both = waiting.join(free, "zone", "full")
    w = F.coalesce("waiting_orders", F.lit(0))
    a = F.coalesce("available_couriers", F.lit(0))
    return both.select(
        "zone",
        w.alias("waiting_orders"),
        a.alias("available_couriers"),
        F.greatest(w - a, F.lit(0)).alias("shortfall"),
    )


def courier_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier named in assignments: orders held, how many still exist, and whether it is known."""
    matched = read_table(spark, folder, "assignments").where(F.col("courier_id") != F.lit(WAITING))
    live = read_table(spark, folder, "delivery_orders").select("order_id", F.lit(1).alias("_live"))
    per = (
        matched.join(live, "order_id", "left")
        .groupBy("courier_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("_live").alias("live_orders"))
    )
    known = read_table(spark, folder, "couriers").select("courier_id", F.lit(True).alias("_known"))
    return per.join(known, "courier_id", "left").select(
        "courier_id", "orders", "live_orders", F.coalesce("_known", F.lit(False)).alias("known")
    )


def assignment_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments pointing at a deleted order or an unknown courier, one row per problem."""
    assignments = read_table(spark, folder, "assignments")
    orders = read_table(spark, folder, "delivery_orders").select("order_id")
    couriers = read_table(spark, folder, "couriers").select("courier_id")
    no_order = assignments.join(orders, "order_id", "left_anti").withColumn("problem", F.lit("order_missing"))
    no_courier = (
        assignments.where(F.col("courier_id") != F.lit(WAITING))
        .join(couriers, "courier_id", "left_anti")
        .withColumn("problem", F.lit("courier_missing"))
    )
    cols = ["order_id", "courier_id", "problem"]
    return no_order.select(cols).unionByName(no_courier.select(cols))


def orders_without_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders that have no assignment row at all."""
    orders = read_table(spark, folder, "delivery_orders")
    assignments = read_table(spark, folder, "assignments").select("order_id")
    return orders.join(assignments, "order_id", "left_anti").select("order_id", "zone", "added_at")


def busiest_courier_targets(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The courier ids the request log targets most often, ties broken by the lower id."""
    reqs = dedup_log(read_table(spark, folder, "api_requests"))
    ids = reqs.select(item_id(F.col("path"), "couriers").alias("courier_id")).where(F.col("courier_id").isNotNull())
    counts = ids.groupBy("courier_id").agg(F.count(F.lit(1)).alias("requests"))
    best = counts.orderBy(F.col("requests").desc(), F.col("courier_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("courier_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "courier_id", "requests")


def late_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests received earlier than some request of lower seq, and by how much.

    The latest receive time of all lower seqs is a running maximum over the
    whole log, computed as a bucketed scan so it does not need one task.
    """
    reqs = dedup_log(read_table(spark, folder, "api_requests")).select("seq", "received_at")
    scanned = running(reqs, [], ["seq"], [Running("ahead", "max", F.col("received_at"), inclusive=False)])
    late = scanned.where(F.col("received_at") < F.col("ahead"))
    return late.select("seq", "received_at", micros_between(F.col("received_at"), F.col("ahead")).alias("behind_us"))


def _waiting_ages(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    waiting = read_table(spark, folder, "assignments").where(F.col("courier_id") == F.lit(WAITING)).select("order_id")
    orders = read_table(spark, folder, "delivery_orders").select("order_id", "zone", "added_at")
    # Whole minutes, truncated toward zero, so a placement after as_of gives a negative wait.
    at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    wait = minutes_between(F.col("added_at"), at)
    return waiting.join(orders, "order_id").select("order_id", "zone", "added_at", wait.cast("long").alias("wait_minutes"))


def waiting_order_age(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live waiting orders with the whole minutes each has waited at ``as_of``."""
    return _waiting_ages(spark, folder, as_of)


def waiting_age_quantiles(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per zone, the count and approximate median and 90th percentile of live waits."""
    ages = _waiting_ages(spark, folder, as_of).where(F.col("zone").isNotNull() & F.col("wait_minutes").isNotNull())
    q = F.percentile_approx("wait_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    per = ages.groupBy("zone").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per.select("zone", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def distinct_couriers_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, how many distinct couriers the request log touches.

    Counted exactly: Spark aggregates distinct (hour, courier) pairs map-side
    first, so even the busiest courier adds one row per hour and partition. A
    HyperLogLog sketch would be lighter but misses by one or more at the small
    hourly counts of a quiet hour, which is a large relative error there.
    """
    reqs = read_table(spark, folder, "api_requests")
    touched = reqs.select(
        hour_start(F.col("received_at")).alias("window_start"),
        item_id(F.col("path"), "couriers").alias("courier_id"),
    ).where(F.col("courier_id").isNotNull())
    return touched.groupBy("window_start").agg(F.count_distinct("courier_id").cast("double").alias("couriers"))


def availability_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Courier patches that flip availability against the courier's previous known value.

    The previous patch of the same courier is a running "last" per courier,
    bucketed by seq so a courier with a large share of all patches still spreads.
    """
    patches = read_table(spark, folder, "courier_feed").where(
        (F.col("op") == "patch") & F.col("is_available").isNotNull()
    )
    patches = one_per_seq(patches).select("seq", "courier_id", "is_available")
    scanned = running(
        patches, ["courier_id"], ["seq"], [Running("_prev", "last", F.col("is_available"), inclusive=False)]
    )
    stored = read_table(spark, folder, "couriers").select("courier_id", F.col("is_available").alias("_stored"))
    joined = scanned.join(stored, "courier_id", "left")
    first = F.col("_prev").isNull()
    keep = F.when(first, F.col("_stored").isNull() | (F.col("is_available") != F.col("_stored"))).otherwise(
        F.col("is_available") != F.col("_prev")
    )
    return joined.where(keep).select("seq", "courier_id", "is_available")


def product_sales_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales record beside the total of its product, repeated rows counted each time.

    Totals are a grouped sum, which Spark combines map-side, joined back on the
    product with null-safe equality so null products form one group. A window
    per product would put the largest product in a single task.
    """
    sales = read_table(spark, folder, "salesfact").withColumn("_value", plain_decimal(F.col("value")))
    totals = sales.groupBy("product").agg(F.sum("_value").alias("_total")).alias("_t")
    joined = sales.alias("_s").join(totals, F.col("_s.product").eqNullSafe(F.col("_t.product")), "left")
    return joined.select(
        F.col("_s.key").alias("key"),
        F.col("_s.sales_date").alias("sales_date"),
        F.col("_s.product").alias("product"),
        F.col("_s._value").alias("value"),
        F.col("_t._total").cast("decimal(18,2)").alias("total_sales"),
    )


# Reference SQL (DuckDB, tables as views under their names).
ZONE_BACKLOG_SQL = """
WITH w AS (SELECT o.zone, count(*) AS n FROM assignments a JOIN delivery_orders o ON a.order_id = o.order_id
           WHERE a.courier_id = -1 AND o.zone IS NOT NULL GROUP BY o.zone),
c AS (SELECT zone, count(*) AS n FROM couriers WHERE is_available AND zone IS NOT NULL GROUP BY zone)
SELECT coalesce(w.zone, c.zone) AS zone, coalesce(w.n, 0) AS waiting_orders,
       coalesce(c.n, 0) AS available_couriers, greatest(coalesce(w.n, 0) - coalesce(c.n, 0), 0) AS shortfall
FROM w FULL OUTER JOIN c ON w.zone = c.zone
"""

COURIER_LOAD_SQL = """
SELECT a.courier_id, count(*) AS orders, count(o.order_id) AS live_orders,
       a.courier_id IN (SELECT courier_id FROM couriers) AS known
FROM assignments a LEFT JOIN delivery_orders o ON a.order_id = o.order_id
WHERE a.courier_id <> -1
GROUP BY a.courier_id
"""

ASSIGNMENT_INTEGRITY_SQL = """
SELECT order_id, courier_id, 'order_missing' AS problem FROM assignments
WHERE order_id NOT IN (SELECT order_id FROM delivery_orders)
UNION ALL
SELECT order_id, courier_id, 'courier_missing' FROM assignments
WHERE courier_id <> -1 AND courier_id NOT IN (SELECT courier_id FROM couriers)
"""

ORDERS_WITHOUT_ASSIGNMENT_SQL = """
SELECT order_id, zone, added_at FROM delivery_orders
WHERE order_id NOT IN (SELECT order_id FROM assignments)
"""

BUSIEST_COURIER_TARGETS_SQL = """
WITH r AS (SELECT DISTINCT seq, path FROM api_requests),
t AS (SELECT TRY_CAST(regexp_extract(path, '^/v[12]/couriers/([0-9]+)$', 1) AS BIGINT) AS courier_id FROM r),
c AS (SELECT courier_id, count(*) AS requests FROM t WHERE courier_id IS NOT NULL GROUP BY courier_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, courier_id) AS INTEGER) AS rank, courier_id, requests
FROM c ORDER BY requests DESC, courier_id LIMIT 10
"""

LATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, received_at FROM api_requests),
w AS (SELECT seq, received_at,
             max(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM r)
SELECT seq, received_at, epoch_us(ahead) - epoch_us(received_at) AS behind_us FROM w WHERE received_at < ahead
"""

WAITING_ORDER_AGE_SQL = """
SELECT a.order_id, o.zone, o.added_at,
       CAST(trunc((epoch_us(TIMESTAMP '2026-03-16 00:00:00') - epoch_us(o.added_at)) / 60000000.0) AS BIGINT)
         AS wait_minutes
FROM assignments a JOIN delivery_orders o ON a.order_id = o.order_id
WHERE a.courier_id = -1
"""

AVAILABILITY_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT seq, courier_id, is_available FROM courier_feed
           WHERE op = 'patch' AND is_available IS NOT NULL),
w AS (SELECT p.*, lag(is_available) OVER (PARTITION BY courier_id ORDER BY seq) AS prev FROM p)
SELECT w.seq, w.courier_id, w.is_available
FROM w LEFT JOIN couriers c ON w.courier_id = c.courier_id
WHERE CASE WHEN w.prev IS NULL THEN c.is_available IS NULL OR w.is_available <> c.is_available
           ELSE w.is_available <> w.prev END
"""

PRODUCT_SALES_TOTAL_SQL = """
WITH s AS (SELECT key, sales_date, product,
                  CASE WHEN regexp_full_match(value, '-?[0-9]+(\\.[0-9]{1,2})?')
                       THEN TRY_CAST(value AS DECIMAL(18, 2)) END AS value
           FROM salesfact),
t AS (SELECT product, sum(value) AS total FROM s GROUP BY product)
SELECT s.key, s.sales_date, s.product, s.value, CAST(t.total AS DECIMAL(18, 2)) AS total_sales
FROM s LEFT JOIN t ON s.product IS NOT DISTINCT FROM t.product
"""

DISTINCT_COURIERS_HOURLY_SQL = """
WITH t AS (SELECT date_trunc('hour', received_at) AS window_start,
                  TRY_CAST(regexp_extract(path, '^/v[12]/couriers/([0-9]+)$', 1) AS BIGINT) AS courier_id
           FROM api_requests)
SELECT window_start, CAST(count(DISTINCT courier_id) AS DOUBLE) AS couriers
FROM t WHERE courier_id IS NOT NULL GROUP BY window_start
"""
