"""Checks of manual changes against the rules that dispatch keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.operators.keyed import one_per_seq
from zonedispatch.operators.scan import Running, running
from zonedispatch.schemas import WAITING
from zonedispatch.sources.tables import read_table


def state_before(requests: DataFrame, base: DataFrame, feed: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The record that each request (seq, key) names, as it stood just before that seq.

    Returns seq, exists and the fields, null where there was no record. Stored rows change by the
    feed's patches and deletes of lower seq; inserted rows don't count. Seqs of requests must be unique.
    """
    changes = one_per_seq(feed.where(F.col("op").isin("patch", "delete")).select("seq", "op", key, *fields))
    events = changes.unionByName(base.select(key, F.lit("stored").alias("op"), *fields), True)
    events = events.unionByName(requests.select("seq", key, F.lit("asked").alias("op")), True)
    # A request comes before a change of equal seq, and stored rows, which have none, before everything.
    events = events.withColumn("_changes", (F.col("op") != "asked").cast("int"))
    sets = {f: (F.col("op") == "stored") | F.col(f).isNotNull() for f in fields}
    seen = running(events, [key], ["seq", "_changes"], [
        *[Running(f"_{f}", "max", F.when(given, F.struct("seq", F.col(f).alias("value")))) for f, given in sets.items()],
        Running("_deleted", "max", (F.col("op") == "delete").cast("int")),
        Running("_stored", "max", (F.col("op") == "stored").cast("int")),
    ])
    exists = (F.col("_stored") == 1) & (F.col("_deleted") == 0)
    return seen.where(F.col("op") == "asked").select(
        "seq", exists.alias("exists"), *[F.when(exists, F.col(f"_{f}.value")).alias(f) for f in fields]
    )


def manual_assignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Manual assignments that dispatch would not have made, one row per request and problem.

    The order and the courier must exist, share a zone (exact text, not null), and the courier must be
    available, all just before the request's seq.
    """
    couriers, orders = read_table(spark, folder, "couriers"), read_table(spark, folder, "delivery_orders")
    asked = one_per_seq(read_table(spark, folder, "assignment_feed").where(F.col("courier_id") != WAITING))
    asked = asked.select("seq", "order_id", "courier_id")
    order = state_before(asked, orders, read_table(spark, folder, "order_feed"), "order_id", ["zone"])
    courier = state_before(asked, couriers, read_table(spark, folder, "courier_feed"), "courier_id", ["zone", "is_available"])
    both = asked.join(order.toDF("seq", "_order", "order_zone"), "seq")
    both = both.join(courier.toDF("seq", "_courier", "courier_zone", "_available"), "seq")
    same = F.coalesce(F.col("order_zone") == F.col("courier_zone"), F.lit(False))
    problems = {
        "order_missing": ~F.col("_order"),
        "courier_missing": ~F.col("_courier"),
        "other_zone": F.col("_order") & F.col("_courier") & ~same,
        "courier_unavailable": F.col("_courier") & ~F.coalesce("_available", F.lit(False)),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in problems.items()]))
    return both.select("seq", F.explode(found).alias("problem"), "order_id", "courier_id", "order_zone", "courier_zone")


# Reference SQL (DuckDB, tables as views under their names).
MANUAL_ASSIGNMENT_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT seq, order_id, courier_id FROM assignment_feed WHERE courier_id <> -1),
o AS (
  SELECT a.seq, any_value(o.order_id) IS NOT NULL AND count(f.seq) FILTER (f.op = 'delete') = 0 AS here,
         coalesce(arg_max(f.zone, f.seq) FILTER (f.op = 'patch' AND f.zone IS NOT NULL), any_value(o.zone)) AS zone
  FROM a LEFT JOIN delivery_orders o ON a.order_id = o.order_id
  LEFT JOIN order_feed f ON f.order_id = a.order_id AND f.seq < a.seq AND f.op <> 'insert'
  GROUP BY a.seq),
c AS (
  SELECT a.seq, any_value(c.courier_id) IS NOT NULL AND count(f.seq) FILTER (f.op = 'delete') = 0 AS here,
         coalesce(arg_max(f.zone, f.seq) FILTER (f.op = 'patch' AND f.zone IS NOT NULL), any_value(c.zone)) AS zone,
         coalesce(arg_max(f.is_available, f.seq) FILTER (f.op = 'patch' AND f.is_available IS NOT NULL),
                  any_value(c.is_available), false) AS free
  FROM a LEFT JOIN couriers c ON a.courier_id = c.courier_id
  LEFT JOIN courier_feed f ON f.courier_id = a.courier_id AND f.seq < a.seq AND f.op <> 'insert'
  GROUP BY a.seq),
p AS (
  SELECT a.*, CASE WHEN o.here THEN o.zone END AS order_zone, CASE WHEN c.here THEN c.zone END AS courier_zone,
         o.here AS has_order, c.here AS has_courier, c.free
  FROM a JOIN o USING (seq) JOIN c USING (seq))
SELECT seq, 'order_missing' AS problem, order_id, courier_id, order_zone, courier_zone FROM p WHERE NOT has_order
UNION ALL SELECT seq, 'courier_missing', order_id, courier_id, order_zone, courier_zone FROM p WHERE NOT has_courier
UNION ALL SELECT seq, 'other_zone', order_id, courier_id, order_zone, courier_zone FROM p
  WHERE has_order AND has_courier AND NOT coalesce(order_zone = courier_zone, false)
UNION ALL SELECT seq, 'courier_unavailable', order_id, courier_id, order_zone, courier_zone FROM p
  WHERE has_courier AND NOT free
"""
