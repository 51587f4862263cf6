"""Applying the courier, order and assignment feeds to the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.functions.ids import ticks_at
from zonedispatch.operators import keyed
from zonedispatch.schemas import WAITING
from zonedispatch.session import new_location
from zonedispatch.sources.table_io import write_and_read, write_set
from zonedispatch.sources.tables import read_table

COURIER_FIELDS = ["name", "zone", "is_available"]
ORDER_FIELDS = ["details", "zone", "added_at"]

# Default batch time of time-keyed inserts.
DEFAULT_BATCH_TS = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _feed(spark, folder, name, op=None):
    feed = read_table(spark, folder, name)
    if op is None:
        return feed
    if isinstance(op, str):
        return feed.where(F.col("op") == op)
    return feed.where(F.col("op").isin(*op))


# ---------------------------------------------------------------- new ids


def new_courier_ids(couriers: DataFrame, inserts: DataFrame) -> DataFrame:
    """Inserts keyed gap-free after the largest courier id."""
    start = keyed.last_id((couriers, "courier_id"))
    return keyed.fresh_ids(keyed.one_per_seq(inserts), start, "courier_id")


def new_order_ids(orders: DataFrame, assignments: DataFrame, inserts: DataFrame) -> DataFrame:
    """Inserts keyed gap-free after the largest order id ever used.

    Assignments of deleted orders still name their ids, so they count too.
    """
    start = keyed.last_id((orders, "order_id"), (assignments, "order_id"))
    return keyed.fresh_ids(keyed.one_per_seq(inserts), start, "order_id")


def sequential_ids(spark: SparkSession, folder: str) -> DataFrame:
    """seq and gap-free order id of every new order in the order feed."""
    orders = read_table(spark, folder, "delivery_orders")
    assignments = read_table(spark, folder, "assignments")
    inserts = _feed(spark, folder, "order_feed", "insert").select("seq")
    return new_order_ids(orders, assignments, inserts).select("seq", "order_id")


def time_based_ids(spark: SparkSession, folder: str, batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """seq and time-based courier id of every new courier in the courier feed.

    Ids count 100 ns ticks since 1582-10-15 at the batch time, and start above
    the largest existing id when the clock is behind it.
    """
    couriers = read_table(spark, folder, "couriers")
    inserts = keyed.one_per_seq(_feed(spark, folder, "courier_feed", "insert").select("seq"))
    top = keyed.last_id((couriers, "courier_id"))
    start = F.greatest(F.lit(ticks_at(batch_ts)), top + 1) - 1
    return keyed.fresh_ids(inserts, start, "courier_id").select("seq", "courier_id")


# ---------------------------------------------------------------- inserts


def courier_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the feed's new couriers under fresh ids; equal payloads stay separate couriers."""
    couriers = read_table(spark, folder, "couriers")
    inserts = _feed(spark, folder, "courier_feed", "insert").select("seq", *COURIER_FIELDS)
    new = new_courier_ids(couriers, inserts).select("seq", "courier_id", *COURIER_FIELDS)
    loc = new_location(spark, "courier_insert")
    added = write_and_read(spark, new, f"{loc}/inserted")
    write_set(spark, loc, {"couriers": couriers.unionByName(added.drop("seq"))})
    return added


def order_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the feed's new orders under fresh ids, without dispatching them."""
    orders = read_table(spark, folder, "delivery_orders")
    assignments = read_table(spark, folder, "assignments")
    inserts = _feed(spark, folder, "order_feed", "insert").select("seq", *ORDER_FIELDS)
    new = new_order_ids(orders, assignments, inserts).select("seq", "order_id", *ORDER_FIELDS)
    loc = new_location(spark, "order_insert")
    added = write_and_read(spark, new, f"{loc}/inserted")
    write_set(spark, loc, {"delivery_orders": orders.unionByName(added.drop("seq"))})
    return added


# ---------------------------------------------------------------- whole-row writes


def _persist_one(spark, job, name, df):
    return write_set(spark, new_location(spark, job), {name: df})[name]


def courier_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces or adds whole couriers from the feed's complete patch records."""
    couriers = read_table(spark, folder, "couriers")
    full = _feed(spark, folder, "courier_feed", "patch").where(
        F.col("name").isNotNull() & F.col("zone").isNotNull() & F.col("is_available").isNotNull()
    )
    return _persist_one(spark, "courier_upsert", "couriers", keyed.upsert(couriers, full, "courier_id"))


def order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces or adds whole orders from the feed's complete patch records; no dispatch."""
    orders = read_table(spark, folder, "delivery_orders")
    full = _feed(spark, folder, "order_feed", "patch").where(
        F.col("details").isNotNull() & F.col("zone").isNotNull() & F.col("added_at").isNotNull()
    )
    return _persist_one(spark, "order_upsert", "delivery_orders", keyed.upsert(orders, full, "order_id"))


def assignment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Sets orders' couriers from the assignment feed; creating and updating are one write."""
    assignments = read_table(spark, folder, "assignments")
    records = read_table(spark, folder, "assignment_feed").where(F.col("courier_id").isNotNull())
    new = keyed.upsert(assignments, records, "order_id")
    return _persist_one(spark, "assignment_upsert", "assignments", new)


# ---------------------------------------------------------------- patches


def courier_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrites the supplied fields of existing couriers; never clears or inserts."""
    couriers = read_table(spark, folder, "couriers")
    patches = _feed(spark, folder, "courier_feed", "patch")
    new = keyed.apply_patches(couriers, patches, "courier_id", COURIER_FIELDS)
    return _persist_one(spark, "courier_patch", "couriers", new)


def order_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrites the supplied fields of existing orders; assignments are untouched."""
    orders = read_table(spark, folder, "delivery_orders")
    patches = _feed(spark, folder, "order_feed", "patch")
    new = keyed.apply_patches(orders, patches, "order_id", ORDER_FIELDS)
    return _persist_one(spark, "order_patch", "delivery_orders", new)


def assignment_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Repoints existing assignments, with no zone, availability or existence check."""
    assignments = read_table(spark, folder, "assignments")
    patches = read_table(spark, folder, "assignment_feed")
    new = keyed.apply_patches(assignments, patches, "order_id", ["courier_id"])
    return _persist_one(spark, "assignment_patch", "assignments", new)


def set_availability(spark: SparkSession, folder: str, flag: bool = False) -> DataFrame:
    """Marks every courier the assignment feed names (other than -1) free or busy."""
    couriers = read_table(spark, folder, "couriers")
    named = read_table(spark, folder, "assignment_feed").where(F.col("courier_id") != F.lit(WAITING))
    new = keyed.set_flag(couriers, named, "courier_id", "is_available", flag)
    return _persist_one(spark, "set_availability", "couriers", new)


# ---------------------------------------------------------------- deletes


def courier_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Removes the couriers the feed deletes and returns them; assignments stay."""
    couriers = read_table(spark, folder, "couriers")
    keys = _feed(spark, folder, "courier_feed", "delete")
    kept, removed = keyed.delete_keys(couriers, keys, "courier_id")
    out = write_set(spark, new_location(spark, "courier_delete"), {"removed": removed, "couriers": kept})
    return out["removed"]


def order_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Removes the orders the feed deletes and returns them; their assignments stay."""
    orders = read_table(spark, folder, "delivery_orders")
    keys = _feed(spark, folder, "order_feed", "delete")
    kept, removed = keyed.delete_keys(orders, keys, "order_id")
    out = write_set(spark, new_location(spark, "order_delete"), {"removed": removed, "delivery_orders": kept})
    return out["removed"]


def courier_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Courier patches and deletes whose key matches no courier, counted per (id, op)."""
    couriers = read_table(spark, folder, "couriers")
    reqs = _feed(spark, folder, "courier_feed", ("patch", "delete"))
    return keyed.missing_keys(reqs, couriers, "courier_id")


def order_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order patches and deletes whose key matches no order, counted per (id, op)."""
    orders = read_table(spark, folder, "delivery_orders")
    reqs = _feed(spark, folder, "order_feed", ("patch", "delete"))
    return keyed.missing_keys(reqs, orders, "order_id")


# ---------------------------------------------------------------- whole feeds


def apply_patches_and_deletes(base: DataFrame, feed: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The stored rows after a feed's patches and deletes."""
    kept, _ = keyed.delete_keys(base, feed.where(F.col("op") == "delete"), key)
    return keyed.apply_patches(kept, feed.where(F.col("op") == "patch"), key, fields)


def inserted_rows(feed: DataFrame, fields: list[str]) -> DataFrame:
    """seq and fields of every insert of a feed, once each."""
    return keyed.one_per_seq(feed.where(F.col("op") == "insert").select("seq", *fields))


def apply_feed(
    base: DataFrame, feed: DataFrame, key: str, fields: list[str], start, named: DataFrame | None = None,
    inserts: DataFrame | None = None,
) -> DataFrame:
    """The table after every insert, patch and delete of a feed, with ``insert_seq``.

    A delete removes its row whatever patches came before or after it, and a
    patch of a missing row does nothing, so the result does not depend on how
    the feed is ordered or split: that is what lets a stream apply it in
    batches. Inserts take ids ``start + 1, ...`` in seq order, skipping those
    in ``named`` if given. ``inserts`` is what ``inserted_rows`` gives for
    the feed, if it is at hand.
    """
    if inserts is None:
        inserts = inserted_rows(feed, fields)
    patched = apply_patches_and_deletes(base, feed, key, fields)
    existing = patched.select(key, F.lit(None).cast("long").alias("insert_seq"), *fields)
    added = keyed.fresh_ids(inserts, start, key) if named is None else keyed.unnamed_ids(inserts, start, named, key)
    added = added.select(key, F.col("seq").alias("insert_seq"), *fields)
    return existing.unionByName(added)


def apply_courier_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The courier table after every request of the courier feed."""
    couriers = read_table(spark, folder, "couriers")
    feed = read_table(spark, folder, "courier_feed")
    new = apply_feed(couriers, feed, "courier_id", COURIER_FIELDS, keyed.last_id((couriers, "courier_id")))
    return _persist_one(spark, "apply_courier_feed", "couriers", new)


def apply_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The order table after every request of the order feed; no dispatch."""
    orders = read_table(spark, folder, "delivery_orders")
    assignments = read_table(spark, folder, "assignments")
    feed = read_table(spark, folder, "order_feed")
    start = keyed.last_id((orders, "order_id"), (assignments, "order_id"))
    new = apply_feed(orders, feed, "order_id", ORDER_FIELDS, start)
    return _persist_one(spark, "apply_order_feed", "delivery_orders", new)


# Reference SQL (DuckDB, tables as views under their names).
_TOP_ORDER_ID = """(SELECT coalesce(max(order_id), 0)
   FROM (SELECT order_id FROM delivery_orders UNION ALL SELECT order_id FROM assignments))"""
_TOP_COURIER_ID = "(SELECT coalesce(max(courier_id), 0) FROM couriers)"

SEQUENTIAL_IDS_SQL = f"""
SELECT seq, {_TOP_ORDER_ID} + row_number() OVER (ORDER BY seq) AS order_id
FROM (SELECT DISTINCT seq FROM order_feed WHERE op = 'insert')
"""

TIME_BASED_IDS_SQL = f"""
SELECT seq,
       greatest(epoch_us(TIMESTAMP '2026-03-16 00:00:00') * 10 + 122192928000000000,
                {_TOP_COURIER_ID} + 1) + row_number() OVER (ORDER BY seq) - 1 AS courier_id
FROM (SELECT DISTINCT seq FROM courier_feed WHERE op = 'insert')
"""

COURIER_INSERT_SQL = f"""
SELECT seq, {_TOP_COURIER_ID} + row_number() OVER (ORDER BY seq) AS courier_id, name, zone, is_available
FROM (SELECT DISTINCT seq, name, zone, is_available FROM courier_feed WHERE op = 'insert')
"""

ORDER_INSERT_SQL = f"""
SELECT seq, {_TOP_ORDER_ID} + row_number() OVER (ORDER BY seq) AS order_id, details, zone, added_at
FROM (SELECT DISTINCT seq, details, zone, added_at FROM order_feed WHERE op = 'insert')
"""

COURIER_UPSERT_SQL = """
WITH r AS (SELECT courier_id, arg_max(name, seq) AS name, arg_max(zone, seq) AS zone,
                  arg_max(is_available, seq) AS is_available
           FROM courier_feed
           WHERE op = 'patch' AND name IS NOT NULL AND zone IS NOT NULL AND is_available IS NOT NULL
           GROUP BY courier_id)
SELECT courier_id, name, zone, is_available FROM r
UNION ALL
SELECT courier_id, name, zone, is_available FROM couriers WHERE courier_id NOT IN (SELECT courier_id FROM r)
"""

ORDER_UPSERT_SQL = """
WITH r AS (SELECT order_id, arg_max(details, seq) AS details, arg_max(zone, seq) AS zone,
                  arg_max(added_at, seq) AS added_at
           FROM order_feed
           WHERE op = 'patch' AND details IS NOT NULL AND zone IS NOT NULL AND added_at IS NOT NULL
           GROUP BY order_id)
SELECT order_id, details, zone, added_at FROM r
UNION ALL
SELECT order_id, details, zone, added_at FROM delivery_orders WHERE order_id NOT IN (SELECT order_id FROM r)
"""

ASSIGNMENT_UPSERT_SQL = """
WITH r AS (SELECT order_id, arg_max(courier_id, seq) AS courier_id
           FROM assignment_feed WHERE courier_id IS NOT NULL GROUP BY order_id)
SELECT order_id, courier_id FROM r
UNION ALL
SELECT order_id, courier_id FROM assignments WHERE order_id NOT IN (SELECT order_id FROM r)
"""


def _fold_sql(feed: str, key: str, fields: list[str], where: str) -> str:
    folds = ", ".join(f"arg_max({f}, seq) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in fields)
    return f"SELECT {key}, {folds} FROM {feed} WHERE {where} GROUP BY {key}"


def _patched_sql(table: str, key: str, fields: list[str], fold: str, where: str = "true") -> str:
    cols = ", ".join(f"coalesce(p.{f}, t.{f}) AS {f}" for f in fields)
    return f"""
SELECT t.{key}, {cols}
FROM {table} t LEFT JOIN ({fold}) p ON t.{key} = p.{key}
WHERE {where}
"""


COURIER_PATCH_SQL = _patched_sql(
    "couriers", "courier_id", COURIER_FIELDS, _fold_sql("courier_feed", "courier_id", COURIER_FIELDS, "op = 'patch'")
)

ORDER_PATCH_SQL = _patched_sql(
    "delivery_orders", "order_id", ORDER_FIELDS, _fold_sql("order_feed", "order_id", ORDER_FIELDS, "op = 'patch'")
)

ASSIGNMENT_PATCH_SQL = _patched_sql(
    "assignments", "order_id", ["courier_id"], _fold_sql("assignment_feed", "order_id", ["courier_id"], "true")
)

SET_AVAILABILITY_SQL = """
SELECT courier_id, name, zone,
       CASE WHEN courier_id IN (SELECT courier_id FROM assignment_feed WHERE courier_id <> -1)
            THEN false ELSE is_available END AS is_available
FROM couriers
"""

COURIER_DELETE_SQL = """
SELECT courier_id, name, zone, is_available FROM couriers
WHERE courier_id IN (SELECT courier_id FROM courier_feed WHERE op = 'delete')
"""

ORDER_DELETE_SQL = """
SELECT order_id, details, zone, added_at FROM delivery_orders
WHERE order_id IN (SELECT order_id FROM order_feed WHERE op = 'delete')
"""

COURIER_MISSING_KEYS_SQL = """
SELECT courier_id, op, count(DISTINCT seq) AS requests FROM courier_feed
WHERE op IN ('patch', 'delete') AND courier_id NOT IN (SELECT courier_id FROM couriers)
GROUP BY courier_id, op
"""

ORDER_MISSING_KEYS_SQL = """
SELECT order_id, op, count(DISTINCT seq) AS requests FROM order_feed
WHERE op IN ('patch', 'delete') AND order_id NOT IN (SELECT order_id FROM delivery_orders)
GROUP BY order_id, op
"""

APPLY_COURIER_FEED_SQL = f"""
WITH kept AS ({_patched_sql(
    "couriers", "courier_id", COURIER_FIELDS,
    _fold_sql("courier_feed", "courier_id", COURIER_FIELDS, "op = 'patch'"),
    "t.courier_id NOT IN (SELECT courier_id FROM courier_feed WHERE op = 'delete')")})
SELECT courier_id, CAST(NULL AS BIGINT) AS insert_seq, name, zone, is_available FROM kept
UNION ALL
SELECT {_TOP_COURIER_ID} + row_number() OVER (ORDER BY seq), seq, name, zone, is_available
FROM (SELECT DISTINCT seq, name, zone, is_available FROM courier_feed WHERE op = 'insert')
"""

APPLY_ORDER_FEED_SQL = f"""
WITH kept AS ({_patched_sql(
    "delivery_orders", "order_id", ORDER_FIELDS,
    _fold_sql("order_feed", "order_id", ORDER_FIELDS, "op = 'patch'"),
    "t.order_id NOT IN (SELECT order_id FROM order_feed WHERE op = 'delete')")})
SELECT order_id, CAST(NULL AS BIGINT) AS insert_seq, details, zone, added_at FROM kept
UNION ALL
SELECT {_TOP_ORDER_ID} + row_number() OVER (ORDER BY seq), seq, details, zone, added_at
FROM (SELECT DISTINCT seq, details, zone, added_at FROM order_feed WHERE op = 'insert')
"""
