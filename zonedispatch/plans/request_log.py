"""The raw request log applied to the stored tables, and its requests that find nothing.

Both API versions address the same tables. Creates and patches count only if
they decode without an error; lookups and deletes need a valid id in the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.functions.routes import item_id
from zonedispatch.operators import keyed
from zonedispatch.plans.changes import COURIER_FIELDS, ORDER_FIELDS, apply_feed, inserted_rows
from zonedispatch.plans.lookups import requested_ids
from zonedispatch.session import new_location
from zonedispatch.sources.requests import decode_log
from zonedispatch.sources.table_io import write_and_read, write_set
from zonedispatch.sources.tables import read_table

FIELDS = ["name", "details", "zone", "is_available", "added_at"]


def log_operations(requests: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """One row per valid request on couriers or orders: seq, method, entity, op, id and the fields sent.

    ``op`` is insert, patch, delete or lookup; ``id`` is the target, null for inserts.
    ``decoded`` is the log as ``decode_log`` gives it, if it is at hand.
    """
    writes = (decode_log(requests) if decoded is None else decoded).where(F.col("reason").isNull())
    entity, op = F.split_part("kind", F.lit("_"), F.lit(1)), F.split_part("kind", F.lit("_"), F.lit(2))
    method = F.when(op == "insert", F.lit("POST")).otherwise(F.lit("PUT"))
    writes = writes.select("seq", method.alias("method"), entity.alias("entity"), op.alias("op"),
                           F.col("target_id").alias("id"), *FIELDS)

    courier, order = item_id("path", "couriers"), item_id("path", "orders")
    others = requests.where(F.col("method").isin("GET", "DELETE")).select(
        "seq",
        "method",
        F.when(courier.isNotNull(), F.lit("courier")).otherwise(F.lit("order")).alias("entity"),
        F.when(F.col("method") == "GET", F.lit("lookup")).otherwise(F.lit("delete")).alias("op"),
        F.coalesce(courier, order).alias("id"),
    )
    others = keyed.one_per_seq(others.where(F.col("id").isNotNull()))
    return writes.unionByName(others, True)


def not_found(operations: DataFrame, couriers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lookups, patches and deletes whose target was not there when they came, with the delete that removed it.

    Only ids that are unknown or get deleted can be missing, so the busy
    requests of a live courier are compared with that short list alone.
    """
    key = ["entity", "id"]
    stored = couriers.select(F.lit("courier").alias("entity"), F.col("courier_id").alias("id")).unionByName(
        orders.select(F.lit("order").alias("entity"), F.col("order_id").alias("id"))
    )
    targeted = operations.where(F.col("op") != "insert").select("seq", "method", *key, "op")
    first_delete = F.min(F.when(F.col("op") == "delete", F.col("seq"))).alias("deleted_seq")
    ids = targeted.groupBy(*key).agg(first_delete)
    ids = ids.join(stored.withColumn("_stored", F.lit(True)), key, "left")
    known = F.col("_stored").isNotNull()
    absent = ids.where(~known | F.col("deleted_seq").isNotNull()).select(
        *key, F.when(known, F.col("deleted_seq")).alias("deleted_seq")
    )
    found = keyed.spread_join(targeted, absent, key, "seq")
    late = F.col("deleted_seq").isNull() | (F.col("seq") > F.col("deleted_seq"))
    return found.where(late).select("seq", "method", *key, "deleted_seq")


def not_found_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Logged lookups, patches and deletes of a courier or order that did not exist at that moment.

    Creates have no target, so their bodies are not decoded.
    """
    requests = read_table(spark, folder, "api_requests")
    operations = log_operations(requests.where(F.col("method") != "POST"))
    columns = operations.select("seq", "method", "entity", "op", "id")
    operations = write_and_read(spark, columns, f"{new_location(spark, 'not_found_requests')}/operations")
    return not_found(operations, read_table(spark, folder, "couriers"), read_table(spark, folder, "delivery_orders"))


def apply_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every courier and order after the log's creates, patches and deletes, without dispatching.

    The decoded log is written once. Both new tables and the list of requests
    that found nothing come from it and are written beside it. Numbering the
    creates reads them several times, so they are written apart, and so are the
    paths that name an id which a create could otherwise get.
    """
    requests = read_table(spark, folder, "api_requests")
    couriers = read_table(spark, folder, "couriers")
    orders = read_table(spark, folder, "delivery_orders")
    assignments = read_table(spark, folder, "assignments")
    loc = new_location(spark, "apply_request_log")
    operations = write_and_read(spark, log_operations(requests), f"{loc}/operations")

    last_ids = spark.range(1).select(
        keyed.last_id((couriers, "courier_id"), (assignments, "courier_id")).alias("courier"),
        keyed.last_id((orders, "order_id"), (assignments, "order_id")).alias("order"),
    ).first()
    start = {entity: F.lit(last).cast("long") for entity, last in last_ids.asDict().items()}
    is_new = (item_id("path", "couriers") > start["courier"]) | (item_id("path", "orders") > start["order"])
    new_paths = write_and_read(spark, requests.select("path").where(is_new).distinct(), f"{loc}/new_paths")

    tables = {}
    for entity, base, key, fields in (("courier", couriers, "courier_id", COURIER_FIELDS),
                                      ("order", orders, "order_id", ORDER_FIELDS)):
        feed = operations.where(F.col("entity") == entity).withColumnRenamed("id", key)
        named = requested_ids(new_paths, f"{entity}s", key, method=None)
        inserts = write_and_read(spark, inserted_rows(feed, fields), f"{loc}/inserted_{entity}s")
        tables[entity] = apply_feed(base, feed, key, fields, start[entity], named, inserts)
    out = write_set(spark, loc, {"couriers": tables["courier"], "delivery_orders": tables["order"],
                                 "not_found": not_found(operations, couriers, orders)})

    new_couriers = out["couriers"].select(F.lit("courier").alias("entity"), F.col("courier_id").alias("id"),
                                          "insert_seq", *COURIER_FIELDS)
    new_orders = out["delivery_orders"].select(F.lit("order").alias("entity"), F.col("order_id").alias("id"),
                                               "insert_seq", *ORDER_FIELDS)
    return new_couriers.unionByName(new_orders, True).select(
        "entity", "id", "insert_seq", "name", "details", "zone", "is_available", "added_at"
    )
