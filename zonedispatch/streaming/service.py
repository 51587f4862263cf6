"""The whole service on its raw request log, read as a stream.

Each micro-batch decodes its requests and handles them in seq order: couriers and orders are
created, changed and deleted, new orders get a free courier of their zone or wait, and retries serve
those who wait. A batch starts from what the batches before it left, and writes only its own
changes (see ``streaming.changes``): new rows, changed fields, and who got which order. A courier who
gets an order is one more change, to unavailable.

Requests that an earlier batch has handled are skipped, so copies and batches that run again change
nothing. A request that comes later than others of higher seq is handled when it comes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonedispatch import schemas
from zonedispatch.functions.routes import is_collection
from zonedispatch.operators import keyed, service
from zonedispatch.operators.dispatch import DEFAULT_SEED
from zonedispatch.plans.changes import COURIER_FIELDS, ORDER_FIELDS
from zonedispatch.plans.request_log import log_operations, not_found
from zonedispatch.session import new_location
from zonedispatch.sources.requests import decode_log, rejects
from zonedispatch.sources.table_io import write_and_read, write_set
from zonedispatch.sources.tables import read_table
from zonedispatch.streaming.changes import change_sets, fold_sets, read_sets
from zonedispatch.streaming.sources import table_stream, trigger_options

#: New ids start this far above the stored ones, where requests that guess at the next ids don't reach.
ID_GAP = 1 << 32

STORED = {"couriers": "couriers", "orders": "delivery_orders", "assignments": "assignments"}
KEYS = {"couriers": ("courier_id", COURIER_FIELDS), "orders": ("order_id", ORDER_FIELDS)}


def state_tables(spark: SparkSession, stored: dict[str, DataFrame], sets: dict[int, str]) -> dict[str, DataFrame]:
    """Couriers and orders with their ``insert_seq``, and assignments with the request that gave the courier.

    ``stored`` has the tables couriers, orders and assignments from before the stream.
    """
    tables = {name: keyed.stored_rows(stored[name], key, fields) for name, (key, fields) in KEYS.items()}
    given = stored["assignments"].select("order_id", F.lit(None).cast("long").alias("insert_seq"), "courier_id")
    if not sets:
        return tables | {"assignments": given.withColumn("served_seq", F.lit(None).cast("long"))}
    for name, (key, fields) in KEYS.items():
        new = read_sets(spark, sets, f"new_{name}")
        if name == "orders":
            given = given.unionByName(new.select("order_id", "insert_seq", F.lit(schemas.WAITING).cast("long").alias("courier_id")))
        tables[name] = keyed.with_changes(tables[name].unionByName(new), read_sets(spark, sets, f"changed_{name}"), key, fields)
    served = read_sets(spark, sets, "served").select("order_id", F.col("seq").alias("served_seq"), F.col("courier_id").alias("_courier"))
    given = given.join(served, "order_id", "left")
    return tables | {"assignments": given.select("order_id", "insert_seq", F.coalesce("_courier", "courier_id").alias("courier_id"), "served_seq")}


def dispatch_changes(
    operations: DataFrame, retries: DataFrame, now: dict[str, DataFrame], batch_id: int, starts: dict, seed: int, written
) -> dict[str, DataFrame]:
    """What a batch of operations and retries, handled in seq order, changes in the tables ``now``.

    ``operations`` has seq, entity (courier or order), op, id and the fields sent. ``written(df, name)`` stores an
    intermediate result and returns it read back.
    """
    feeds, new = {}, {}
    for name, (key, fields) in KEYS.items():
        feeds[name] = operations.where(F.col("entity") == name[:-1]).select(
            "seq", "op", F.col("id").alias(key), *fields, F.lit(False).alias("picked")
        )
        new[name] = written(keyed.feed_inserts(feeds[name], key, fields, starts[name]), f"new_{name}")
    steps = service.courier_moves(now["couriers"], feeds["couriers"])
    steps = steps.unionByName(service.arrivals(new["couriers"].withColumnRenamed("insert_seq", "seq")), True)
    repointed = operations.sparkSession.createDataFrame([], schemas.TABLES["assignment_feed"])
    steps = steps.unionByName(service.order_moves(now["orders"], now["assignments"], feeds["orders"], repointed))
    placed = new["orders"].select(F.col("order_id").alias("id"), F.col("insert_seq").alias("seq"), "zone")
    served = service.serve(steps, placed, retries, seed).where(F.col("courier_id") != schemas.WAITING)

    taken = served.select("seq", F.lit("patch").alias("op"), "courier_id", F.lit(False).alias("is_available"), F.lit(True).alias("picked"))
    feeds["couriers"] = feeds["couriers"].unionByName(taken, True)
    order = F.struct(F.lit(batch_id).cast("long").alias("batch"), "seq", "picked")
    return {
        **{f"new_{name}": rows for name, rows in new.items()},
        **{f"changed_{name}": keyed.feed_changes(feeds[name], *KEYS[name], order) for name in KEYS},
        "served": served.select("seq", "order_id", "courier_id"),
    }


def handle_batch(
    spark: SparkSession, requests: DataFrame, stored: dict[str, DataFrame], state_dir: str, batch_id: int, starts: dict, seed: int
) -> None:
    """Handles one batch of the request log and writes what it changes."""
    attempt = f"{state_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(spark, df, f"{attempt}/_work/{name}")

    sets = change_sets(spark, state_dir, before=batch_id)
    if sets:
        requests = requests.join(read_sets(spark, sets, "handled"), "seq", "left_anti")
    requests = written(keyed.one_per_seq(requests), "requests")
    decoded = written(decode_log(requests), "decoded")
    operations = written(log_operations(requests, decoded), "operations")
    retries = requests.where((F.col("method") == "GET") & is_collection("path", "retryAssignments")).select("seq")

    now = state_tables(spark, stored, sets)
    write_set(spark, attempt, dispatch_changes(operations, retries, now, batch_id, starts, seed, written) | {
        "handled": requests.select("seq"),
        "rejected": rejects(decoded),
        "not_found": not_found(operations, now["couriers"], now["orders"]),
    })


def start_service(
    spark: SparkSession,
    log: DataFrame,
    stored: dict[str, DataFrame],
    state_dir: str,
    checkpoint_dir: str,
    origin: int = 0,
    seed: int = DEFAULT_SEED,
    available_now: bool = True,
    interval: str | None = None,
    handle: Callable[..., None] = handle_batch,
) -> StreamingQuery:
    """Starts handling a streamed request log against the ``stored`` couriers, orders and assignments.

    A new row gets the id ``seq - origin`` above all stored ids; ``origin`` must be below every seq. It and
    the stored tables must be the same at every restart. ``handle`` takes each batch, as ``handle_batch`` does.
    """
    tops = {name: keyed.last_id((stored[name], key), (stored["assignments"], key)) for name, (key, _) in KEYS.items()}
    starts = {name: spark.range(1).select(top).first()[0] - origin for name, top in tops.items()}

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        handle(spark, batch, stored, state_dir, batch_id, starts, seed)

    return (
        log.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(run_batch)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def compact(spark: SparkSession, state_dir: str, reports: tuple[str, ...] = ("rejected", "not_found")) -> None:
    """Folds what all complete batches wrote into one set, so that later batches and readers open fewer files."""
    same = ("new_couriers", "new_orders", "served", "handled", *reports)
    folds = {f"changed_{name}": lambda rows, of=of: keyed.fold_changes(rows, *of) for name, of in KEYS.items()}
    fold_sets(spark, state_dir, folds | {name: lambda rows: rows for name in same})


def current_assignments(spark: SparkSession, stored: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """Every assignment as of the latest complete batch, with the requests behind it.

    ``insert_seq`` created the order, ``courier_seq`` the courier, and ``served_seq`` gave the order its courier.
    """
    sets = change_sets(spark, state_dir)
    assignments = state_tables(spark, stored, sets)["assignments"]
    if not sets:
        return assignments.select("order_id", "insert_seq", "courier_id", F.lit(None).cast("long").alias("courier_seq"), "served_seq")
    # Only the stream can have given an order a new courier, so the many orders that wait stay out of this join.
    sent = read_sets(spark, sets, "new_couriers").select("courier_id", F.col("insert_seq").alias("courier_seq"))
    sent = read_sets(spark, sets, "served").join(sent, "courier_id").select("order_id", "courier_seq")
    return assignments.join(sent, "order_id", "left").select("order_id", "insert_seq", "courier_id", "courier_seq", "served_seq")


def stream_service(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the request log through the whole service; who holds which order in the end, and since when."""
    loc = new_location(spark, "stream_service")
    stored = {name: read_table(spark, folder, table) for name, table in STORED.items()}
    first = read_table(spark, folder, "api_requests").agg(F.min("seq")).first()[0] or 0
    log = table_stream(spark, folder, "api_requests")
    start_service(spark, log, stored, f"{loc}/state", f"{loc}/checkpoint", first - ID_GAP).awaitTermination()
    final = state_tables(spark, stored, change_sets(spark, f"{loc}/state"))
    write_set(spark, f"{loc}/tables", {name: final[name] for name in KEYS})
    return current_assignments(spark, stored, f"{loc}/state")
