"""Dispatching orders as they arrive, while couriers come, change and go.

The courier feed, the order feed and the retry calls are read as one stream. Each micro-batch handles
its requests in seq order: a new order takes a free courier of its zone at once or waits, a retry serves
those who wait, lowest id first, and a courier who arrives, becomes available or changes zone counts
from then on. Who is free and who waits carries over from batch to batch, so a stream in seq order gives
a valid run of all its requests however it is cut.

A batch writes its own changes only, in the form of ``streaming.service``, whose readers and compaction
serve here too. Manual changes to assignments are not part of the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonedispatch.operators.dispatch import DEFAULT_SEED
from zonedispatch.session import new_location
from zonedispatch.sources.table_io import write_and_read, write_set
from zonedispatch.sources.tables import read_table
from zonedispatch.streaming import service
from zonedispatch.streaming.changes import change_sets, read_sets
from zonedispatch.streaming.sources import table_stream

RETRY = "retry"


def events(courier_feed: DataFrame, order_feed: DataFrame, retry_calls: DataFrame) -> DataFrame:
    """Both feeds and the retry calls as one stream of seq, entity, op, id and the fields sent."""
    found = retry_calls.select("seq", F.lit(RETRY).alias("entity"), F.lit(RETRY).alias("op"))
    for name, feed in (("couriers", courier_feed), ("orders", order_feed)):
        key, fields = service.KEYS[name]
        found = found.unionByName(feed.select("seq", F.lit(name[:-1]).alias("entity"), "op", F.col(key).alias("id"), *fields), True)
    return found


def handle_batch(
    spark: SparkSession, batch: DataFrame, stored: dict[str, DataFrame], state_dir: str, batch_id: int, starts: dict, seed: int
) -> None:
    """Handles one batch of ``events`` and writes what it changes; events of earlier batches are skipped."""
    attempt = f"{state_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(spark, df, f"{attempt}/_work/{name}")

    same = ["seq", "entity"]
    sets = change_sets(spark, state_dir, before=batch_id)
    if sets:
        batch = batch.join(read_sets(spark, sets, "handled"), same, "left_anti")
    batch = written(batch.dropDuplicates(same), "events")
    retries = batch.where(F.col("entity") == RETRY).select("seq")
    now = service.state_tables(spark, stored, sets)
    changes = service.dispatch_changes(batch, retries, now, batch_id, starts, seed, written)
    write_set(spark, attempt, changes | {"handled": batch.select(same)})


def start_dispatch(
    spark: SparkSession, stream: DataFrame, stored: dict[str, DataFrame], state_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    """Starts dispatching a stream of ``events``; arguments and options are those of ``service.start_service``."""
    return service.start_service(spark, stream, stored, state_dir, checkpoint_dir, handle=handle_batch, **options)


def compact(spark: SparkSession, state_dir: str) -> None:
    """Folds what all complete batches wrote into one set."""
    service.compact(spark, state_dir, reports=())


def placed_orders(spark: SparkSession, stored: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """seq, order_id and current courier (-1: waits) of every order the stream placed."""
    assignments = service.state_tables(spark, stored, change_sets(spark, state_dir))["assignments"]
    placed = assignments.where(F.col("insert_seq").isNotNull())
    return placed.select(F.col("insert_seq").alias("seq"), "order_id", "courier_id")


def stream_dispatch(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Streams both feeds and the retry calls through dispatch; who got which new order."""
    loc = new_location(spark, "stream_dispatch")
    stored = {name: read_table(spark, folder, table) for name, table in service.STORED.items()}
    feeds = ("courier_feed", "order_feed", "retry_calls")
    first = events(*[read_table(spark, folder, name) for name in feeds]).agg(F.min("seq")).first()[0] or 0
    stream = events(*[table_stream(spark, folder, name) for name in feeds])
    start_dispatch(
        spark, stream, stored, f"{loc}/state", f"{loc}/checkpoint", origin=first - service.ID_GAP, seed=seed
    ).awaitTermination()
    return placed_orders(spark, stored, f"{loc}/state")
