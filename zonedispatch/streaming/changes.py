"""Keeping the courier and order tables current from their feeds read as streams.

Each feed is one streaming query. A micro-batch writes only what its own requests
come to: a row per patched or deleted key, and the inserted rows. It neither reads
nor rewrites the table, so its cost follows the batch, not what is stored. Readers
merge the stored table with the changes of all batches. ``compact`` folds those
into one set now and then, so that reading stays fast; it can run beside the stream.

Changes keep, per field, the seq that set it, so a replayed request or a batch run
twice after a restart changes nothing, and the table is the same however the feed
was cut into batches. Each batch goes to a fresh ``batch=<n>/attempt=<uuid>``
folder, complete once its marker exists. The engine's checkpoint records which
batches finished.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonedispatch.operators import keyed
from zonedispatch.plans.changes import APPLY_COURIER_FEED_SQL, COURIER_FIELDS, ORDER_FIELDS
from zonedispatch.session import new_location
from zonedispatch.sources.table_io import batch_sets, write_set
from zonedispatch.sources.tables import read_table
from zonedispatch.streaming.sources import table_stream, trigger_options

CHANGES, INSERTS, COMPACTED = "changes", "inserts", "compacted"


def change_sets(spark: SparkSession, state_dir: str, before: int | None = None) -> dict[int, str]:
    """Where the changes stand: the latest compacted set, then every complete batch after it.

    Keys are batch numbers, all below ``before`` if given; a compacted set has the number of the last batch in it.
    """
    def complete(folder):
        return {b: location for b, location in batch_sets(spark, folder) if before is None or b < before}

    compacted = dict(list(complete(f"{state_dir}/{COMPACTED}").items())[-1:])
    last = max(compacted, default=-1)
    return compacted | {b: location for b, location in complete(state_dir).items() if b > last}


def read_sets(spark: SparkSession, sets: dict[int, str], name: str) -> DataFrame:
    """One table of all the sets together."""
    return spark.read.parquet(*[f"{location}/{name}" for location in sets.values()])


def fold_sets(spark: SparkSession, state_dir: str, folds: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Writes one set for all complete batches, which readers use from then on; ``folds`` has a function per table.

    Older sets stay where they are, for readers that have already begun.
    """
    sets = change_sets(spark, state_dir)
    if len(sets) > 1:
        folded = {name: fold(read_sets(spark, sets, name)) for name, fold in folds.items()}
        write_set(spark, f"{state_dir}/{COMPACTED}/batch={max(sets)}/attempt={uuid.uuid4().hex}", folded)


def start_apply(
    spark: SparkSession,
    feed: DataFrame,
    base: DataFrame,
    key: str,
    fields: list[str],
    state_dir: str,
    checkpoint_dir: str,
    floor: DataFrame | None = None,
    origin: int = 0,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Starts collecting the changes that a streaming feed makes to ``base``.

    An insert gets the id ``seq - origin`` above all ids of ``base`` and ``floor``. ``origin`` must be below
    the seq of every insert. All three must be the same at every restart.
    """
    top = keyed.last_id(*[(table, key) for table in (base, floor) if table is not None])
    start = spark.range(1).select(top).first()[0] - origin

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_set(spark, f"{state_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}", {
            CHANGES: keyed.feed_changes(batch, key, fields),
            INSERTS: keyed.feed_inserts(batch, key, fields, start),
        })

    return (
        feed.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply_batch)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def compact(spark: SparkSession, state_dir: str, key: str, fields: list[str]) -> None:
    """Folds the changes of all complete batches into one set."""
    fold_sets(spark, state_dir, {
        CHANGES: lambda changes: keyed.fold_changes(changes, key, fields),
        INSERTS: lambda inserts: inserts.dropDuplicates(["insert_seq"]),
    })


def current_table(spark: SparkSession, state_dir: str, base: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The table as of the latest complete batch, or ``base`` if none has run. Changes address rows of ``base`` only."""
    sets, rows = change_sets(spark, state_dir), keyed.stored_rows(base, key, fields)
    if not sets:
        return rows
    inserts = read_sets(spark, sets, INSERTS).dropDuplicates(["insert_seq"])
    return keyed.with_changes(rows, read_sets(spark, sets, CHANGES), key, fields).unionByName(inserts)


def _before_first_insert(feed: DataFrame) -> int:
    first = feed.where(F.col("op") == "insert").agg(F.min("seq")).first()[0]
    return 0 if first is None else first - 1


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Streams both feeds into the courier and order tables and returns the final courier table."""
    loc = new_location(spark, "stream_apply_changes")
    couriers = read_table(spark, folder, "couriers")
    orders = read_table(spark, folder, "delivery_orders")
    assignments = read_table(spark, folder, "assignments").select("order_id")
    running = [
        start_apply(spark, table_stream(spark, folder, feed), base, key, fields, f"{loc}/{feed}", f"{loc}/checkpoint/{feed}",
                    floor, _before_first_insert(read_table(spark, folder, feed)))
        for feed, base, key, fields, floor in (
            ("courier_feed", couriers, "courier_id", COURIER_FIELDS, None),
            ("order_feed", orders, "order_id", ORDER_FIELDS, assignments),
        )
    ]
    for query in running:
        query.awaitTermination()
    final = write_set(spark, f"{loc}/tables", {
        "couriers": current_table(spark, f"{loc}/courier_feed", couriers, "courier_id", COURIER_FIELDS),
        "delivery_orders": current_table(spark, f"{loc}/order_feed", orders, "order_id", ORDER_FIELDS),
    })
    return final["couriers"]


# Reference SQL (DuckDB): once the whole feed has arrived, the courier table equals the feed
# applied in one batch, but for the ids of inserts, which follow seq without closing its gaps.
STREAMED_COURIER_TABLE_SQL = APPLY_COURIER_FEED_SQL.replace("row_number() OVER (ORDER BY seq)", "seq - min(seq) OVER () + 1")
