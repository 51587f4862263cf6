"""Replays over the request feeds, and the record versions they leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonedispatch.operators.keyed import last_id, one_per_seq, unnamed_ids
from zonedispatch.operators.scan import Running, rank_within, running, small_groups
from zonedispatch.operators.timeline import replay
from zonedispatch.plans.changes import COURIER_FIELDS
from zonedispatch.session import cut_lineage
from zonedispatch.sources.tables import read_table


def dispatch_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """For every placed order, the step that served it and the arrival that served it.

    Arrivals are courier inserts that arrive available; orders are order
    inserts; retries are the explicit retry calls. Patches and deletes play no
    part, and taken couriers never come back.
    """
    arrivals = read_table(spark, folder, "courier_feed").where(
        (F.col("op") == "insert") & (F.col("is_available") == F.lit(True))
    )
    orders = read_table(spark, folder, "order_feed").where(F.col("op") == "insert")
    retries = read_table(spark, folder, "retry_calls")
    return replay(
        one_per_seq(arrivals.select("seq", "zone")),
        one_per_seq(orders.select("seq", "zone")),
        one_per_seq(retries.select("seq")),
    )


def retry_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per retry call and zone, how many waiting orders the retry served in the replay.

    Shows which retries did useful work and in which zones, for tuning when
    retries are issued. Retries that served nothing in a zone give no row.
    """
    timeline = dispatch_timeline(spark, folder)
    retries = read_table(spark, folder, "retry_calls").select(F.col("seq").alias("served_seq")).distinct()
    served = timeline.where(F.col("served_seq") != F.col("order_seq")).join(retries, "served_seq", "left_semi")
    return served.groupBy(F.col("served_seq").alias("retry_seq"), "zone").agg(
        F.count(F.lit(1)).alias("orders_served")
    )


def record_versions(base: DataFrame, feed: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Every version of the stored records as patches change them and deletes end them.

    Returns key, version, from_seq (null for the stored version), to_seq (null
    while current) and the fields. A patch that changes no value gives no version.
    """
    told = feed.where(F.col("op").isin("patch", "delete"))
    small = small_groups(told.select(key), key)
    events = one_per_seq(told.select(key, "seq", "op", *fields))
    # Stored records have no seq and so come first in every scan.
    events = events.unionByName(base.select(key, F.lit("stored").alias("op"), *fields), True)
    if small:
        # One shuffle by key serves every scan below, and moves the fields before they are copied for the scan.
        events = events.repartition(key)
    setters = [
        Running(f"_was_{f}", "max",
                F.when((F.col("op") == "stored") | F.col(f).isNotNull(), F.struct("seq", F.col(f).alias("value"))),
                inclusive=False)
        for f in fields
    ]
    ended = Running("_ended", "max", (F.col("op") == "delete").cast("int"), inclusive=False)
    known = Running("_known", "max", (F.col("op") == "stored").cast("int"))
    events = running(events, [key], ["seq"], [*setters, ended, known], small=small)

    differs = F.lit(False)
    for f in fields:
        differs |= F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col(f"_was_{f}.value"))
    steps = events.where((F.col("_known") == 1) & (F.coalesce("_ended", F.lit(0)) == 0))
    steps = steps.where((F.col("op") != "patch") | differs).select(
        key, "seq", "op", *[F.when(F.col("op") == "stored", F.col(f))
                            .otherwise(F.coalesce(F.col(f), F.col(f"_was_{f}.value"))).alias(f) for f in fields]
    )
    if small:
        steps = rank_within(steps, [key], ["seq"], "version", small=True)
        following = F.lead("seq").over(Window.partitionBy(key).orderBy("seq"))
        steps = cut_lineage(steps.withColumn("to_seq", F.when(F.col(key).isNotNull(), following)))
    else:
        steps = cut_lineage(rank_within(cut_lineage(steps), [key], ["seq"], "version"))
        ends = steps.select(key, (F.col("version") - 1).alias("version"), F.col("seq").alias("to_seq"))
        steps = steps.where(F.col("op") != "delete").join(ends, [key, "version"], "left")
    return steps.where(F.col("op") != "delete").select(key, "version", F.col("seq").alias("from_seq"), "to_seq", *fields)


def courier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each courier's record, for looking up past zones and availability."""
    couriers = read_table(spark, folder, "couriers")
    feed = read_table(spark, folder, "courier_feed")
    stored = record_versions(couriers, feed, "courier_id", COURIER_FIELDS)
    inserts = one_per_seq(feed.where(F.col("op") == "insert").select("seq", *COURIER_FIELDS))
    named = feed.where(F.col("op") != "insert").select("courier_id")
    added = unnamed_ids(inserts, last_id((couriers, "courier_id")), named, "courier_id")
    added = added.select("courier_id", F.lit(1).cast("long").alias("version"), F.col("seq").alias("from_seq"),
                         F.lit(None).cast("long").alias("to_seq"), *COURIER_FIELDS)
    return stored.unionByName(added)
