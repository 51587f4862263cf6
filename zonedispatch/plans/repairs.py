"""Repairing stored tables: zones written in another form, and assignments without a valid courier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.operators import dispatch, keyed
from zonedispatch.plans.dispatching import RETRY_ROUND
from zonedispatch.plans.lookups import repaired_zone
from zonedispatch.schemas import WAITING
from zonedispatch.session import new_location
from zonedispatch.sources.table_io import write_and_read, write_set
from zonedispatch.sources.tables import read_table


def zone_repair_apply(spark: SparkSession, folder: str, seed: int = dispatch.DEFAULT_SEED) -> DataFrame:
    """Fixes repairable zones, retries the waiting orders on them, and lists every row this changed.

    All three tables are written anew; couriers used by the retry are unavailable in theirs.
    """
    assignments = read_table(spark, folder, "assignments")
    fixed = F.coalesce(repaired_zone(F.col("stored_zone")), F.col("stored_zone"))
    couriers, orders = (
        read_table(spark, folder, name).withColumnRenamed("zone", "stored_zone").withColumn("zone", fixed)
        for name in ("couriers", "delivery_orders")
    )
    loc = new_location(spark, "zone_repair_apply")
    matches = dispatch.retry_matches(assignments, orders, couriers, seed, RETRY_ROUND)
    matches = write_and_read(spark, matches, f"{loc}/matches")

    repaired = F.col("zone") != F.col("stored_zone")
    changed_couriers = couriers.where(repaired).select(
        F.lit("courier").alias("entity"), F.col("courier_id").alias("id"), "stored_zone", "zone",
        F.lit(None).cast("long").alias("courier_id"),
    )
    changed_orders = orders.join(matches, "order_id", "left").where(repaired | F.col("courier_id").isNotNull()).select(
        F.lit("order").alias("entity"), F.col("order_id").alias("id"), "stored_zone", "zone", "courier_id"
    )
    out = write_set(
        spark,
        loc,
        {
            "couriers": dispatch.reserve(couriers, matches).select("courier_id", "name", "zone", "is_available"),
            "delivery_orders": orders.select("order_id", "details", "zone", "added_at"),
            "assignments": dispatch.apply_matches(assignments, matches),
            "changes": changed_couriers.unionByName(changed_orders),
        },
    )
    return out["changes"]


def repair_assignments(spark: SparkSession, folder: str, seed: int = dispatch.DEFAULT_SEED) -> DataFrame:
    """One assignment per stored order, kept if its courier still exists, else dispatched again.

    Writes the new assignment table, the courier table with the used couriers
    unavailable, and apart from them the assignments whose order is gone.
    """
    assignments = read_table(spark, folder, "assignments")
    orders = read_table(spark, folder, "delivery_orders").select("order_id", "zone")
    couriers = read_table(spark, folder, "couriers")
    loc = new_location(spark, "repair_assignments")

    held = assignments.where(F.col("courier_id") != F.lit(WAITING))
    gone = held.select("courier_id").distinct().join(couriers, "courier_id", "left_anti")
    lost = keyed.spread_join(held, gone, ["courier_id"], "order_id").select("order_id", F.lit(True).alias("_lost"))
    stored = assignments.select("order_id", F.col("courier_id").alias("stored_courier_id"))
    state = orders.join(stored, "order_id", "left").join(lost, "order_id", "left")
    needs = F.col("_lost").isNotNull() | F.coalesce(F.col("stored_courier_id") == F.lit(WAITING), F.lit(True))
    state = write_and_read(spark, state.withColumn("_needs", needs).drop("_lost"), f"{loc}/state")

    matched = dispatch.match(state.where("_needs"), couriers, "order_id", seed, RETRY_ROUND)
    matched = write_and_read(spark, matched.select("order_id", "stored_courier_id", "courier_id"), f"{loc}/matches")
    kept = state.where(~F.col("_needs")).select("order_id", "stored_courier_id",
                                                F.col("stored_courier_id").alias("courier_id"))
    repaired = kept.unionByName(matched)
    write_set(
        spark,
        loc,
        {
            "assignments": repaired.select("order_id", "courier_id"),
            "couriers": dispatch.reserve(couriers, matched),
            "orphans": assignments.join(orders, "order_id", "left_anti"),
        },
    )
    return repaired
