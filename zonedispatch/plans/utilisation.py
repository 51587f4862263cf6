"""How much of their active time couriers spend holding orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.functions.times import wall_micros
from zonedispatch.operators.keyed import one_per_seq
from zonedispatch.operators.scan import Running, running, small_groups
from zonedispatch.schemas import WAITING
from zonedispatch.session import cut_lineage
from zonedispatch.sources.tables import read_table

# Where an event stands: its time, then its seq, then its feed (courier, order, assignment).
_PLACE = ("at", "seq", "feed")


def _place() -> Column:
    return F.struct(*_PLACE)


def _next(events: DataFrame, key: str, marks: dict[str, Column], small: bool) -> DataFrame:
    """Adds, for each mark, the time of the key's first later event for which it holds."""
    # Turned in place, so that sorting holds no second copy of the columns.
    turned = {c: -F.col(c) for c in _PLACE}
    specs = [Running(name, "min", F.when(mark, -F.col("at")), inclusive=False) for name, mark in marks.items()]
    return running(events.withColumns(turned), [key], list(_PLACE), specs, small=small).withColumns(turned)


def time_covered(spans: DataFrame, key: str, kinds: dict[str, Column], small: bool = False) -> DataFrame:
    """Per key and kind, the length of the union of its spans (start, end), which may overlap.

    A sweep by start: a span adds what reaches beyond all earlier ones. No key is held in one task,
    unless ``small`` says that each has few spans.
    """
    furthest = [Running(f"_{name}", "max", F.when(kind, F.col("end")), inclusive=False) for name, kind in kinds.items()]
    swept = running(spans, [key], ["start", "end"], furthest, small=small)
    added = [
        F.sum(F.when(kind, F.greatest(F.lit(0), F.col("end") - F.greatest("start", f"_{name}"))).otherwise(0)).alias(name)
        for name, kind in kinds.items()
    ]
    return swept.groupBy(key).agg(*added)


def courier_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored courier, the microseconds active and holding an order, and their share.

    Time runs from the first to the last request of the courier, order and assignment feeds. A courier holds
    a stored order from when its assignment is set to them (or from the start, if they are not available
    then) until a patch sets them available, the assignment is set again, or the order is deleted. They are
    active while available or holding, and nothing counts after their delete.
    """
    couriers, orders, assignments = (read_table(spark, folder, n) for n in ("couriers", "delivery_orders", "assignments"))
    feeds = [read_table(spark, folder, n) for n in ("courier_feed", "order_feed", "assignment_feed")]
    at = wall_micros(F.col("sent_at"))
    times = feeds[0].select(at.alias("at")).union(feeds[1].select(at)).union(feeds[2].select(at))
    first, last = times.agg(F.min("at"), F.max("at")).first()
    if first is None:
        first = last = 0
    # Only requests that can change who holds what, without their texts.
    is_delete, told_flag = F.col("op") == "delete", (F.col("op") == "patch") & F.col("is_available").isNotNull()
    needed = [
        feeds[0].where(is_delete).select("seq", "courier_id", "sent_at"),
        feeds[0].where(told_flag).select("seq", "courier_id", "sent_at", F.col("is_available").alias("available")),
        feeds[1].where(is_delete).select("seq", "order_id", "sent_at"),
        feeds[2].where(F.col("courier_id").isNotNull()),
    ]
    left, told, deletes, assigned = (
        one_per_seq(rows).withColumns({"at": at, "feed": F.lit(n)}) for n, rows in zip((0, 0, 1, 2), needed)
    )
    # A stored order has one stored assignment, so requests alone can make its group large.
    few_per_order = small_groups(needed[2].select("order_id").union(needed[3].select("order_id")), "order_id")
    of_couriers = assignments.select("courier_id").union(needed[1].select("courier_id")).union(needed[3].select("courier_id"))
    few_per_courier = small_groups(of_couriers.where(F.col("courier_id") != WAITING), "courier_id")
    # Stored state stands just before the first request.
    start = {"at": F.lit(first - 1), "seq": F.lit(0).cast("long"), "feed": F.lit(0)}

    existing = orders.select("order_id").join(deletes.groupBy("order_id").agg(F.min(_place()).alias("_deleted")), "order_id", "left")
    left = left.groupBy("courier_id").agg(F.min(_place()).alias("_left"))
    known = couriers.select("courier_id", F.coalesce("is_available", F.lit(False)).alias("available")).join(left, "courier_id", "left")

    busy = assignments.join(known.where(~F.col("available")).select("courier_id"), "courier_id", "left_semi").withColumns(start)
    set_ = assigned.join(assignments.select("order_id"), "order_id", "left_semi")
    columns = ["order_id", "courier_id", *_PLACE]
    steps = busy.select(columns).union(set_.select(columns)).unionByName(deletes.select("order_id", *_PLACE), True)
    steps = _next(steps, "order_id", {"_changed": F.lit(True)}, few_per_order)
    holds = steps.where(F.col("courier_id").isNotNull() & (F.col("courier_id") != WAITING)).join(existing, "order_id")
    holds = holds.where(F.col("_deleted").isNull() | (_place() < F.col("_deleted")))

    told = told.select("courier_id", *_PLACE, "available")
    told = told.union(known.select("courier_id", "available").withColumns(start).select("courier_id", *_PLACE, "available"))
    events = holds.select("courier_id", *_PLACE, "_changed").unionByName(told, True)
    if not few_per_courier:
        events = cut_lineage(events)
    marks = {"_freed": F.col("available"), "_told": F.col("available").isNotNull()}
    events = _next(events, "courier_id", marks, few_per_courier)

    # Spans end with the next request that ends them, the courier's delete, or time itself.
    holding = F.col("available").isNull()
    ends = F.when(holding, F.least("_changed", "_freed")).otherwise(F.col("_told"))
    spans = events.where(holding | F.col("available")).join(known.select("courier_id", "_left"), "courier_id")
    spans = spans.select(
        "courier_id", holding.alias("holding"), F.greatest("at", F.lit(first)).alias("start"),
        F.least(ends, F.col("_left.at"), F.lit(last)).alias("end"),
    ).where(F.col("end") > F.col("start"))
    # Cut here, so that no task sorts the events and the spans at the same time.
    sums = time_covered(cut_lineage(spans), "courier_id", {"active_us": F.lit(True), "held_us": F.col("holding")}, few_per_courier)
    out = couriers.select("courier_id").join(sums, "courier_id", "left").fillna(0, ["active_us", "held_us"])
    return out.withColumn("share", F.when(F.col("active_us") > 0, F.col("held_us") / F.col("active_us")))
