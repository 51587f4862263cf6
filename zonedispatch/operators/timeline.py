"""Replaying courier arrivals, order placements and retries, zone by zone.

Per zone, a free courier is taken by an order at once; otherwise the order
waits, and only a retry serves waiting orders (oldest first) while couriers
remain free. Arrivals never trigger a retry, so a new order can overtake
waiting ones. Served orders take couriers in arrival order (the k-th service of
a zone uses its k-th arrival), which is one of the allowed outcomes.

The replay is written as running aggregates instead of a loop. With
``C`` = arrivals - orders so far in the zone (free minus waiting couriers):

* after any retry, free = max(0, C) and waiting = max(0, -C);
* between retries (a *segment*), an order waits exactly when its ``C`` drops
  below ``least(0, m)``, where ``m`` is the lowest ``C`` before it in the
  segment, the value at the segment's start included;
* with ``Wc`` = orders that waited so far, retry ``r`` has served the first
  ``Q_r = Wc_r - max(0, -C_r)`` waiting orders of the zone in total, so it
  serves queue positions ``Q_prev + 1 .. Q_r``;
* an order served at once is service number ``O - waiting``; queue position
  ``q`` served at retry ``r`` is service number ``O_r - Wc_r + q``.

Every running value is a bucketed scan (see ``scan``), so neither a busy zone
nor a long gap between retries puts many rows in one task. Retries are not
copied to every zone: a zone's state at a retry is the state after its last
event of the segment the retry closes, found by grouping on (zone, segment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonedispatch.operators.scan import Running, rank_within, running
from zonedispatch.session import cut_lineage


def replay(
    arrivals: DataFrame, orders: DataFrame, retries: DataFrame, rows_per_bucket: int | None = None
) -> DataFrame:
    """order_seq, zone, served_seq and courier_seq for every order; one without a zone is never served.

    ``arrivals`` and ``orders`` have (seq, zone); ``retries`` has seq. Seqs are
    unique across all three.
    """
    events = arrivals.select("seq", "zone", F.lit(1).alias("_arrival"), F.lit(0).alias("_order")).unionByName(
        orders.select("seq", "zone", F.lit(0).alias("_arrival"), F.lit(1).alias("_order"))
    )
    events = events.where(F.col("zone").isNotNull())

    # Segment of each event: the number of retries before it.
    marks = events.select("seq", "zone", "_arrival", "_order", F.lit(0).alias("_retry")).unionByName(
        retries.select("seq", F.lit(None).cast("string").alias("zone"), F.lit(0).alias("_arrival"),
                       F.lit(0).alias("_order"), F.lit(1).alias("_retry"))
    )
    marks = running(marks, [], ["seq"], [Running("_seg", "sum", F.col("_retry"))], rows_per_bucket)
    events = cut_lineage(marks.where(F.col("_retry") == 0).drop("_retry"))

    delta = F.col("_arrival") - F.col("_order")
    events = running(
        events,
        ["zone"],
        ["seq"],
        [Running("_c", "sum", delta), Running("_o", "sum", F.col("_order")), Running("_a", "sum", F.col("_arrival"))],
        rows_per_bucket,
    )
    events = cut_lineage(events)
    events = running(events, ["zone", "_seg"], ["seq"], [Running("_m", "min", F.col("_c") - delta)], rows_per_bucket)
    floor = F.least(F.lit(0), F.col("_m"))
    events = events.withColumn("_waits", ((F.col("_order") == 1) & (F.col("_c") < floor)).cast("long"))
    events = cut_lineage(events)
    events = cut_lineage(running(events, ["zone"], ["seq"], [Running("_wc", "sum", F.col("_waits"))], rows_per_bucket))

    # Zone state at each retry that closes a segment with events of the zone.
    numbered = rank_within(retries.select("seq"), [], ["seq"], "_seg", rows_per_bucket)
    numbered = numbered.select(F.col("seq").alias("served_seq"), (F.col("_seg") - 1).alias("_seg"))
    last = F.max_by(F.struct("_c", "_wc", "_o"), "seq").alias("_s")
    states = events.groupBy("zone", "_seg").agg(last).select("zone", "_seg", "_s.*")
    states = states.join(numbered, "_seg").withColumn("_q", F.col("_wc") - F.greatest(F.lit(0), -F.col("_c")))
    states = cut_lineage(states)
    states = running(states, ["zone"], ["_seg"], [Running("_q_prev", "last", F.col("_q"), inclusive=False)],
                     rows_per_bucket)
    states = states.withColumn("_q_prev", F.coalesce("_q_prev", F.lit(0)))
    placed = events.where(F.col("_order") == 1)
    at_once = placed.where(F.col("_waits") == 0).select(
        F.col("seq").alias("order_seq"),
        "zone",
        F.col("seq").alias("served_seq"),
        (F.col("_o") + floor).alias("_service"),
    )
    # Read from the highest queue position down, the lowest retry met so far that
    # serves anyone is the one that reaches a position.
    reach = states.where(F.col("_q") > F.col("_q_prev")).select(
        "zone",
        (-F.col("_q")).alias("_at"),
        F.lit(0).alias("_queued"),
        F.lit(None).cast("long").alias("order_seq"),
        F.struct("served_seq", (F.col("_o") - F.col("_wc")).alias("base")).alias("_r"),
    )
    queue = placed.where(F.col("_waits") == 1).select(
        "zone", (-F.col("_wc")).alias("_at"), F.lit(1).alias("_queued"), F.col("seq").alias("order_seq")
    )
    queue = running(reach.unionByName(queue, True), ["zone"], ["_at", "_queued"],
                    [Running("_by", "min", F.col("_r"))], rows_per_bucket)
    waited = queue.where(F.col("_queued") == 1).select(
        "order_seq", "zone", F.col("_by.served_seq"), (F.col("_by.base") - F.col("_at")).alias("_service")
    )

    couriers = events.where(F.col("_arrival") == 1).select("zone", F.col("_a").alias("_service"),
                                                          F.col("seq").alias("courier_seq"))
    served = at_once.unionByName(waited).join(couriers, ["zone", "_service"], "left")
    without_zone = orders.where(F.col("zone").isNull()).select(F.col("seq").alias("order_seq"), "zone")
    return served.select("order_seq", "zone", "served_seq", "courier_seq").unionByName(without_zone, True)
