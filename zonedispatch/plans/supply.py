"""Orders placed against couriers available, per zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedispatch.functions.times import hour_start, wall_micros
from zonedispatch.operators.keyed import one_per_seq
from zonedispatch.operators.scan import Running, running
from zonedispatch.session import cut_lineage
from zonedispatch.sources.tables import read_table

HOUR = 3_600_000_000


def supply_changes(couriers: DataFrame, feed: DataFrame) -> DataFrame:
    """When the number of available couriers of a zone changes, and by how much: zone, at, change.

    ``at`` is in microseconds, and null for what holds from the start. Requests act at their ``sent_at``.
    """
    feed = one_per_seq(feed).withColumn("at", wall_micros(F.col("sent_at")))
    told = feed.where(F.col("op").isin("patch", "delete")).select("courier_id", "at", "seq", "op", "zone", "is_available")
    events = told.unionByName(couriers.select("courier_id", F.lit("stored").alias("op"), "zone", "is_available"), True)
    stored = F.col("op") == "stored"

    def latest(field):
        value = F.struct("at", "seq", F.col(field).alias("value"))
        return Running(f"_{field}", "max", F.when(stored | F.col(field).isNotNull(), value), inclusive=False)

    events = running(events, ["courier_id"], ["at", "seq"], [
        latest("zone"), latest("is_available"),
        Running("_stored", "max", stored.cast("int"), inclusive=False),
        Running("_deleted", "max", (F.col("op") == "delete").cast("int"), inclusive=False),
    ])
    there = (F.col("_stored") == 1) & (F.coalesce("_deleted", F.lit(0)) == 0)
    zone, free = F.coalesce("zone", "_zone.value"), F.coalesce("is_available", "_is_available.value")
    ends = F.when(there & F.col("_is_available.value"), F.struct(F.col("_zone.value").alias("zone"), F.lit(-1).alias("change")))
    begins = F.when((stored | there & (F.col("op") == "patch")) & free, F.struct(zone.alias("zone"), F.lit(1).alias("change")))
    changes = events.select("at", F.explode(F.array(ends, begins)).alias("_x")).select("_x.zone", "at", "_x.change")
    new = feed.where((F.col("op") == "insert") & F.col("is_available")).select("zone", "at", F.lit(1).alias("change"))
    return changes.unionByName(new).where(F.col("zone").isNotNull())


def zone_supply_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and hour with an order: the orders placed, and the average number of available couriers.

    A change counts for the rest of its hour by the time left in it, and fully from the next hour on. So each
    zone and hour needs two sums, which combine before the shuffle, and one running total over the hours.
    """
    placed = one_per_seq(read_table(spark, folder, "order_feed").where((F.col("op") == "insert") & F.col("zone").isNotNull()))
    placed = placed.select("zone", wall_micros(F.col("sent_at")).alias("at"), hour_start(F.col("sent_at")).alias("hour"))
    changes = supply_changes(read_table(spark, folder, "couriers"), read_table(spark, folder, "courier_feed"))
    into = F.pmod("at", F.lit(HOUR))
    hours = placed.unionByName(changes, True).groupBy("zone", (F.col("at") - into).alias("start")).agg(
        F.max("hour").alias("hour"),
        F.count("hour").alias("orders"),
        F.coalesce(F.sum("change"), F.lit(0)).alias("change"),
        F.coalesce(F.sum(F.col("change") * (F.lit(HOUR) - into)), F.lit(0)).alias("time"),
    )
    # One row per zone and hour; what holds from the start has no hour and comes first.
    hours = running(cut_lineage(hours), ["zone"], ["start"], [Running("before", "sum", F.col("change"), inclusive=False)])
    couriers = (F.col("before") * HOUR + F.col("time")) / HOUR
    return hours.where(F.col("orders") > 0).select("zone", "hour", "orders", couriers.alias("couriers"))


# Reference SQL (DuckDB, tables as views under their names): every span of availability cut to each hour.
ZONE_SUPPLY_HOURLY_SQL = """
WITH feed AS (SELECT DISTINCT * FROM courier_feed),
steps AS (
  SELECT courier_id, TIMESTAMP '1000-01-01' AS since, 0 AS seq, zone, is_available, false AS deleted FROM couriers
  UNION ALL
  SELECT courier_id, sent_at, seq, zone, is_available, op = 'delete' FROM feed
  WHERE op IN ('patch', 'delete') AND courier_id IN (SELECT courier_id FROM couriers)),
states AS (
  SELECT since, lead(since, 1, TIMESTAMP '3000-01-01') OVER w AS until, last_value(zone IGNORE NULLS) OVER w AS zone,
         last_value(is_available IGNORE NULLS) OVER w AS free, bool_or(deleted) OVER w AS deleted
  FROM steps WINDOW w AS (PARTITION BY courier_id ORDER BY since, seq)),
spans AS (
  SELECT zone, since, until FROM states WHERE free AND NOT deleted
  UNION ALL
  SELECT zone, sent_at, TIMESTAMP '3000-01-01' FROM feed WHERE op = 'insert' AND is_available),
placed AS (
  SELECT zone, date_trunc('hour', sent_at) AS hour, count(DISTINCT seq) AS orders
  FROM order_feed WHERE op = 'insert' AND zone IS NOT NULL GROUP BY ALL)
SELECT p.zone, p.hour, p.orders,
       coalesce(sum(epoch_us(least(until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour)))
                FILTER (WHERE since IS NOT NULL), 0)::DOUBLE / 3.6e9 AS couriers
FROM placed p LEFT JOIN spans s ON s.zone = p.zone AND s.since < p.hour + INTERVAL 1 HOUR AND s.until > p.hour
GROUP BY p.zone, p.hour, p.orders
"""
