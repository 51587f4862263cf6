"""Hourly request counts per method and resource, kept current as the log streams in.

Replayed copies are dropped by a keyed de-duplication on seq, then requests
are counted per (hour of received_at, method, resource). There is no
watermark: a row older than rows already seen still counts in its own hour.
Each micro-batch writes the groups it changed (update mode) to its own
``batch=<id>/attempt=<uuid>`` folder; a replayed batch writes the same rows
again under a new attempt, so reading the latest batch per group never counts
a request twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonedispatch.functions.routes import resource
from zonedispatch.functions.times import hour_start
from zonedispatch.session import new_location
from zonedispatch.sources.table_io import exists
from zonedispatch.streaming.sources import table_stream, trigger_options

GROUP = ["window_start", "method", "resource"]


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests per hour, method and resource, one count per distinct seq."""
    reqs = requests.dropDuplicates(["seq"])
    hour = hour_start(F.col("received_at")).alias("window_start")
    keyed = reqs.select(hour, "method", resource(F.col("path")).alias("resource"))
    return keyed.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("requests"))


def start_counts(
    requests: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Starts the streaming count of a request log into ``out_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)

    return (
        hourly_counts(requests)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count of every group: its row from the latest batch that updated it."""
    if not exists(spark, out_dir):
        return spark.createDataFrame([], "window_start timestamp_ntz, method string, resource string, requests long")
    rows = spark.read.parquet(out_dir)
    latest = F.max_by(F.col("requests"), F.col("batch")).alias("requests")
    return rows.groupBy(*GROUP).agg(latest)


def request_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's request log through the hourly count and returns the final counts."""
    loc = new_location(spark, "request_counts_hourly")
    query = start_counts(table_stream(spark, folder, "api_requests"), f"{loc}/counts", f"{loc}/checkpoint")
    query.awaitTermination()
    return latest_counts(spark, f"{loc}/counts")


# Reference SQL (DuckDB, tables as views under their names); copies are identical rows.
REQUEST_COUNTS_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT seq, received_at, method, path FROM api_requests)
SELECT date_trunc('hour', received_at) AS window_start, method,
       CASE WHEN path = '/healthcheck' THEN 'healthcheck'
            WHEN regexp_matches(path, '^/v[12]/couriers(/|$)') THEN 'couriers'
            WHEN regexp_matches(path, '^/v[12]/orders(/|$)') THEN 'orders'
            WHEN regexp_matches(path, '^/v[12]/assignments(/|$)') THEN 'assignments'
            WHEN regexp_matches(path, '^/v[12]/retryAssignments(/|$)') THEN 'retryAssignments'
            ELSE 'other' END AS resource,
       count(*) AS requests
FROM r GROUP BY ALL
"""
