"""Decoding and quarantining write requests as the request log arrives.

One streaming query decodes each arriving request, drops replayed copies with
a keyed de-duplication on seq, and appends the outcome to a Parquet file sink
partitioned by status and kind: ``status=accepted/kind=<kind>`` holds the
typed records of each kind, ``status=rejected`` is the quarantine with the
reason. The file sink commits each batch in its own log, and together with the
checkpoint that makes a restart resume without loss or a second copy.

Late rows are never dropped, so there is no watermark and the de-duplication
state keeps every seq seen; the session's state store (RocksDB by default in
``session.RECOMMENDED_CONF``) keeps that state on local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonedispatch import schemas
from zonedispatch.session import new_location
from zonedispatch.sources import requests as req
from zonedispatch.streaming.sources import table_stream, trigger_options


def start_ingest(
    requests: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Starts the ingest of a streaming request log into ``out_dir``."""
    rows = req.with_status(req.decode_log(requests))
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("status", "kind")
        .trigger(**trigger_options(available_now, interval))
        .start(out_dir)
    )


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the ingest has committed; a log without write requests leaves no file to read a schema from."""
    log = spark.createDataFrame([], schemas.TABLES["api_requests"])
    return spark.read.schema(req.with_status(req.decode_log(log)).schema).parquet(out_dir)


def ingest_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """seq, kind, status and target id of every request the ingest has committed."""
    return req.outcomes(_ingested(spark, out_dir))


def accepted_records(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Typed records of one kind that the ingest accepted."""
    return req.accepted(_ingested(spark, out_dir), kind)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """seq, path and reason of every rejected request."""
    return _ingested(spark, out_dir).where(F.col("status") == "rejected").select("seq", "path", "reason")


def stream_ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's request log through the ingest and returns the final outcomes."""
    loc = new_location(spark, "stream_ingest_requests")
    query = start_ingest(table_stream(spark, folder, "api_requests"), f"{loc}/requests", f"{loc}/checkpoint")
    query.awaitTermination()
    return ingest_outcomes(spark, f"{loc}/requests")
