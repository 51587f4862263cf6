"""Jobs over the raw request log: de-duplication, decoding, quarantine and bulk ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedispatch.session import new_location
from zonedispatch.sources import requests as req
from zonedispatch.sources.table_io import write_and_read
from zonedispatch.sources.tables import read_table


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return req.decode_log(read_table(spark, folder, "api_requests"))


def request_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request of the raw log; late rows and bad requests all stay."""
    return req.dedup_log(read_table(spark, folder, "api_requests"))


def courier_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed courier records of the log's complete, well-typed create requests."""
    return req.accepted(_decoded(spark, folder), "courier_insert")


def order_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order records of the log's create requests, placement time parsed."""
    return req.accepted(_decoded(spark, folder), "order_insert")


def courier_patch_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Courier patches of the log, keyed by path id; absent or null fields stay null."""
    return req.accepted(_decoded(spark, folder), "courier_patch")


def order_patch_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Order patches of the log, keyed by path id; absent or null fields stay null."""
    return req.accepted(_decoded(spark, folder), "order_patch")


def json_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every write request that fails decoding, with its reason, written to quarantine."""
    quarantine = new_location(spark, "json_rejects")
    return write_and_read(spark, req.rejects(_decoded(spark, folder)), f"{quarantine}/quarantine")


def ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Sorts every write request into accepted records per kind or rejects, and persists both.

    One write, partitioned by status and kind: ``status=accepted/kind=<kind>``
    holds each kind's typed records and ``status=rejected`` is the quarantine
    with the reasons. The outcome list is read back from that written copy.
    """
    loc = new_location(spark, "ingest_requests")
    rows = req.with_status(_decoded(spark, folder))
    rows.write.mode("errorifexists").partitionBy("status", "kind").parquet(f"{loc}/requests")
    return req.outcomes(spark.read.schema(rows.schema).parquet(f"{loc}/requests"))


# Reference SQL (DuckDB, tables as views under their names); copies are identical rows.
REQUEST_LOG_DEDUP_SQL = "SELECT DISTINCT seq, received_at, method, path, body FROM api_requests"
