"""Time handling does not depend on the session time zone, daylight-saving gaps included."""

import os

import pytest

from helpers import rows_of, sort_rows
from reference import duck, sql_rows
from zonedispatch.plans import changes, exports, reports, requests
from zonedispatch.streaming import counts

CASES = [
    (reports.distinct_couriers_hourly, reports.DISTINCT_COURIERS_HOURLY_SQL),
    (counts.request_counts_hourly, counts.REQUEST_COUNTS_HOURLY_SQL),
    (reports.waiting_order_age, reports.WAITING_ORDER_AGE_SQL),
    (reports.late_requests, reports.LATE_REQUESTS_SQL),
    (exports.normalize_added_at, exports.NORMALIZE_ADDED_AT_SQL),
    (changes.time_based_ids, changes.TIME_BASED_IDS_SQL),
]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_same_rows_in_another_time_zone(new_york, query, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert rows_of(query(new_york, folder)) == sort_rows(sql_rows(duck(folder), sql))


def test_decoded_times_in_another_time_zone(spark, new_york):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = rows_of(requests.order_json_ingest(new_york, folder))
    new_york.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == rows_of(requests.order_json_ingest(new_york, folder))
