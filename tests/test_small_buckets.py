"""Whole-table jobs give the same rows when every running aggregate is split into many buckets."""

import os

import pytest

from helpers import rows_of, sort_rows
from reference import duck, sql_rows
from zonedispatch.operators.scan import ROWS_PER_BUCKET_CONF
from zonedispatch.plans import changes, dispatching, reports, supply

CASES = [
    (dispatching.dispatch_orders, dispatching.DISPATCH_ORDERS_SQL),
    (dispatching.retry_assignments, dispatching.RETRY_ASSIGNMENTS_SQL),
    (dispatching.place_orders, dispatching.PLACE_ORDERS_SQL),
    (changes.sequential_ids, changes.SEQUENTIAL_IDS_SQL),
    (changes.time_based_ids, changes.TIME_BASED_IDS_SQL),
    (changes.apply_courier_feed, changes.APPLY_COURIER_FEED_SQL),
    (changes.apply_order_feed, changes.APPLY_ORDER_FEED_SQL),
    (reports.late_requests, reports.LATE_REQUESTS_SQL),
    (reports.availability_changes, reports.AVAILABILITY_CHANGES_SQL),
    (supply.zone_supply_hourly, supply.ZONE_SUPPLY_HOURLY_SQL),
]


@pytest.fixture
def small_buckets(spark):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "700")
    yield spark
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_many_buckets_same_rows(small_buckets, query, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert rows_of(query(small_buckets, folder)) == sort_rows(sql_rows(duck(folder), sql))


def test_timeline_same_with_many_buckets(spark):
    from zonedispatch.plans.history import dispatch_timeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    want = rows_of(dispatch_timeline(spark, folder))
    spark.conf.set(ROWS_PER_BUCKET_CONF, "300")
    try:
        got = rows_of(dispatch_timeline(spark, folder))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert got == want
