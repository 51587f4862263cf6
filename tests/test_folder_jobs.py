"""Folder-level jobs on small tables the test writes, covering history-dependent cases."""

import datetime as dt
import tempfile

from helpers import rows_of
from zonedispatch import schemas
from zonedispatch.plans import changes, dispatching, lookups, reports

T = dt.datetime(2026, 3, 2, 12, 0)


def _folder(spark, **tables):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_freed_courier_matched_again(spark):
    # Courier 10 served order 1, was freed by a patch, and then served order 2.
    folder = _folder(
        spark,
        couriers=[(10, "Ann", "N", True), (11, "Bo", "S", True)],
        delivery_orders=[(1, "soup", "N", T), (2, "tea", "N", T), (3, "pie", "S", T)],
        assignments=[(1, 10), (2, 10), (3, -1)],
        api_requests=[(1, T, "GET", "/v2/couriers/10", None), (2, T, "GET", "/v1/couriers/11", None),
                      (2, T, "GET", "/v1/couriers/11", None), (3, T, "GET", "/v2/couriers/x", None)],
    )
    assert rows_of(lookups.orders_for_courier(spark, folder), ["courier_id", "order_id"]) == [(10, 1), (10, 2)]
    assert rows_of(lookups.assignment_by_courier(spark, folder)) == [(10, 1)]
    assert rows_of(reports.courier_load(spark, folder)) == [(10, 2, 2, True)]
    assert rows_of(dispatching.retry_assignments(spark, folder)) == [(1, 10), (2, 10), (3, 11)]


def test_deletes_keep_assignments_and_waiting_rows(spark):
    folder = _folder(
        spark,
        couriers=[(10, "Ann", "N", False), (11, "Bo", "N", True)],
        delivery_orders=[(1, "soup", "N", T), (2, "tea", "N", T), (3, "pie", "N", T)],
        assignments=[(1, 10), (2, -1), (3, -1)],
        order_feed=[(5, "delete", 1, None, None, None, T), (6, "delete", 2, None, None, None, T)],
        courier_feed=[(7, "delete", 10, None, None, None, T)],
    )
    assert rows_of(changes.order_delete(spark, folder), ["order_id"]) == [(1,), (2,)]
    assert rows_of(changes.courier_delete(spark, folder), ["courier_id"]) == [(10,)]
    # The deleted waiting order 2 keeps its row and uses no courier; order 3 is served.
    after = _folder(
        spark,
        couriers=[(11, "Bo", "N", True)],
        delivery_orders=[(3, "pie", "N", T)],
        assignments=[(1, 10), (2, -1), (3, -1)],
    )
    assert rows_of(dispatching.retry_assignments(spark, after)) == [(1, 10), (2, -1), (3, 11)]
    assert rows_of(reports.assignment_integrity(spark, after)) == [
        (1, 10, "courier_missing"), (1, 10, "order_missing"), (2, -1, "order_missing")]


def test_placed_order_overtakes_a_waiting_one(spark):
    # Order 1 waits; a courier arrives; the next placed order is served, order 1 still waits.
    folder = _folder(
        spark,
        couriers=[(20, "Cy", "E", True)],
        delivery_orders=[(1, "soup", "E", T)],
        assignments=[(1, -1)],
        order_feed=[(9, "insert", 0, "tea", "E", T, T)],
    )
    placed = rows_of(dispatching.place_orders(spark, folder), ["order_id", "courier_id"])
    assert placed == [(2, 20)]
