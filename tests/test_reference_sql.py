"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from helpers import rows_of, sort_rows
from reference import duck, sql_rows
from zonedispatch.plans import archiving, audits, changes, dispatching, exports, lookups, reports, requests, supply
from zonedispatch.sources import tables
from zonedispatch.streaming import changes as stream_changes
from zonedispatch.streaming import counts

CASES = [
    (tables.courier_scan, tables.COURIER_SCAN_SQL),
    (tables.order_scan, tables.ORDER_SCAN_SQL),
    (tables.assignment_scan, tables.ASSIGNMENT_SCAN_SQL),
    (lookups.courier_by_id, lookups.COURIER_BY_ID_SQL),
    (lookups.order_by_id, lookups.ORDER_BY_ID_SQL),
    (lookups.assignment_by_order, lookups.ASSIGNMENT_BY_ORDER_SQL),
    (lookups.assignment_by_courier, lookups.ASSIGNMENT_BY_COURIER_SQL),
    (lookups.available_by_zone, lookups.AVAILABLE_BY_ZONE_SQL),
    (lookups.unassigned, lookups.UNASSIGNED_SQL),
    (lookups.invalid_zones, lookups.INVALID_ZONES_SQL),
    (lookups.zone_repairs, lookups.ZONE_REPAIRS_SQL),
    (lookups.courier_for_order, lookups.COURIER_FOR_ORDER_SQL),
    (lookups.orders_for_courier, lookups.ORDERS_FOR_COURIER_SQL),
    (dispatching.dispatch_orders, dispatching.DISPATCH_ORDERS_SQL),
    (dispatching.random_courier_pick, dispatching.RANDOM_COURIER_PICK_SQL),
    (dispatching.reserve_couriers, dispatching.RESERVE_COURIERS_SQL),
    (dispatching.pending_with_zone, dispatching.PENDING_WITH_ZONE_SQL),
    (dispatching.retry_assignments, dispatching.RETRY_ASSIGNMENTS_SQL),
    (dispatching.place_orders, dispatching.PLACE_ORDERS_SQL),
    (changes.sequential_ids, changes.SEQUENTIAL_IDS_SQL),
    (changes.time_based_ids, changes.TIME_BASED_IDS_SQL),
    (changes.courier_insert, changes.COURIER_INSERT_SQL),
    (changes.order_insert, changes.ORDER_INSERT_SQL),
    (changes.courier_upsert, changes.COURIER_UPSERT_SQL),
    (changes.order_upsert, changes.ORDER_UPSERT_SQL),
    (changes.assignment_upsert, changes.ASSIGNMENT_UPSERT_SQL),
    (changes.courier_patch, changes.COURIER_PATCH_SQL),
    (changes.order_patch, changes.ORDER_PATCH_SQL),
    (changes.assignment_patch, changes.ASSIGNMENT_PATCH_SQL),
    (changes.set_availability, changes.SET_AVAILABILITY_SQL),
    (changes.courier_delete, changes.COURIER_DELETE_SQL),
    (changes.order_delete, changes.ORDER_DELETE_SQL),
    (changes.courier_missing_keys, changes.COURIER_MISSING_KEYS_SQL),
    (changes.order_missing_keys, changes.ORDER_MISSING_KEYS_SQL),
    (changes.apply_courier_feed, changes.APPLY_COURIER_FEED_SQL),
    (changes.apply_order_feed, changes.APPLY_ORDER_FEED_SQL),
    (archiving.archive_finished_orders, archiving.ARCHIVE_FINISHED_ORDERS_SQL),
    (supply.zone_supply_hourly, supply.ZONE_SUPPLY_HOURLY_SQL),
    (reports.zone_backlog, reports.ZONE_BACKLOG_SQL),
    (reports.courier_load, reports.COURIER_LOAD_SQL),
    (reports.assignment_integrity, reports.ASSIGNMENT_INTEGRITY_SQL),
    (reports.orders_without_assignment, reports.ORDERS_WITHOUT_ASSIGNMENT_SQL),
    (reports.busiest_courier_targets, reports.BUSIEST_COURIER_TARGETS_SQL),
    (reports.late_requests, reports.LATE_REQUESTS_SQL),
    (reports.waiting_order_age, reports.WAITING_ORDER_AGE_SQL),
    (reports.availability_changes, reports.AVAILABILITY_CHANGES_SQL),
    (reports.product_sales_total, reports.PRODUCT_SALES_TOTAL_SQL),
    (reports.distinct_couriers_hourly, reports.DISTINCT_COURIERS_HOURLY_SQL),
    (counts.request_counts_hourly, counts.REQUEST_COUNTS_HOURLY_SQL),
    (stream_changes.stream_apply_changes, stream_changes.STREAMED_COURIER_TABLE_SQL),
    (exports.table_write, exports.TABLE_WRITE_SQL),
    (exports.normalize_added_at, exports.NORMALIZE_ADDED_AT_SQL),
    (audits.manual_assignment_audit, audits.MANUAL_ASSIGNMENT_AUDIT_SQL),
    (requests.request_log_dedup, requests.REQUEST_LOG_DEDUP_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, request.param)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql):
    got = rows_of(query(spark, folder))
    want = sort_rows(sql_rows(duck(folder), sql))
    assert len(got) == len(want)
    assert got == want
