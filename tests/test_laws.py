"""Round trips and accuracy bounds of jobs whose output is not fixed text or exact numbers."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from json_reference import _time
from zonedispatch.functions.times import parse_time
from zonedispatch.plans import exports, reports
from zonedispatch.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_courier_json_decodes_to_the_row(spark, folder):
    stored = {r.courier_id: r for r in read_table(spark, folder, "couriers").collect()}
    records = exports.couriers_json_export(spark, folder).collect()
    assert len(records) == len(stored)
    for r in records:
        obj = json.loads(r.json)
        row = stored[r.courier_id]
        assert obj["courier_id"] == row.courier_id
        for f in ("name", "zone", "is_available"):
            assert obj.get(f) == row[f]


def test_order_json_decodes_to_the_row(spark, folder):
    stored = {r.order_id: r for r in read_table(spark, folder, "delivery_orders").collect()}
    for r in exports.orders_json_export(spark, folder).collect():
        obj = json.loads(r.json)
        row = stored[r.order_id]
        assert obj["order_id"] == row.order_id and obj.get("details") == row.details and obj.get("zone") == row.zone
        text = obj.get("added_at")
        assert (text and _time(text)) == row.added_at or (text is None and row.added_at is None)


def test_assignment_json_keeps_waiting_rows(spark, folder):
    stored = rows_of(read_table(spark, folder, "assignments"))
    got = sorted((json.loads(r.json)["order_id"], json.loads(r.json)["courier_id"])
                 for r in exports.assignments_json_export(spark, folder).collect())
    assert got == stored


def test_placement_text_reads_back(spark, folder):
    out = exports.normalize_added_at(spark, folder).join(read_table(spark, folder, "delivery_orders"), "order_id")
    bad = out.where(~parse_time(F.col("added_at_text")).eqNullSafe(F.col("added_at")))
    assert bad.count() == 0
    texts = [r.added_at_text for r in out.where("added_at_text IS NOT NULL").limit(500).collect()]
    assert all(not t.endswith("0") or "." not in t for t in texts)


def test_table_write_reads_back_the_same_rows(spark, folder):
    counts = dict(rows_of(exports.table_write(spark, folder)))
    for name in exports.STORED:
        assert counts[name] == read_table(spark, folder, name).count()


def test_wait_quantiles_are_within_one_percent_of_rank(spark, folder):
    ages = reports.waiting_order_age(spark, folder).where("zone IS NOT NULL AND wait_minutes IS NOT NULL")
    values = defaultdict(list)
    for r in ages.collect():
        values[r.zone].append(r.wait_minutes)
    got = {r.zone: r for r in reports.waiting_age_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for zone, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[zone].orders == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            slack = 0.01 * n
            lo, hi = max(1, math.floor(q * n - slack)), min(n, math.ceil(q * n + slack))
            assert got[zone][col] in vs[lo - 1:hi], (zone, col)


def test_distinct_couriers_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for r in read_table(spark, folder, "api_requests").select("received_at", "path").collect():
        parts = (r.path or "").split("/")
        if len(parts) == 4 and parts[1] in ("v1", "v2") and parts[2] == "couriers" and parts[3].isdigit():
            if int(parts[3]) < 2**63:
                exact[r.received_at.replace(minute=0, second=0, microsecond=0)].add(int(parts[3]))
    got = {r.window_start: r.couriers for r in reports.distinct_couriers_hourly(spark, folder).collect()}
    assert set(got) == set(exact)
    for hour, ids in exact.items():
        assert abs(got[hour] - len(ids)) <= 0.05 * len(ids), hour


def test_made_up_times_round_trip(spark):
    rows = [(dt.datetime(2026, 3, 2, 10, 0, 0),), (dt.datetime(2026, 3, 2, 10, 0, 0, 500000),),
            (dt.datetime(2026, 3, 2, 10, 0, 0, 120),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    from zonedispatch.functions.times import format_time

    got = [r[0] for r in df.select(format_time(F.col("t"))).collect()]
    assert got == ["2026-03-02 10:00:00", "2026-03-02 10:00:00.5", "2026-03-02 10:00:00.00012", None]
