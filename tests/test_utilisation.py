"""Courier utilisation, compared with walking through the requests and adding up the time between them."""

import datetime as dt
import os
import random

import pytest

from helpers import folder_of, rows_of, sort_rows
from zonedispatch.operators import scan
from zonedispatch.plans.utilisation import courier_utilisation
from zonedispatch.sources.tables import read_table

T = dt.datetime(2026, 3, 2, 12, 0)
FEEDS = ["courier_feed", "order_feed", "assignment_feed"]


def walk(tables):
    log = {(r.seq, k): r for k, name in enumerate(FEEDS) for r in tables[name]}
    log = sorted((r.sent_at, seq, k, r) for (seq, k), r in log.items())
    available = {r.courier_id: r.is_available is True for r in tables["couriers"]}
    total = {c: [0, 0] for c in available}
    orders, points = {r.order_id for r in tables["delivery_orders"]}, {r.order_id for r in tables["assignments"]}
    holder = {r.order_id: r.courier_id for r in tables["assignments"] if r.order_id in orders and available.get(r.courier_id) is False}
    now = log[0][0] if log else None
    for sent_at, _, feed, r in log:
        passed, now = (sent_at - now) // dt.timedelta(microseconds=1), sent_at
        if passed:
            holding = set(holder.values())
            for c, free in available.items():
                total[c][0] += passed * (free or c in holding)
                total[c][1] += passed * (c in holding)
        if feed == 0 and r.op == "delete":
            available.pop(r.courier_id, None)
        elif feed == 0 and r.op == "patch" and r.courier_id in available and r.is_available is not None:
            available[r.courier_id] = r.is_available
            if r.is_available:
                holder = {o: c for o, c in holder.items() if c != r.courier_id}
        elif feed == 1 and r.op == "delete":
            orders.discard(r.order_id)
            holder.pop(r.order_id, None)
        elif feed == 2 and r.order_id in points and r.courier_id is not None:
            holder.pop(r.order_id, None)
            if r.order_id in orders:
                holder[r.order_id] = r.courier_id
    return sorted((c, a, h, h / a if a else None) for c, (a, h) in total.items())


def check(spark, folder):
    tables = {name: read_table(spark, folder, name).collect() for name in ["couriers", "delivery_orders", "assignments", *FEEDS]}
    assert rows_of(courier_utilisation(spark, folder)) == walk(tables)


@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 40])
def test_random_requests(spark, rows_per_bucket):
    rng = random.Random(rows_per_bucket)
    flags = [True, False, None]
    feeds = {name: [] for name in FEEDS}
    for seq in range(1, 500):
        # Requests are sent out of order and often at the same time.
        sent = T + dt.timedelta(seconds=rng.randrange(200))
        op = rng.choice(["insert", "patch", "patch", "patch"] + ["delete"] * (rng.random() < 0.2))
        feeds["courier_feed"] += [(seq, op, rng.randrange(1, 14), None, None, rng.choice(flags), sent)] * rng.choice([0, 1, 2])
        feeds["order_feed"] += [(seq, op, rng.randrange(1, 40), None, None, None, sent)] * rng.choice([0, 1])
        feeds["assignment_feed"] += [(seq, rng.randrange(1, 45), rng.choice([-1, None, *range(1, 14)]), sent)] * rng.choice([0, 1, 2])
    folder = folder_of(
        spark,
        couriers=[(c, "x", "N", rng.choice(flags)) for c in range(1, 12)],
        delivery_orders=[(o, "y", "N", T) for o in range(1, 36)],
        assignments=[(o, rng.choice([-1, *range(1, 14)])) for o in range(1, 42) if o % 6],
        **feeds,
    )
    spark.conf.set("spark.zonedispatch.rowsPerBucket", str(rows_per_bucket))
    try:
        check(spark, folder)
    finally:
        spark.conf.unset("spark.zonedispatch.rowsPerBucket")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, name):
    check(spark, os.path.join(data_dir, name))


def test_without_requests(spark):
    assert rows_of(courier_utilisation(spark, folder_of(spark, couriers=[(1, "x", "N", True)]))) == [(1, 0, 0, None)]


def busy_tables():
    """Many couriers with few requests each."""
    rng = random.Random(3)
    sent = [T + dt.timedelta(seconds=rng.randrange(900)) for _ in range(1200)]
    ids = [rng.randrange(1, 301) for _ in sent]
    return {
        "couriers": [(c, "x", "N", rng.choice([True, False, None])) for c in range(1, 301)],
        "delivery_orders": [(o, "y", "N", T) for o in range(1, 301)],
        "assignments": [(o, rng.choice([-1, o])) for o in range(1, 301)],
        "courier_feed": [(i, "patch", c, None, None, rng.random() < 0.5, t) for i, (c, t) in enumerate(zip(ids, sent), 1)],
        "order_feed": [(i, "delete", c, None, None, None, t) for i, (c, t) in enumerate(zip(ids[:60], sent), 1)],
        "assignment_feed": [(i, c, 301 - c, t) for i, (c, t) in enumerate(zip(ids[60:400], sent), 1)],
    }


def test_many_small_groups_need_no_buckets(spark, monkeypatch):
    used = []
    monkeypatch.setattr(scan, "bucketize", lambda *a: used.append(a))
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 300)
    check(spark, folder_of(spark, **busy_tables()))
    assert not used


def test_repeated_and_null_rows(spark):
    tables = busy_tables()
    want = rows_of(courier_utilisation(spark, folder_of(spark, **tables)))
    odd = {name: rows * 2 for name, rows in tables.items()}
    odd["couriers"] += [(None, None, None, True)]
    odd["assignments"] += [(None, 5), (7, None), (None, None)]
    got = rows_of(courier_utilisation(spark, folder_of(spark, **odd)))
    assert got == sort_rows([*want * 2, (None, 0, 0, None)])
