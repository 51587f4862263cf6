"""Record versions equal those of a step-by-step replay."""

import pytest

from helpers import rows_of, sort_rows
from zonedispatch import schemas
from zonedispatch.operators import scan
from zonedispatch.operators.keyed import unnamed_ids
from zonedispatch.operators.scan import ROWS_PER_BUCKET_CONF
from zonedispatch.plans.changes import apply_courier_feed
from zonedispatch.plans.history import courier_history, record_versions
from zonedispatch.sources.tables import read_table
from pyspark.sql import functions as F

FIELDS = ("name", "zone", "is_available")


def simulate(couriers, feed):
    now = {c.courier_id: [1, None, [c[f] for f in FIELDS]] for c in couriers}
    out = []
    for r in sorted({r.seq: r for r in feed}.values(), key=lambda r: r.seq):
        if r.op == "insert" or r.courier_id not in now:
            continue
        version, since, values = now[r.courier_id]
        new = [v if r[f] is None else r[f] for f, v in zip(FIELDS, values)]
        if r.op == "delete" or new != values:
            out.append((r.courier_id, version, since, r.seq, *values))
            now[r.courier_id] = [version + 1, r.seq, new]
        if r.op == "delete":
            del now[r.courier_id]
    return out + [(c, version, since, None, *values) for c, (version, since, values) in now.items()]


@pytest.mark.parametrize("per_bucket", [None, "50"])
def test_versions_match_replay(spark, small, per_bucket):
    couriers = read_table(spark, small, "couriers").collect()
    feed = read_table(spark, small, "courier_feed").collect()
    if per_bucket:
        spark.conf.set(ROWS_PER_BUCKET_CONF, per_bucket)
    try:
        got = rows_of(courier_history(spark, small))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    top = max(c.courier_id for c in couriers)
    inserts = {r.seq: tuple(r[f] for f in FIELDS) for r in feed if r.op == "insert"}
    assert [r for r in got if r[0] <= top] == sort_rows(simulate(couriers, feed))
    assert [r[1:] for r in got if r[0] > top] == [(1, seq, None, *inserts[seq]) for seq in sorted(inserts)]


def test_current_versions_are_the_applied_table(spark, small):
    current = courier_history(spark, small).where("to_seq IS NULL AND courier_id > 0")
    applied = apply_courier_feed(spark, small)
    assert rows_of(current, FIELDS) == rows_of(applied, FIELDS)


@pytest.mark.parametrize("per_bucket", [1 << 20, 3])
def test_new_ids_skip_named_ones(spark, per_bucket):
    named = spark.createDataFrame([(5,), (11,), (12,), (12,), (15,), (2**63 - 1,), (None,)], "id long")
    rows = spark.createDataFrame([(i * 10,) for i in range(1, 7)], "seq long")
    got = unnamed_ids(rows, F.lit(10).cast("long"), named, "id", per_bucket)
    assert rows_of(got, ["seq", "id"]) == [(10, 13), (20, 14), (30, 16), (40, 17), (50, 18), (60, 19)]


def changes_of_many():
    """Couriers with a few patches and deletes each."""
    couriers = [(c, f"n{c % 3}", "N", c % 2 == 0) for c in range(1, 201)]
    feed = [(seq, "delete" if seq % 11 == 0 else "patch", seq * 7 % 211, None, [None, "N", "S"][seq % 3], seq % 5 == 0, None)
            for seq in range(1, 1001)]
    return couriers, feed


def test_versions_of_many_couriers_need_no_buckets(spark, monkeypatch):
    used = []
    monkeypatch.setattr(scan, "bucketize", lambda *a: used.append(a))
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 400)
    couriers, feed = (spark.createDataFrame(rows, schema) for rows, schema in
                      zip(changes_of_many(), (schemas.COURIERS, schemas.COURIER_FEED)))
    got = rows_of(record_versions(couriers, feed, "courier_id", list(FIELDS)))
    assert got == sort_rows(simulate(couriers.collect(), feed.collect())) and not used


def test_odd_rows_give_the_same_versions_with_buckets(spark):
    couriers, feed = changes_of_many()
    couriers = spark.createDataFrame(couriers + couriers[:50] + [(None, None, "N", None), (300, None, None, None)], schemas.COURIERS)
    feed += [(2000, "patch", None, "a", None, None, None), (2001, "patch", None, "b", None, None, None),
             (2002, "patch", 300, "c", None, None, None), (2003, "delete", None, None, None, None, None)]
    feed = spark.createDataFrame(feed * 2, schemas.COURIER_FEED)
    plain = rows_of(record_versions(couriers, feed, "courier_id", list(FIELDS)))
    assert [r[3] for r in plain if r[0] is None] == [None] * 3
    spark.conf.set(ROWS_PER_BUCKET_CONF, "30")
    try:
        assert rows_of(record_versions(couriers, feed, "courier_id", list(FIELDS))) == plain
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
