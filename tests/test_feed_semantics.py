"""Feed application equals applying each request in seq order, however the feed is cut."""

import random

import pytest

from zonedispatch import schemas
from zonedispatch.operators import keyed
from zonedispatch.plans.changes import COURIER_FIELDS, apply_feed

FEED = "seq long, op string, courier_id long, name string, zone string, is_available boolean"


def _random_feed(seed, n=120):
    rnd = random.Random(seed)
    base = [(i, f"c{i}", rnd.choice(["N", "E", None]), rnd.choice([True, False, None])) for i in range(1, 9)]
    feed = []
    for s in rnd.sample(range(1, 10_000), n):
        op = rnd.choice(["insert", "patch", "patch", "patch", "delete"])
        target = rnd.randint(1, 12)
        name = rnd.choice([None, None, f"n{s}"])
        zone = rnd.choice([None, "S", " e"])
        avail = rnd.choice([None, True, False])
        feed.append((s, op, target if op != "insert" else 0, name, zone, avail))
    feed += [feed[i] for i in rnd.sample(range(len(feed)), 10)]
    rnd.shuffle(feed)
    return base, feed


def _sequential(base, feed):
    """Stored rows by id and inserted rows by seq, after each distinct request in seq order."""
    rows = {r[0]: list(r[1:]) for r in base}
    inserted = {}
    for s, op, cid, name, zone, avail in sorted(set(feed)):
        if op == "insert":
            inserted[s] = (name, zone, avail)
        elif op == "delete":
            rows.pop(cid, None)
        elif cid in rows:
            for i, v in enumerate((name, zone, avail)):
                if v is not None:
                    rows[cid][i] = v
    return {k: tuple(v) for k, v in rows.items()}, inserted


def _split(rows):
    stored = {r.courier_id: (r.name, r.zone, r.is_available) for r in rows if r.insert_seq is None}
    inserted = {r.insert_seq: (r.name, r.zone, r.is_available) for r in rows if r.insert_seq is not None}
    ids = [r.courier_id for r in rows if r.insert_seq is not None]
    return stored, inserted, ids


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_batch_fold_equals_sequential(spark, seed):
    base, feed = _random_feed(seed)
    b = spark.createDataFrame(base, schemas.COURIERS)
    f = spark.createDataFrame(feed, FEED)
    rows = apply_feed(b, f, "courier_id", COURIER_FIELDS, keyed.last_id((b, "courier_id"))).collect()
    stored, inserted, ids = _split(rows)
    assert (stored, inserted) == _sequential(base, feed)
    assert len(set(ids)) == len(ids) and min(ids) > 8


@pytest.mark.parametrize("seed", [4, 5])
def test_tracked_state_any_cut_equals_sequential(spark, seed):
    base, feed = _random_feed(seed)
    b = spark.createDataFrame(base, schemas.COURIERS)
    ordered = sorted(feed)
    rnd = random.Random(seed)
    cuts = sorted(rnd.sample(range(1, len(ordered)), 4))
    top = keyed.last_id((b, "courier_id"))
    start = spark.range(1).select(top).first()[0]
    parts = [ordered[lo:hi] for lo, hi in zip([0] + cuts, cuts + [len(ordered)])]
    # The first requests are sent again at the end, which must change nothing.
    batches = [spark.createDataFrame(part, FEED) for part in [*parts, ordered[:30]]]
    folded = [keyed.feed_changes(batch, "courier_id", COURIER_FIELDS) for batch in batches]
    changes = keyed.fold_changes(folded[0].unionByName(folded[1]), "courier_id", COURIER_FIELDS)
    inserts = keyed.feed_inserts(batches[0], "courier_id", COURIER_FIELDS, start)
    for more in folded[2:]:
        changes = changes.unionByName(more)
    for batch in batches[1:]:
        inserts = inserts.unionByName(keyed.feed_inserts(batch, "courier_id", COURIER_FIELDS, start))
    stored = keyed.with_changes(keyed.stored_rows(b, "courier_id", COURIER_FIELDS), changes, "courier_id", COURIER_FIELDS)
    rows = stored.unionByName(inserts.dropDuplicates(["insert_seq"])).collect()
    stored, inserted, ids = _split(rows)
    assert (stored, inserted) == _sequential(base, feed)
    by_seq = sorted((r.insert_seq, r.courier_id) for r in rows if r.insert_seq is not None)
    assert [i for _, i in by_seq] == sorted(i for _, i in by_seq)
