"""Streamed dispatch, followed request by request, however its stream is cut into batches."""

import random

import pytest

from test_stream_service import T, follow, made_up_log
from zonedispatch import schemas
from zonedispatch.streaming import dispatching, service

FEEDS = ("courier_feed", "order_feed", "retry_calls")


def as_feeds(spark, told):
    """The same invented requests as rows of the feeds; retries and feeds share their seqs."""
    rows = {name: [] for name in FEEDS}
    for seq, what, target, body in told:
        op, entity = what.split()[0] if " " in what else "insert", what.split()[-1]
        if what == "retry":
            rows["retry_calls"].append((seq, T))
        elif entity == "courier":
            rows["courier_feed"].append((seq, op, target, body.get("name"), body.get("zone"), body.get("is_available"), T))
        elif entity == "order":
            placed = T if op == "insert" else None
            rows["order_feed"].append((seq, op, target, body.get("details"), body.get("zone"), placed, T))
    return [spark.createDataFrame(rows[name], schemas.TABLES[name]) for name in FEEDS]


@pytest.mark.parametrize("seed, batches", [(3, 1), (4, 4)])
def test_picks_follow_the_feeds(spark, tmp_path, seed, batches):
    rng = random.Random(seed)
    couriers = [(c, f"c{c}", rng.choice("NNSE"), rng.random() < 0.4) for c in range(1, 20)]
    orders = [(o, f"o{o}", rng.choice("NNSE"), T) for o in range(1, 20)]
    assignments = [(o, rng.choice([-1, 5])) for o in range(1, 25)]
    told, _ = made_up_log(rng, 160)
    stored = {
        "couriers": spark.createDataFrame(couriers, schemas.TABLES["couriers"]),
        "orders": spark.createDataFrame(orders, schemas.TABLES["delivery_orders"]),
        "assignments": spark.createDataFrame(assignments, schemas.TABLES["assignments"]),
    }
    state, size = str(tmp_path / "state"), len(told) // batches
    starts = {"couriers": 1000, "orders": 1000}
    for i in range(batches):
        # Later batches repeat earlier requests, one batch runs twice, and the state is compacted on the way.
        part = told[i * size : (i + 1) * size] + told[max(0, i * size - 30) : i * size]
        for _ in range(2 if i == 1 else 1):
            dispatching.handle_batch(spark, dispatching.events(*as_feeds(spark, part)), stored, state, i, starts, 42)
        if i == 2:
            dispatching.compact(spark, state)

    final = service.current_assignments(spark, stored, state).collect()
    want_couriers, want_orders, want = follow(told, couriers, orders, assignments, final)
    assert {r.order_id: r.courier_id for r in final} == want and len(final) == len(want)
    assert any(r.served_seq is not None and r.served_seq != r.insert_seq for r in final)
    now = service.state_tables(spark, stored, service.change_sets(spark, state))
    assert {r.order_id: r.zone for r in now["orders"].collect()} == want_orders
    assert sorted([r.zone, r.is_available] for r in now["couriers"].collect()) == sorted(want_couriers.values())
    placed = {(r.seq, r.order_id, r.courier_id) for r in dispatching.placed_orders(spark, stored, state).collect()}
    assert placed == {(r.insert_seq, r.order_id, r.courier_id) for r in final if r.insert_seq is not None}


def test_courier_freed_in_the_seq_of_an_order_is_taken_by_it(spark, tmp_path):
    stored = {
        "couriers": spark.createDataFrame([(1, "a", "N", False)], schemas.TABLES["couriers"]),
        "orders": spark.createDataFrame([], schemas.TABLES["delivery_orders"]),
        "assignments": spark.createDataFrame([], schemas.TABLES["assignments"]),
    }
    feeds = as_feeds(spark, [(7, "patch courier", 1, {"is_available": True}), (7, "order", 0, {"zone": "N"})])
    state = str(tmp_path / "state")
    dispatching.handle_batch(spark, dispatching.events(*feeds), stored, state, 0, {"couriers": 10, "orders": 10}, 42)
    assert [tuple(r) for r in dispatching.placed_orders(spark, stored, state).collect()] == [(7, 17, 1)]
    now = service.state_tables(spark, stored, service.change_sets(spark, state))
    assert [r.is_available for r in now["couriers"].collect()] == [False]
