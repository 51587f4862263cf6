"""The streamed service, followed request by request, however its log is cut into batches."""

import datetime as dt
import json
import random

import pytest

from zonedispatch import schemas
from zonedispatch.streaming import service

T = dt.datetime(2026, 3, 2, 12, 0)


def made_up_log(rng, n):
    """Invented requests: (seq, what, id, body), and the rows of the log for them."""
    told, rows = [], []
    for seq in range(100, 100 + n):
        what = rng.choice(["courier", "order", "order", "order", "retry", "patch courier", "patch courier", "patch courier",
                           "patch order", "delete courier", "delete order", "bad"])
        target, zone = rng.randrange(1, 40), rng.choice("NNSE")
        path, method, body = f"/v1/{what.split()[-1]}s", "POST", None
        if what == "courier":
            body = {"courier_id": 0, "name": f"n{seq}", "zone": zone, "is_available": rng.random() < 0.7}
        elif what == "order":
            body = {"order_id": 0, "details": f"d{seq}", "zone": zone, "added_at": "2026-03-02 12:00:00"}
        elif what == "retry":
            path, method = rng.choice(["/v1/retryAssignments", "/v2/retryAssignments/"]), "GET"
        elif what == "bad":
            path, body = "/v1/orders", {"order_id": 0}
        else:
            path, method = f"{path}/{target}", "DELETE" if what.startswith("delete") else "PUT"
            if method == "PUT":
                body = {f"{what.split()[-1]}_id": target} | ({"zone": zone} if rng.random() < 0.6 else {})
                if what == "patch courier" and rng.random() < 0.6:
                    body["is_available"] = rng.random() < 0.7
        told.append((seq, what, target, body or {}))
        rows.append((seq, T, method, path, body and json.dumps(body)))
    return told, rows


def follow(told, couriers, orders, assignments, final):
    """Handle all requests one by one with the picks that ``final`` reports."""
    couriers = {c: [zone, free] for c, _, zone, free in couriers}
    orders = {o: zone for o, _, zone, _ in orders}
    assignments = dict(assignments)
    picks = {(r.served_seq, r.order_id): r.courier_id for r in final if r.served_seq is not None}
    new_orders = {r.insert_seq: r.order_id for r in final if r.insert_seq is not None}
    ids = {r.courier_seq: r.courier_id for r in final if r.courier_seq is not None}

    def take(seq, order):
        free = {c for c, (zone, available) in couriers.items() if available and zone == orders[order]}
        courier = picks.pop((seq, order), -1)
        assert courier in free if courier != -1 else not free
        assignments[order] = courier
        if courier != -1:
            couriers[courier][1] = False

    for seq, what, target, body in told:
        if what == "courier":
            couriers[ids.get(seq, -seq)] = [body["zone"], body["is_available"]]
        elif what == "order":
            orders[new_orders[seq]] = body["zone"]
            take(seq, new_orders[seq])
        elif what == "retry":
            for order in sorted(o for o, c in assignments.items() if c == -1 and o in orders):
                take(seq, order)
        elif what.startswith("delete"):
            (couriers if what == "delete courier" else orders).pop(target, None)
        elif what == "patch courier" and target in couriers:
            old = couriers[target]
            couriers[target] = [body.get("zone", old[0]), body.get("is_available", old[1])]
        elif what == "patch order" and target in orders:
            orders[target] = body.get("zone", orders[target])
    assert not picks
    return couriers, orders, assignments


@pytest.mark.parametrize("seed, batches", [(1, 1), (2, 4)])
def test_picks_follow_the_requests(spark, tmp_path, seed, batches):
    rng = random.Random(seed)
    couriers = [(c, f"c{c}", rng.choice("NNSE"), rng.random() < 0.4) for c in range(1, 20)]
    orders = [(o, f"o{o}", rng.choice("NNSE"), T) for o in range(1, 20)]
    assignments = [(o, rng.choice([-1, 5])) for o in range(1, 25)]
    told, rows = made_up_log(rng, 160)
    stored = {
        "couriers": spark.createDataFrame(couriers, schemas.TABLES["couriers"]),
        "orders": spark.createDataFrame(orders, schemas.TABLES["delivery_orders"]),
        "assignments": spark.createDataFrame(assignments, schemas.TABLES["assignments"]),
    }
    state, size = str(tmp_path / "state"), len(rows) // batches
    starts = {"couriers": 1000, "orders": 1000}
    for i in range(batches):
        # Later batches repeat earlier requests, one batch runs twice, and the state is compacted on the way.
        part = rows[i * size : (i + 1) * size] + rows[max(0, i * size - 30) : i * size]
        for _ in range(2 if i == 1 else 1):
            service.handle_batch(spark, spark.createDataFrame(part, schemas.TABLES["api_requests"]), stored, state, i, starts, 42)
        if i == 2:
            service.compact(spark, state)

    final = service.current_assignments(spark, stored, state).collect()
    want_couriers, want_orders, want = follow(told, couriers, orders, assignments, final)
    assert {r.order_id: r.courier_id for r in final} == want and len(final) == len(want)
    assert any(r.served_seq is not None and r.served_seq != r.insert_seq for r in final)
    now = service.state_tables(spark, stored, service.change_sets(spark, state))
    assert {r.order_id: r.zone for r in now["orders"].collect()} == want_orders
    rest = sorted([r.zone, r.is_available] for r in now["couriers"].collect())
    assert rest == sorted(want_couriers.values())
    rejected = service.read_sets(spark, service.change_sets(spark, state), "rejected").collect()
    assert {r.seq for r in rejected} == {seq for seq, what, *_ in told if what == "bad"}
