"""Repaired tables keep what was valid, serve who can be served, and need no second repair."""

import os
from collections import Counter

import pytest

from helpers import rows_of
from zonedispatch import schemas
from zonedispatch.plans.repairs import repair_assignments, zone_repair_apply
from zonedispatch.session import checkpoint_root
from zonedispatch.sources.tables import read_table


def _result_folder(spark, job, folder):
    """A folder of tables as they are after the job's latest run."""
    root = f"{checkpoint_root(spark).removeprefix('file:')}/{job}"
    latest = max((os.path.join(root, d) for d in os.listdir(root)), key=os.path.getmtime)
    out = f"{latest}/_next"
    for name in ("couriers", "delivery_orders", "assignments"):
        written = f"{latest}/{name}"
        table = spark.read.parquet(written) if os.path.exists(written) else read_table(spark, folder, name)
        table.write.parquet(f"{out}/{name}.parquet")
    return out


def _code(zone):
    bare = None if zone is None else zone.strip(" \t\r\n")
    return bare.upper() if bare and bare in "NSEWnsew" and len(bare) == 1 else zone


def _free(couriers):
    return Counter(c[1] for c in couriers if c[2] and c[1] is not None)


def test_assignments_are_repaired_once(spark, small):
    couriers = rows_of(read_table(spark, small, "couriers"), ["courier_id", "zone", "is_available"])
    known, free = {c[0]: c for c in couriers}, _free(couriers)
    stored = dict(rows_of(read_table(spark, small, "assignments"), ["order_id", "courier_id"]))
    got = {r[0]: r[1:] for r in rows_of(repair_assignments(spark, small))}
    orders = rows_of(read_table(spark, small, "delivery_orders"), ["order_id", "zone"])
    assert set(got) == {o for o, _ in orders}
    used = []
    for order, zone in orders:
        before, after = got[order]
        assert before == stored.get(order)
        if before in known:
            assert after == before
        elif free[zone] > 0:
            free[zone] -= 1
            used.append(after)
            assert known[after][1:] == (zone, True)
        else:
            assert after == schemas.WAITING
    assert used and len(used) == len(set(used))

    again = repair_assignments(spark, _result_folder(spark, "repair_assignments", small))
    assert {r[0]: r[2] for r in rows_of(again)} == {o: after for o, (_, after) in got.items()}


def test_zones_are_repaired_once(spark, small):
    couriers = rows_of(read_table(spark, small, "couriers"), ["courier_id", "zone", "is_available"])
    orders = rows_of(read_table(spark, small, "delivery_orders"), ["order_id", "zone"])
    stored = dict(rows_of(read_table(spark, small, "assignments"), ["order_id", "courier_id"]))
    free = _free([(c, _code(z), a) for c, z, a in couriers])
    known = {c: (_code(z), a) for c, z, a in couriers}
    got = {r[:2]: r[2:] for r in rows_of(zone_repair_apply(spark, small))}
    want = {("courier", c): (z, _code(z), False) for c, z, _ in couriers if _code(z) != z}
    for order, zone in orders:
        served = stored.get(order) == schemas.WAITING and free[_code(zone)] > 0
        free[_code(zone)] -= served
        if served or _code(zone) != zone:
            want["order", order] = (zone, _code(zone), served)
    assert {k: (*v[:2], v[2] is not None) for k, v in got.items()} == want
    used = [(v[1], v[2]) for v in got.values() if v[2] is not None]
    assert len({c for _, c in used}) == len(used) and all(known[c] == (z, True) for z, c in used)
    assert zone_repair_apply(spark, _result_folder(spark, "zone_repair_apply", small)).count() == 0


@pytest.mark.parametrize("job", [repair_assignments, zone_repair_apply])
def test_empty_tables(spark, tmp_path, job):
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
