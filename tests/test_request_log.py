"""The applied request log equals a request-by-request simulation."""

import os
import re

import pytest

from helpers import folder_of, rows_of
from json_reference import decode
from zonedispatch.operators import keyed
from zonedispatch.operators.scan import ROWS_PER_BUCKET_CONF
from zonedispatch.plans import request_log
from zonedispatch.plans.request_log import apply_request_log, log_operations, not_found_requests
from zonedispatch.sources.tables import read_table

ITEM = re.compile(r"/v[12]/(courier|order)s/([0-9]+)")


def target(path):
    m = ITEM.fullmatch(path or "")
    return (m[1], int(m[2])) if m and int(m[2]) < 2**63 else None


def simulate(requests, couriers, orders):
    """Stored rows and creates by key, and the requests that found nothing."""
    rows = {("courier", c.courier_id): {"name": c.name, "zone": c.zone, "is_available": c.is_available} for c in couriers}
    rows |= {("order", o.order_id): {"details": o.details, "zone": o.zone, "added_at": o.added_at} for o in orders}
    created, deleted, missing = {}, {}, []
    for r in sorted({r.seq: r for r in requests}.values(), key=lambda r: r.seq):
        kind, reason, fields = decode(r.method, r.path, r.body) or (None, None, None)
        kind = kind if reason is None else None
        if kind and kind.endswith("_insert"):
            created[r.seq] = (kind.split("_")[0], fields)
            continue
        key = target(r.path)
        if key is None or not (r.method in ("GET", "DELETE") or kind):
            continue
        if key not in rows:
            missing.append((r.seq, r.method, *key, deleted.get(key)))
        elif r.method == "DELETE":
            del rows[key]
            deleted[key] = r.seq
        elif r.method == "PUT":
            rows[key].update({f: v for f, v in fields.items() if f in rows[key] and v is not None})
    return rows, created, missing


@pytest.mark.parametrize("per_bucket", [None, "300"])
@pytest.mark.parametrize("table_folder", ["sf0.001", "sf0.01"])
def test_log_matches_simulation(spark, table_folder, per_bucket):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_folder)
    tables = {n: read_table(spark, folder, n).collect()
              for n in ("api_requests", "couriers", "delivery_orders", "assignments")}
    want, created, missing = simulate(tables["api_requests"], tables["couriers"], tables["delivery_orders"])
    if per_bucket:
        spark.conf.set(ROWS_PER_BUCKET_CONF, per_bucket)
    try:
        got = apply_request_log(spark, folder).collect()
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    stored = {(r.entity, r.id): r for r in got if r.insert_seq is None}
    assert set(stored) == set(want)
    for key, fields in want.items():
        assert {f: stored[key][f] for f in fields} == fields

    new = sorted((r for r in got if r.insert_seq is not None), key=lambda r: r.insert_seq)
    assert [r.insert_seq for r in new] == sorted(created)
    used = {"courier": [r.courier_id for r in tables["couriers"] + tables["assignments"]],
            "order": [r.order_id for r in tables["delivery_orders"] + tables["assignments"]]}
    named = {target(r.path) for r in tables["api_requests"]}
    for entity in used:
        ids = [r.id for r in new if r.entity == entity]
        assert ids == sorted(set(ids)) and ids[0] > max(used[entity])
        assert not {(entity, i) for i in ids} & named
    for r in new:
        entity, fields = created[r.insert_seq]
        assert r.entity == entity
        assert all(r[f] == v for f, v in fields.items() if not f.endswith("_id"))
    if not per_bucket:
        assert rows_of(not_found_requests(spark, folder)) == rows_of(
            spark.createDataFrame(missing, "seq long, method string, entity string, id long, deleted_seq long"))


def test_looking_for_targets_parses_each_body_once(spark, small, capsys):
    log_operations(read_table(spark, small, "api_requests")).select("seq", "method", "entity", "op", "id").explain()
    # Once for the check that the body is an object and once for its fields.
    assert 1 <= capsys.readouterr().out.count("parseJson") <= 2


def test_applying_changes_parses_each_body_once(spark, small, capsys):
    log_operations(read_table(spark, small, "api_requests")).explain()
    assert 1 <= capsys.readouterr().out.count("parseJson") <= 2


def test_an_object_is_recognised_without_a_second_parse(spark, small, capsys):
    log_operations(read_table(spark, small, "api_requests")).select("seq", "method", "entity", "op", "id").explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_creates_are_not_decoded_to_find_missing_targets(spark, small, monkeypatch):
    seen = []
    monkeypatch.setattr(request_log, "log_operations", lambda requests: seen.append(requests) or log_operations(requests))
    not_found_requests(spark, small)
    assert seen[0].where("method = 'POST'").isEmpty() and not seen[0].where("method = 'PUT'").isEmpty()


def test_numbering_creates_does_not_read_the_log_again(spark, small, monkeypatch):
    unnamed_ids, files = keyed.unnamed_ids, []

    def spy(new_rows, start, named, name):
        files.extend(named.inputFiles())
        return unnamed_ids(new_rows, start, named, name)

    monkeypatch.setattr(keyed, "unnamed_ids", spy)
    apply_request_log(spark, small)
    assert files and not [f for f in files if "api_requests" in f]


def test_numbering_creates_reads_only_creates_and_paths_of_new_ids(spark, small, monkeypatch):
    unnamed_ids, rows = keyed.unnamed_ids, []

    def spy(new_rows, start, named, name):
        rows.append([(df.count(), spark.read.parquet(*df.inputFiles()).count()) for df in (new_rows, named)])
        return unnamed_ids(new_rows, start, named, name)

    monkeypatch.setattr(keyed, "unnamed_ids", spy)
    apply_request_log(spark, small)
    stored = read_table(spark, small, "couriers").count()
    assert len(rows) == 2
    for (creates, read), (_, paths) in rows:
        assert creates == read and paths < stored


def test_odd_log(spark):
    # Requests made up for this test: copies, null paths and bodies, and ids that no create has got yet.
    courier = '{"courier_id": 1, "name": "a", "zone": "N", "is_available": true}'
    log = [(1, None, "POST", "/v1/couriers", courier), (2, None, "GET", "/v1/couriers/8", None),
           (3, None, "POST", "/v2/couriers", courier), (4, None, "PUT", "/v1/couriers/9", None),
           (5, None, "DELETE", None, None), (6, None, "PUT", None, courier), (7, None, "POST", "/v1/couriers", None),
           (8, None, "GET", "/v1/orders/10", None)]
    tables = {"couriers": [(5, "x", None, None), (5, "x", None, None)], "assignments": [(3, 7), (None, None)]}
    got = rows_of(apply_request_log(spark, folder_of(spark, api_requests=log * 2, **tables)), ["id", "insert_seq", "name", "zone"])
    assert got == [(5, None, "x", None)] * 2 + [(10, 1, "a", "N"), (11, 3, "a", "N")]
    assert apply_request_log(spark, folder_of(spark, **tables)).count() == 2
