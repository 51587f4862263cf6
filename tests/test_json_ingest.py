"""The Spark request decoder agrees with a row-at-a-time reference on whole request logs."""

import os

import pytest

from json_reference import COURIER, ORDER, decode
from zonedispatch.plans import requests
from zonedispatch.sources import requests as req
from zonedispatch.sources.tables import read_table


def _reference(spark, folder):
    log = read_table(spark, folder, "api_requests").dropDuplicates(["seq"]).collect()
    out = {}
    for r in log:
        d = decode(r.method, r.path, r.body)
        if d is not None:
            out[r.seq] = (r.path, *d)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_outcomes_match_reference(spark, folder):
    want = _reference(spark, folder)
    got = {r.seq: r for r in req.decode_log(read_table(spark, folder, "api_requests")).collect()}
    assert set(got) == set(want)
    for seq, (path, kind, reason, fields) in want.items():
        row = got[seq]
        assert (row.kind, row.reason) == (kind, reason), (seq, path)
        if reason is None:
            spec = COURIER if kind.startswith("courier") else ORDER
            for name, _ in spec:
                assert row[name] == fields[name], (seq, name)


def test_accepted_plus_rejected_is_all(spark, folder):
    out = requests.ingest_requests(spark, folder)
    statuses = {r.seq: r.status for r in out.collect()}
    rejected = {r.seq for r in requests.json_rejects(spark, folder).collect()}
    accepted = set()
    for q in (requests.courier_json_ingest, requests.order_json_ingest,
              requests.courier_patch_json_ingest, requests.order_patch_json_ingest):
        seqs = [r.seq for r in q(spark, folder).collect()]
        assert len(seqs) == len(set(seqs))
        accepted |= set(seqs)
    assert not (accepted & rejected)
    assert accepted | rejected == set(statuses)
    assert {s for s, v in statuses.items() if v == "accepted"} == accepted


def test_edge_bodies(spark):
    # Made-up request bodies for the test, each probing one rule.
    rows = [
        (1, "POST", "/v2/couriers", '{"courier_id": 1, "name": "A", "zone": "N", "is_available": true}'),
        (2, "POST", "/v2/couriers/", '{"courier_id": 1, "name": "A", "zone": "N", "is_available": true, "x": 1}'),
        (3, "POST", "/v1/couriers", '{"courier_id": 1, "name": "A", "zone": "N", "is_available": true}}'),
        (4, "POST", "/v2/couriers", '{"courier_id": "1", "name": "A", "zone": "N", "is_available": true}'),
        (5, "POST", "/v2/couriers", '{"courier_id": 1.0, "name": 5, "zone": "N", "is_available": true}'),
        (6, "POST", "/v2/couriers", '{"courier_id": 1, "name": null, "zone": "N", "is_available": true}'),
        (7, "POST", "/v2/orders", '{"order_id": 1, "details": "d", "zone": "E", "added_at": "soon"}'),
        (8, "POST", "/v2/orders", '{"order_id": 1, "details": "d", "zone": "E", "added_at": "2026-03-02T10:00:00.5"}'),
        (9, "POST", "/v2/orders", '{"order_id": 1, "details": "d", "zone": "E", "added_at": "2026-03-02 10:00:00Z"}'),
        (10, "POST", "/v2/orders", '{"order_id": 1, "details": "d", "zone": "E", "added_at": "2026-02-30 10:00:00"}'),
        (11, "PUT", "/v2/couriers/abc", '{"courier_id": 1}'),
        (12, "PUT", "/v2/couriers/7", '{"courier_id": 1, "zone": null}'),
        (13, "PUT", "/v2/couriers/7", '{"name": "B"}'),
        (14, "PUT", "/v2/orders/99999999999999999999", '{"order_id": 1}'),
        (15, "PUT", "/v2/orders/5", '{"order_id": 1, "added_at": 5}'),
        (16, "PUT", "/v2/orders/5", "<html>502</html>"),
        (17, "POST", "/v2/orders", None),
        (18, "POST", "/v2/couriers", "  {\"courier_id\": 2, \"name\": \"Do\\u011fa \\\"x\\\"\", \"zone\": \" S\", \"is_available\": false}\n"),
        (19, "PUT", "/v2/couriers/", '{"courier_id": 1}'),
        (20, "POST", "/v2/couriers", '{"courier_id": 1, "name": "{}", "zone": "N", "is_available": true} ]'),
        (21, "POST", "/v2/couriers", "[]"),
        (22, "POST", "/v2/couriers", '{"courier_id": 99999999999999999999, "name": "A", "zone": "N", "is_available": true}'),
    ]
    df = spark.createDataFrame(rows, "seq long, method string, path string, body string")
    df = df.selectExpr("seq", "TIMESTAMP_NTZ'2026-03-02 00:00:00' AS received_at", "method", "path", "body")
    got = {r.seq: r for r in req.decode_log(df).collect()}
    for seq, method, path, body in rows:
        kind, reason, fields = decode(method, path, body)
        assert (got[seq].kind, got[seq].reason) == (kind, reason), seq
    assert got[1].reason is None and got[2].reason is None
    assert got[3].reason == "malformed" and got[20].reason == "malformed"
    assert got[4].reason == "type:courier_id" and got[5].reason == "type:courier_id"
    assert got[6].reason == "missing:name" and got[7].reason == "bad_time"
    assert got[8].added_at.microsecond == 500000
    assert got[11].reason == "bad_path" and got[19].reason == "bad_path"
    assert got[12].reason is None and got[12].courier_id == 7 and got[12].zone is None
    assert got[13].reason == "missing:courier_id" and got[15].reason == "type:added_at"
    assert got[18].name == 'Doğa "x"' and got[18].zone == " S"
    assert got[22].reason == "type:courier_id"


@pytest.mark.parametrize("wanted", [req.rejects, lambda d: req.accepted(d, "order_insert")])
def test_a_filter_does_not_repeat_the_parsing(spark, small, capsys, wanted):
    wanted(req.decode_log(spark.read.parquet(f"{small}/api_requests.parquet"))).explain()
    # Once for the check that the body is an object and once for its fields.
    assert 1 <= capsys.readouterr().out.count("parseJson") <= 2
