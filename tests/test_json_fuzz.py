"""Generated request bodies: the Spark decoder agrees with the row-at-a-time reference."""

import json
import random

import pytest

from json_reference import decode
from zonedispatch.sources import requests as req

VALUES = [
    lambda r: r.randint(-(2**63), 2**63 - 1),
    lambda r: r.randint(2**63, 2**70),
    lambda r: r.random() * 100,
    lambda r: "x" * r.randint(0, 3) + r.choice(["", " ", "é", "\n", "\"", "\\", "{", "}", "üğ"]),
    lambda r: r.choice([True, False]),
    lambda r: None,
    lambda r: [1, "a"],
    lambda r: {"v": r.randint(0, 3)},
    lambda r: r.choice(["2026-03-02 10:00:00", "2026-03-02T10:00:00.123456", "2026-02-30 10:00:00",
                        "2026-03-02 10:00:00Z", "02/03/2026 10:00", "2026-03-02 10:00:00.1234567", "soon"]),
]
FIELDS = ["courier_id", "order_id", "name", "zone", "is_available", "details", "added_at", "extra"]
ROUTES = [("POST", "/v2/couriers"), ("POST", "/v1/orders/"), ("PUT", "/v2/couriers/17"), ("PUT", "/v1/orders/9"),
          ("PUT", "/v2/orders/abc"), ("PUT", "/v2/couriers/"), ("POST", "/v2/couriers/5")]


def _body(r):
    obj = {f: r.choice(VALUES)(r) for f in FIELDS if r.random() < 0.7}
    text = json.dumps(obj, ensure_ascii=r.random() < 0.5)
    mutation = r.random()
    if mutation < 0.08:
        text = text[: r.randint(0, len(text))]
    elif mutation < 0.14:
        text = text + r.choice(["}", " x", "]", " {}", "\n", "  "])
    elif mutation < 0.18:
        text = r.choice(["null", "[]", "5", '"s"', ""]) if r.random() < 0.8 else None
    elif mutation < 0.22 and obj:
        key = next(iter(obj))
        text = text[:-1] + f', "{key}": 1}}'
    elif mutation < 0.26:
        text = " \t" + text + "\r\n"
    return text


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5, 6, 7, 8])
def test_generated_bodies_match_reference(spark, seed):
    r = random.Random(seed)
    # Made-up requests for the test: random routes and generated JSON bodies.
    rows = [(i, r.choice(ROUTES), _body(r)) for i in range(400)]
    data = [(i, method, path, body) for i, (method, path), body in rows]
    df = spark.createDataFrame(data, "seq long, method string, path string, body string")
    df = df.selectExpr("seq", "TIMESTAMP_NTZ'2026-03-02 00:00:00' AS received_at", "method", "path", "body")
    got = {row.seq: row for row in req.decode_log(df).collect()}
    for seq, method, path, body in data:
        outcome = decode(method, path, body)
        if outcome is None:
            assert seq not in got
            continue
        kind, reason, fields = outcome
        row = got[seq]
        assert (row.kind, row.reason) == (kind, reason), (body, row.reason, reason)
        if reason is None:
            for name, value in fields.items():
                assert row[name] == value, (body, name)
