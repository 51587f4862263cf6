"""A row-at-a-time decoder of write requests, used as the reference for the Spark decoder."""

import datetime as dt
import json
import re

TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
COURIER = [("courier_id", "id"), ("name", "string"), ("zone", "string"), ("is_available", "boolean")]
ORDER = [("order_id", "id"), ("details", "string"), ("zone", "string"), ("added_at", "time")]


def kind_of(method, path):
    if path is None:
        return None
    if method == "POST" and re.fullmatch(r"/v[12]/couriers/?", path):
        return "courier_insert"
    if method == "POST" and re.fullmatch(r"/v[12]/orders/?", path):
        return "order_insert"
    if method == "PUT" and re.fullmatch(r"/v[12]/couriers/[^/]*", path):
        return "courier_patch"
    if method == "PUT" and re.fullmatch(r"/v[12]/orders/[^/]*", path):
        return "order_patch"
    return None


def _id(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    v = int(text)
    return v if v < 2**63 else None


def _no_constants(name):
    raise ValueError(name)


def _unique_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _parse(body):
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_constant=_no_constants, object_pairs_hook=_unique_keys)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _type_ok(value, kind):
    if kind == "id":
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    if kind in ("string", "time"):
        return isinstance(value, str)
    return isinstance(value, bool)


def _time(text):
    if not TIME.fullmatch(text):
        return None
    date, clock = text[:10], text[11:]
    frac = clock[9:] if len(clock) > 8 else ""
    try:
        return dt.datetime(
            int(date[:4]), int(date[5:7]), int(date[8:10]),
            int(clock[:2]), int(clock[3:5]), int(clock[6:8]),
            int(frac.ljust(6, "0")) if frac else 0,
        )
    except ValueError:
        return None


def decode(method, path, body):
    """(kind, reason, fields) of one request, or None when it is not a write request."""
    kind = kind_of(method, path)
    if kind is None:
        return None
    spec = COURIER if kind.startswith("courier") else ORDER
    patch = kind.endswith("_patch")
    target = _id(path.rsplit("/", 1)[1]) if patch else None
    if patch and target is None:
        return kind, "bad_path", None
    obj = _parse(body)
    if obj is None:
        return kind, "malformed", None
    required = spec if not patch else spec[:1]
    for name, _ in required:
        if obj.get(name) is None:
            return kind, f"missing:{name}", None
    for name, k in spec:
        if obj.get(name) is not None and not _type_ok(obj[name], k):
            return kind, f"type:{name}", None
    fields = {name: obj.get(name) for name, _ in spec}
    for name, k in spec:
        if k == "time" and fields[name] is not None:
            fields[name] = _time(fields[name])
            if fields[name] is None:
                return kind, "bad_time", None
    if patch:
        fields[spec[0][0]] = target
    return kind, None, fields
