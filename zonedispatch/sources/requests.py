"""Decoding the service's raw request log into typed writes and rejects.

Every candidate write request (POST to /vN/couriers or /vN/orders, PUT to
/vN/couriers/<segment> or /vN/orders/<segment>) gets one outcome: accepted with
typed fields, or rejected with the first reason that applies:

``bad_path``      the PUT path segment is not a 64-bit decimal id;
``malformed``     the body is null or not exactly one JSON object;
``missing:F``     the first required field, in schema order, is absent or null;
``type:F``        the first field, in schema order, of the wrong JSON type;
``bad_time``      ``added_at`` is not ``YYYY-MM-DD[ T]HH:MM:SS[.f{1,6}]``.

Creates need every field; patches need the id and take the others when
present and not null. The id in a patch body must be an integer but the path
id is the target. Everything runs in Spark's JSON variant functions, so the
body is parsed once per row inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonedispatch.functions.json_fields import FIELD_TYPES, field_type, field_value, parse_object
from zonedispatch.functions.routes import digits_id, item_segment, write_kind
from zonedispatch.functions.times import parse_time

# Fields of each kind of write, in schema order, with their JSON kind.
COURIER_SPEC = [("courier_id", "id"), ("name", "string"), ("zone", "string"), ("is_available", "boolean")]
ORDER_SPEC = [("order_id", "id"), ("details", "string"), ("zone", "string"), ("added_at", "time")]

# Columns of a decoded request.
DECODED_COLUMNS = [
    "seq", "kind", "path", "target_id", "reason",
    "courier_id", "name", "zone", "is_available", "order_id", "details", "added_at",
]


def dedup_log(requests: DataFrame) -> DataFrame:
    """One row per request: rows with equal seq are replayed copies."""
    return requests.dropDuplicates(["seq"])


def candidates(requests: DataFrame) -> DataFrame:
    """seq, path, body and kind of every courier or order write request."""
    kind = write_kind(F.col("method"), F.col("path"))
    writes = requests.where(F.col("method").isin("POST", "PUT"))
    return writes.select("seq", "path", "body", kind.alias("kind")).where(F.col("kind").isNotNull())


def decode(requests: DataFrame) -> DataFrame:
    """One decoded row per candidate write request of the log (copies included)."""
    return decode_candidates(candidates(requests))


def decode_candidates(cand: DataFrame) -> DataFrame:
    """Decodes rows of ``candidates``."""
    obj = F.col("_obj")
    of_courier, is_patch = F.col("kind").startswith("courier_"), F.col("kind").endswith("_patch")
    segment = F.coalesce(item_segment(F.col("path"), "couriers"), item_segment(F.col("path"), "orders"))

    def by_entity(courier, order) -> Column:
        return F.when(of_courier, courier).otherwise(order)

    # Both schemas have four fields, so a row needs the JSON types of its own four only.
    pairs = list(zip(COURIER_SPEC, ORDER_SPEC))
    types = [by_entity(field_type(obj, c), field_type(obj, o)).alias(f"_t{i}") for i, ((c, _), (o, _)) in enumerate(pairs)]
    values = []
    for spec, own in ((COURIER_SPEC, of_courier), (ORDER_SPEC, ~of_courier)):
        for name, kind in spec:
            if name != "zone":
                value = field_value(obj, name, kind)
                values.append(F.when(own, parse_time(value) if kind == "time" else value).alias(name))
    values.append(field_value(obj, "zone", "string").alias("zone"))
    cand = cand.withColumn("_obj", parse_object(F.col("body")))
    cand = cand.select("seq", "path", "kind", F.when(is_patch, digits_id(segment)).alias("target_id"),
                       obj.isNotNull().alias("_is_object"), *types, *values)

    reason = F.when(is_patch & F.col("target_id").isNull(), "bad_path").when(~F.col("_is_object"), "malformed")
    absent = [F.col(f"_t{i}").isNull() | (F.col(f"_t{i}") == "VOID") for i in range(len(pairs))]
    for i, ((c, _), (o, _)) in enumerate(pairs):
        reason = reason.when(absent[i] if i == 0 else absent[i] & ~is_patch, by_entity(f"missing:{c}", f"missing:{o}"))
    for i, ((c, c_kind), (o, o_kind)) in enumerate(pairs):
        wrong = F.col(f"_t{i}") != by_entity(FIELD_TYPES[c_kind], FIELD_TYPES[o_kind])
        reason = reason.when(~absent[i] & wrong, by_entity(f"type:{c}", f"type:{o}"))
    reason = reason.when(~of_courier & ~absent[-1] & F.col("added_at").isNull(), "bad_time")

    own_id = {f"{e}_id": F.when(is_patch, F.col("target_id")).otherwise(F.col(f"{e}_id")) for e in ("courier", "order")}
    columns = {"reason": reason, **own_id}
    decoded = F.struct(*[columns.get(c, F.col(c)).alias(c) for c in DECODED_COLUMNS])
    # Unpacking a one-element array keeps later filters above it: one on ``reason`` would otherwise
    # be moved below, with the parsing repeated for every field that it checks.
    return cand.select(F.inline(F.array(decoded)))


def decode_log(requests: DataFrame) -> DataFrame:
    """One decoded row per distinct candidate request.

    Copies are dropped before decoding, so each request is parsed once, and
    the shuffle that drops them also spreads the parsing over all partitions.
    """
    return decode_candidates(candidates(requests).dropDuplicates(["seq"]))


def accepted(decoded: DataFrame, kind: str) -> DataFrame:
    """Typed records of one kind of write that passed every check."""
    ok = decoded.where((F.col("kind") == kind) & F.col("reason").isNull())
    if kind.startswith("courier"):
        return ok.select("seq", "courier_id", "name", "zone", "is_available")
    return ok.select("seq", "order_id", "details", "zone", "added_at")


def rejects(decoded: DataFrame) -> DataFrame:
    """seq, path and reason of every rejected request."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "path", "reason")


def with_status(decoded: DataFrame) -> DataFrame:
    """Decoded rows with ``status``: accepted or rejected."""
    ok = F.col("reason").isNull()
    return decoded.withColumn("status", F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")))


def outcomes(decoded: DataFrame) -> DataFrame:
    """seq, kind, status and, for accepted patches, the target id."""
    ok = F.col("reason").isNull()
    status = F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected"))
    target = F.when(ok & F.col("kind").endswith("_patch"), F.col("target_id"))
    return decoded.select("seq", "kind", status.alias("status"), target.alias("target_id"))
