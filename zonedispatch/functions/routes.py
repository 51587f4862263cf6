"""Request paths of the service as columns: resource, kind of write and path id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two API versions share every route.
_VERSION = r"^/v[12]/"

RESOURCES = ("couriers", "orders", "assignments", "retryAssignments")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_id(text: Column) -> Column:
    """The text as a 64-bit id if it is decimal digits only, else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def item_segment(path, resource: str) -> Column:
    """The one segment after /vN/<resource>/, or null if the path has another shape."""
    p = _col(path)
    pattern = _VERSION + resource + r"/([^/]*)\z"
    return F.when(p.rlike(pattern), F.regexp_extract(p, pattern, 1))


def item_id(path, resource: str) -> Column:
    """The id in /vN/<resource>/ID when ID is a valid 64-bit id, else null."""
    return digits_id(item_segment(path, resource))


def is_collection(path, resource: str) -> Column:
    """True for /vN/<resource>, with or without one trailing slash."""
    return _col(path).rlike(_VERSION + resource + r"/?\z")


def resource(path) -> Column:
    """couriers, orders, assignments, retryAssignments, healthcheck or other."""
    p = _col(path)
    out = F.when(p == "/healthcheck", F.lit("healthcheck"))
    for name in RESOURCES:
        out = out.when(p.rlike(_VERSION + name + r"(/|\z)"), F.lit(name))
    return out.otherwise(F.lit("other"))


def write_kind(method, path) -> Column:
    """courier_insert, courier_patch, order_insert or order_patch; null for other requests."""
    m, p = _col(method), _col(path)
    return (
        F.when((m == "POST") & is_collection(p, "couriers"), F.lit("courier_insert"))
        .when((m == "POST") & is_collection(p, "orders"), F.lit("order_insert"))
        .when((m == "PUT") & item_segment(p, "couriers").isNotNull(), F.lit("courier_patch"))
        .when((m == "PUT") & item_segment(p, "orders").isNotNull(), F.lit("order_patch"))
    )
