"""Manual assignments are judged by what was true just before them."""

import datetime as dt
import tempfile

from helpers import rows_of
from zonedispatch import schemas
from zonedispatch.plans.audits import manual_assignment_audit

T = dt.datetime(2026, 3, 2, 12, 0)


def test_each_problem_at_its_moment(spark):
    tables = dict(
        couriers=[(7, "Ann", "N", True), (8, "Bo", None, None)],
        delivery_orders=[(1, "tea", "N", T), (2, "pie", "n", T), (3, "soup", None, T)],
        courier_feed=[(20, "patch", 7, None, None, False, T), (40, "delete", 7, None, None, None, T), (45, "patch", 7, None, "N", True, T)],
        order_feed=[(15, "patch", 2, None, "N", None, T), (60, "delete", 1, None, None, None, T)],
        # Made-up requests: fine, other zone, fine after a patch, unavailable, and missing ones.
        assignment_feed=[(10, 1, 7, T), (11, 2, 7, T), (11, 2, 7, T), (20, 2, 7, T), (30, 1, 7, T), (50, 1, 7, T), (70, 1, 8, T),
                         (71, 3, 8, T), (72, 9, -1, T), (73, 9, None, T)],
    )
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert rows_of(manual_assignment_audit(spark, folder)) == [
        (11, "other_zone", 2, 7, "n", "N"),
        (30, "courier_unavailable", 1, 7, "N", "N"),
        (50, "courier_missing", 1, 7, "N", None),
        (70, "courier_unavailable", 1, 8, None, None),
        (70, "order_missing", 1, 8, None, None),
        (71, "courier_unavailable", 3, 8, None, None),
        (71, "other_zone", 3, 8, None, None),
    ]
