"""Archiving loses no order, changes no retry, and has nothing to do the second time."""

from collections import Counter

from helpers import rows_of
from test_folder_jobs import T, _folder
from zonedispatch.plans import archiving


def test_archive_laws(spark):
    tables = {
        "couriers": [(10, "Ann", "N", True), (11, None, "N", False), (12, "Cy", "S", None)],
        "delivery_orders": [(1, "soup", "N", T), (2, "tea", "N", T), (3, None, None, None), (4, "pie", "S", T), (5, "jam", "S", T), (6, "bun", "N", T)],
        "assignments": [(1, 10), (2, 11), (3, -1), (4, 12), (5, 99), (7, -1), (8, 10), (9, 11)],
    }
    out = archiving.archive_tables(spark, _folder(spark, **tables))
    assert rows_of(out["archive"]) == [
        (1, 10, "courier_free", "Ann", "soup", "N", T),
        (7, -1, "order_deleted", None, None, None, None),
        (8, 10, "order_deleted", "Ann", None, None, None),
        (9, 11, "order_deleted", None, None, None, None),
    ]
    moved = [tuple(r) for r in out["archive"].select("order_id", "courier_id").collect()]
    assert Counter(moved + rows_of(out["assignments"])) == Counter(tables["assignments"])
    assert [r[0] for r in rows_of(out["delivery_orders"])] == [2, 3, 4, 5, 6]
    left = {name: [tuple(r) for r in out[name].collect()] for name in ("delivery_orders", "assignments")}
    assert archiving.archive_finished_orders(spark, _folder(spark, **(tables | left))).isEmpty()
