"""Column helpers on values at the edge of what they take."""

import datetime as dt

from pyspark.sql import functions as F

from zonedispatch.functions.routes import resource
from zonedispatch.functions.times import minutes_between


def test_resource_is_the_word_before_the_end_or_a_slash(spark):
    paths = ["/v1/orders", "/v2/orders/", "/v1/orders/\n", "/v1/orders/7\nx", "/v1/orders\n", "/v1/ordersx", "/v3/orders"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, path string")
    got = {r.i: r.name for r in rows.select("i", resource("path").alias("name")).collect()}
    assert [got[i] for i in range(len(paths))] == ["orders"] * 4 + ["other"] * 3


def test_minutes_are_exact_over_centuries(spark):
    start, end = dt.datetime(1600, 1, 1), dt.datetime(2300, 1, 1) - dt.timedelta(microseconds=1)
    row = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    both = row.select(minutes_between(F.col("a"), F.col("b")), minutes_between(F.col("b"), F.col("a"))).first()
    want = (end - start) // dt.timedelta(minutes=1)
    assert tuple(both) == (want, -want)
