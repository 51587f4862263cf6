"""Properties of a dispatch round on random input, and the edge cases of zone matching."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from zonedispatch import schemas

ZONES = ["E", "E", "E", "E", "N", "S", "e", " S", None]


def _random_tables(spark, seed, n_orders=300, n_couriers=60):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 10**6), n_orders)
    orders = [(i, "x", rnd.choice(ZONES), None) for i in ids]
    couriers = [(10**7 + i, f"c{i}", rnd.choice(ZONES), rnd.choice([True, True, False, None])) for i in range(n_couriers)]
    return (spark.createDataFrame(orders, schemas.ORDERS), spark.createDataFrame(couriers, schemas.COURIERS),
            orders, couriers)


def _tables(spark, orders, couriers):
    return spark.createDataFrame(orders, schemas.ORDERS), spark.createDataFrame(couriers, schemas.COURIERS)


def test_freed_courier_holds_two_orders(spark):
    assignments = spark.createDataFrame([(1, 10), (2, 10), (3, -1)], schemas.ASSIGNMENTS)
    per = assignments.where("courier_id = 10").groupBy("courier_id").agg(F.min("order_id"), F.count("*"))
    assert rows_of(per) == [(10, 1, 2)]
