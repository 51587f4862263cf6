"""Courier dispatch data jobs on Spark.

Keeps three keyed tables (couriers, delivery orders and assignments), applies
request feeds to them, matches orders with available couriers zone by zone and
answers lookups and reports, all as DataFrame plans that Spark distributes.
"""

__all__ = ["schemas", "session"]
