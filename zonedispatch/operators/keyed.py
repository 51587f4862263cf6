"""Keyed changes to a stored table: inserts, upserts, patches and deletes.

Every function takes the stored table and a DataFrame of requests and returns a
new table; nothing is modified in place. Requests carry ``seq``, their arrival
order, and rows with equal ``seq`` are copies of one request. The folds below
keep the value with the highest ``seq``, so copies change nothing and need no
separate de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonedispatch.operators.scan import Running, rank_within, running


def one_per_seq(requests: DataFrame) -> DataFrame:
    """One row per request: replayed copies share a seq."""
    return requests.dropDuplicates(["seq"])


def latest_records(records: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, all fields of the record with the highest seq."""
    latest = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col("seq")).alias("_r")
    return records.groupBy(key).agg(latest).select(key, *[F.col(f"_r.{f}").alias(f) for f in fields])


def fold_patches(patches: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key and field, the value of the highest-seq patch that sets the field.

    A patch leaves a field as is by sending null, so each field is folded on its
    own: a later patch of the name does not undo an earlier patch of the zone.
    Fields no patch sets come out null.
    """
    folded = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f) for f in fields]
    return patches.groupBy(key).agg(*folded)


def apply_patches(base: DataFrame, patches: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Overwrites the supplied fields of existing rows; unknown keys add nothing."""
    folded = fold_patches(patches, key, fields).alias("_p")
    joined = base.alias("_b").join(folded, F.col(f"_b.{key}") == F.col(f"_p.{key}"), "left")
    cols = [F.col(f"_b.{key}").alias(key)]
    for c in base.columns:
        if c == key:
            continue
        if c in fields:
            cols.append(F.coalesce(F.col(f"_p.{c}"), F.col(f"_b.{c}")).alias(c))
        else:
            cols.append(F.col(f"_b.{c}"))
    return joined.select(*cols)


def upsert(base: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Replaces or adds whole rows; per key the record with the highest seq wins."""
    fields = [c for c in base.columns if c != key]
    latest = latest_records(records, key, fields).withColumn("_new", F.lit(True)).alias("_n")
    joined = base.alias("_b").join(latest, F.col(f"_b.{key}") == F.col(f"_n.{key}"), "full")
    is_new = F.col("_n._new").isNotNull()
    cols = [F.coalesce(F.col(f"_n.{key}"), F.col(f"_b.{key}")).alias(key)]
    cols += [F.when(is_new, F.col(f"_n.{c}")).otherwise(F.col(f"_b.{c}")).alias(c) for c in fields]
    return joined.select(*cols)


def set_flag(base: DataFrame, keys: DataFrame, key: str, column: str, value) -> DataFrame:
    """Sets one column to a value for the rows whose key is in ``keys``."""
    hits = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = base.join(hits, key, "left")
    out = F.when(F.col("_hit"), F.lit(value)).otherwise(F.col(column)).alias(column)
    return joined.select(*[out if c == column else F.col(c) for c in base.columns])


def delete_keys(base: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The table without the named rows, and the removed rows as they were stored."""
    named = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return base.join(named, key, "left_anti"), base.join(named, key, "left_semi")


def missing_keys(requests: DataFrame, base: DataFrame, key: str) -> DataFrame:
    """Per (key, op) of requests whose key matches no stored row, the number of requests."""
    counts = requests.groupBy(key, "op").agg(F.count_distinct("seq").alias("requests"))
    return counts.join(base.select(key), key, "left_anti")


def last_id(*columns: Column | tuple[DataFrame, str]) -> Column:
    """Largest id over (table, column) pairs, as a scalar subquery column; 0 for empty tables."""
    parts = [df.select(F.col(c).alias("_id")) for df, c in columns]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return F.coalesce(union.agg(F.max("_id")).scalar(), F.lit(0))


def fresh_ids(
    new_rows: DataFrame, start: Column, name: str, rows_per_bucket: int | None = None
) -> DataFrame:
    """Gap-free ids ``start + 1, start + 2, ...`` in ascending seq order."""
    ranked = rank_within(new_rows, [], ["seq"], "_r", rows_per_bucket)
    return ranked.withColumn(name, start + F.col("_r")).drop("_r")


def unnamed_ids(
    new_rows: DataFrame, start: Column, named: DataFrame, name: str, rows_per_bucket: int | None = None
) -> DataFrame:
    """Ids above ``start`` in ascending seq order that skip every id in ``named``'s column ``name``.

    A named id with ``f`` free ids between it and ``start`` comes before the
    k-th new row exactly when ``f < k``, so one running count of the named ids
    in that order says how many each new row has to skip.
    """
    above = named.select(F.col(name).alias("_id")).where(F.col("_id") > start).distinct()
    above = rank_within(above, [], ["_id"], "_j", rows_per_bucket)
    above = above.select((F.col("_id") - start - F.col("_j") + 1).alias("_k"), F.lit(0).alias("_new"))
    ranked = rank_within(new_rows, [], ["seq"], "_k", rows_per_bucket).withColumn("_new", F.lit(1))
    skips = Running("_skip", "sum", 1 - F.col("_new"))
    merged = running(ranked.unionByName(above, True), [], ["_k", "_new"], [skips], rows_per_bucket)
    new = merged.where(F.col("_new") == 1).withColumn(name, start + F.col("_k") + F.col("_skip"))
    return new.drop("_k", "_new", "_skip")


def spread_join(
    rows: DataFrame, keyed_rows: DataFrame, keys: list[str], unique: str, how: str = "inner", parts: int = 16
) -> DataFrame:
    """Joins rows that may share one key very often with a table that has each key once.

    The rows of a key are dealt over ``parts`` tasks by a hash of their
    ``unique`` column, and the keyed table is repeated once per part, so keep
    that table to the keys that matter.
    """
    part = F.pmod(F.xxhash64(unique), F.lit(parts)).cast("int")
    copies = keyed_rows.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"], how).drop("_part")


def fold_changes(changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per key: whether it was deleted and, per field, the (value, seq) set last, or null.

    The result has the form of its input, so what was folded before can be
    folded again with more, in any order and any number of times.
    """
    latest = [F.max_by(f, F.col(f"{f}.seq")).alias(f) for f in fields]
    return changes.groupBy(key).agg(F.max("deleted").alias("deleted"), *latest)


def feed_changes(feed: DataFrame, key: str, fields: list[str], order: Column | None = None) -> DataFrame:
    """What the patches and deletes of a feed come to, folded by ``fold_changes``.

    Changes follow seq, or ``order`` if given.
    """
    told = feed.where(F.col("op").isin("patch", "delete") & F.col(key).isNotNull())
    seq = (F.col("seq") if order is None else order).alias("seq")
    values = [
        F.when((F.col("op") == "patch") & F.col(f).isNotNull(), F.struct(F.col(f).alias("value"), seq)).alias(f)
        for f in fields
    ]
    return fold_changes(told.select(key, (F.col("op") == "delete").alias("deleted"), *values), key, fields)


def feed_inserts(feed: DataFrame, key: str, fields: list[str], start: int) -> DataFrame:
    """The rows that a feed inserts, once each, under the id ``start + seq``.

    An id depends on its request alone, so a replayed request gives the same
    row again, and ids increase with seq whatever arrived or was deleted before.
    """
    new = one_per_seq(feed.where(F.col("op") == "insert").select("seq", *fields))
    return new.select((F.lit(start) + F.col("seq")).alias(key), F.col("seq").alias("insert_seq"), *fields)


def with_changes(rows: DataFrame, changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The rows after folded changes; a delete removes its row whatever patches came before or after it."""
    folded = fold_changes(changes, key, fields).select(key, "deleted", *[F.col(f"{f}.value").alias(f"_{f}") for f in fields])
    kept = rows.join(folded, key, "left").where(~F.coalesce("deleted", F.lit(False)))
    return kept.select(*[F.coalesce(f"_{c}", c).alias(c) if c in fields else F.col(c) for c in rows.columns])


def stored_rows(base: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """A stored table with the columns of ``feed_inserts``: no request inserted its rows."""
    return base.select(key, F.lit(None).cast("long").alias("insert_seq"), *fields)
