"""Running aggregates and ranks that stay parallel when one group is huge.

A window partitioned only by a group key puts the whole group in one task, and
here one zone or one courier can hold a large share of all rows. These scans
split each group into buckets of the ordering key, so that every bucket is a
task of bounded size:

1. bucket = a number that grows with the key, with about ``rows_per_bucket``
   rows in each (see ``bucketize``);
2. a window per (group, bucket) gives the running value inside the bucket;
3. per-bucket totals, one row per (group, bucket), are scanned in bucket order
   to get what all earlier buckets of the group contribute;
4. that offset is joined back on (group, bucket) and combined.

The bucket table is small next to the data, and the rows keep the
(group, bucket) partitioning of step 2 through the join, so only the small side
moves. The result equals the plain window for any input, and input that fits
one bucket simply gets the plain window.

Buckets run their input several times. Where no group is large, a plain window
is as parallel and runs it once: ``small_groups`` tells from the source tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one bucket should hold on average; one sort task handles this easily.
# A session can change it with the setting below.
ROWS_PER_BUCKET = 1 << 20
ROWS_PER_BUCKET_CONF = "spark.zonedispatch.rowsPerBucket"

# Most quantile split points taken from one sketch; past that, coarse buckets
# are cut further by equal steps of the key.
MAX_SPLITS = 4096
# Sampled keys per split point, and the sample's seed.
SAMPLE_PER_SPLIT = 100
SAMPLE_SEED = 17

# A group of up to this part of a bucket adds little to a task, so it need not be split.
SMALL_GROUP = 1 / 8
# Groups are counted together by this many hashes of their key.
GROUP_HASHES = 4096

_BUCKET = "_scan_bucket"
_KEY = "_scan_key"
_COARSE = "_scan_coarse"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is sum, min, max or last.

    ``last`` is the value of the greatest row in the frame. ``inclusive``
    decides whether the current row belongs to its own frame.
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def _bucket_rows(df: DataFrame, rows_per_bucket: int | None) -> int:
    if rows_per_bucket is None:
        return int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(ROWS_PER_BUCKET)))
    return rows_per_bucket


def small_groups(df: DataFrame, key: str, rows_per_bucket: int | None = None) -> bool:
    """Whether every group of rows with the same ``key`` is far smaller than a bucket.

    Groups that share a hash are counted as one, so only a few counts are
    shuffled however many keys there are, and no group is larger than it seems.
    """
    counts = df.groupBy(F.pmod(F.hash(key), F.lit(GROUP_HASHES))).count()
    largest = counts.agg(F.max("count")).first()[0] or 0
    return largest <= _bucket_rows(df, rows_per_bucket) * SMALL_GROUP


def bucketize(df: DataFrame, key: str, rows_per_bucket: int | None = None) -> DataFrame | None:
    """Adds a bucket number that never decreases as ``key`` grows, or returns None if one bucket will do.

    Buckets come from the key's distribution, not its range, so gaps and
    clusters in the key (say, small sequential ids beside large clock-based
    ones) still give buckets of similar size:

    * coarse buckets split at up to ``MAX_SPLITS`` approximate quantiles of
      the key, taken from a sample of about ``SAMPLE_PER_SPLIT`` keys per
      split, and found per row by binary search;
    * each coarse bucket is cut into equal steps of the key, as many as its
      share of the rows needs.

    The quantiles also say how many rows lie between them, so the input runs
    once to be counted and, if it needs more than one bucket, once more for the
    sample. Only the count, the key's range and the split points reach the driver.
    """
    rows_per_bucket = _bucket_rows(df, rows_per_bucket)
    k = F.col(key).cast("double")
    keys = df.select(k.alias("_k")).where(F.col("_k").isNotNull())
    n, low, high = keys.agg(F.count("_k"), F.min("_k"), F.max("_k")).first()
    buckets = math.ceil(n / rows_per_bucket)
    if buckets <= 1:
        return None
    parts = min(buckets, MAX_SPLITS)
    fractions = [i / parts for i in range(1, parts)]
    # Split points come from a seeded sample, as in Spark's range partitioning;
    # every row is still bucketed. The sketch then stays small in every task.
    share = SAMPLE_PER_SPLIT * parts / n
    if share < 1:
        keys = keys.sample(fraction=share, seed=SAMPLE_SEED)
    bounds = keys.agg(F.percentile_approx("_k", fractions, 20 * parts)).first()[0] or []
    # Where each coarse bucket starts, and how many parts of the rows come before it.
    starts = [(low, 0)]
    for i, bound in enumerate(bounds, 1):
        if bound > starts[-1][0]:
            starts.append((bound, i))
    x = df.withColumn(_KEY, k)
    if len(starts) > 1:
        splits = [-math.inf, *[bound for bound, _ in starts[1:]], math.inf]
        x = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_COARSE, handleInvalid="keep").transform(x)
    else:
        x = x.withColumn(_COARSE, F.lit(0.0))

    cuts, offset = [], 0
    for coarse, ((lo, first), (hi, last)) in enumerate(zip(starts, [*starts[1:], (high, parts)])):
        steps = max(1, math.ceil((last - first) / parts * n / rows_per_bucket))
        cuts.append((float(coarse), lo, max(hi - lo, 1.0), steps, offset))
        offset += steps
    table = x.sparkSession.createDataFrame(cuts, f"{_COARSE} double, _lo double, _span double, _steps long, _offset long")
    # At most MAX_SPLITS rows by construction, so broadcasting it is safe.
    x = x.join(F.broadcast(table), _COARSE, "left")
    fine = F.floor((F.col(_KEY) - F.col("_lo")) / F.col("_span") * F.col("_steps"))
    fine = F.least(F.col("_steps") - 1, F.greatest(F.lit(0), fine))
    # Null keys sort first, so they come before every other bucket.
    bucket = F.when(F.col(_KEY).isNull(), F.lit(-1)).otherwise(F.col("_offset") + fine).cast("long")
    return x.withColumn(_BUCKET, bucket).drop(_KEY, _COARSE, "_lo", "_span", "_steps", "_offset")


def _window_fn(kind: str, value: Column):
    if kind == "sum":
        return F.sum(value)
    if kind == "min":
        return F.min(value)
    if kind == "max":
        return F.max(value)
    if kind == "last":
        return F.last(value)
    raise ValueError(f"unknown running aggregate {kind}")


def running(
    df: DataFrame,
    by: list[str],
    order: list[str],
    specs: list[Running],
    rows_per_bucket: int | None = None,
    small: bool = False,
) -> DataFrame:
    """Adds each running aggregate over rows of the same ``by`` in ``order``.

    ``order`` must make rows unique within a group; its first column must be
    numeric and is the one that is bucketed. ``small`` says that no group needs
    buckets, which spares running the input to count it.
    """
    x = None if small else bucketize(df, order[0], rows_per_bucket)
    if x is None:
        return _plain(df, by, order, specs)
    # Group keys as non-null (is-null flag, text) pairs, so that the window, the
    # bucket totals and the join back all use one plain hash partitioning.
    keys = []
    for i, c in enumerate(by):
        x = x.withColumn(f"_gn{i}", F.col(c).isNull()).withColumn(f"_gv{i}", F.coalesce(F.col(c).cast("string"), F.lit("")))
        keys += [f"_gn{i}", f"_gv{i}"]
    part = [*keys, _BUCKET]
    inside = Window.partitionBy(*part).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    ordering = F.struct(*[F.col(c) for c in order])

    totals = []
    for s in specs:
        value = F.struct(s.value.alias("v")) if s.kind == "last" else s.value
        x = x.withColumn(f"_v_{s.name}", value)
        frame = upto if s.inclusive else before
        x = x.withColumn(f"_in_{s.name}", _window_fn(s.kind, F.col(f"_v_{s.name}")).over(frame))
        v = F.col(f"_v_{s.name}")
        if s.kind == "last":
            totals.append(F.max_by(v, ordering).alias(f"_t_{s.name}"))
        else:
            totals.append(_window_fn(s.kind, v).alias(f"_t_{s.name}"))

    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    table = x.groupBy(*part).agg(*totals)
    for s in specs:
        t = F.col(f"_t_{s.name}")
        prior = F.last(t, ignorenulls=True) if s.kind == "last" else _window_fn(s.kind, t)
        table = table.withColumn(f"_p_{s.name}", prior.over(earlier))
    table = table.select(*part, *[f"_p_{s.name}" for s in specs])
    joined = x.join(table, part, "left")

    for s in specs:
        local, prior = F.col(f"_in_{s.name}"), F.col(f"_p_{s.name}")
        if s.kind == "sum":
            out = F.coalesce(prior, F.lit(0)) + F.coalesce(local, F.lit(0))
        elif s.kind == "min":
            out = F.least(prior, local)
        elif s.kind == "max":
            out = F.greatest(prior, local)
        else:
            out = F.coalesce(local, prior)["v"]
        joined = joined.withColumn(s.name, out)
    drop = [*part] + [f"_{p}_{s.name}" for s in specs for p in ("v", "in", "p")]
    return joined.drop(*drop)


def _plain(df: DataFrame, by: list[str], order: list[str], specs: list[Running]) -> DataFrame:
    """The same aggregates as ordinary windows, for input that fits one bucket."""
    w = Window.partitionBy(*by).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    for s in specs:
        value = F.struct(s.value.alias("v")) if s.kind == "last" else s.value
        out = _window_fn(s.kind, value).over(upto if s.inclusive else before)
        if s.kind == "sum":
            out = F.coalesce(out, F.lit(0))
        elif s.kind == "last":
            out = out["v"]
        df = df.withColumn(s.name, out)
    return df


def rank_within(
    df: DataFrame,
    by: list[str],
    order: list[str],
    name: str = "rank",
    rows_per_bucket: int | None = None,
    small: bool = False,
) -> DataFrame:
    """Numbers rows 1, 2, ... within each ``by`` group in ``order``, like row_number."""
    return running(df, by, order, [Running(name, "sum", F.lit(1).cast("long"))], rows_per_bucket, small)
