"""Mixes sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash and queue up, at most ``REPEATS`` times over. A copy's
virtual finish time is the number of words its source has sent up to and including it, divided by
the source's target. The mix takes copies in the order of their finish times until the word budget
is spent, so at any moment all sources have come equally far towards their targets.

Running sums are taken in two steps, so that no source and no sort lands in one task: sums of
buckets of about ``BUCKET_ROWS`` rows first, then the sums inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from zonedispatch.llm.text import WORD, stored

REPEATS = 3
BUCKET_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Share the words of all sources out by weight, up to ``REPEATS`` times a source's size.

    ``sizes`` has source, n_docs and source_size. Sources in code point order, null last, take the
    weights in turn. What a source can't use goes to the others by weight.
    """
    # One row for each source, so these windows stay small however many documents there are.
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(REPEATS)
    sources = sizes.select("*", number.alias("number"), weight.alias("weight"), cap.alias("cap"))
    # The sources that reach their cap come first in the order of cap / weight.
    filling = everything.orderBy(F.col("cap") / F.col("weight"), "number")
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / after
    levels = sources.withColumn("level", level)
    # The level rises while sources drop out at their cap and falls from there on.
    final = F.max("level").over(everything)
    return levels.select(
        "source", "number", "n_docs", "source_size",
        F.least("cap", final * F.col("weight")).alias("target"),
    )


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 1) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken.

    The size is the number of words of the text (null: 0). taken is a multiple of the size, up to
    ``REPEATS`` times; documents without words add nothing. Equal input gives equal output.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order = (F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5).alias("order")
    rows = stored(docs.select("doc_id", "source", size.alias("size"), order), "mixing")
    sizes = rows.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights), "mixing")
    n_docs, budget = targets.agg(F.sum("n_docs"), F.sum("source_size")).first()

    parts = F.ceil(F.col("n_docs") / BUCKET_ROWS)
    bucket = F.least(F.floor(F.col("order") * parts), parts - 1)
    queue = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "order", "number", "source_size", "target", bucket.alias("bucket")
    )
    sums = queue.groupBy("number", "bucket").agg(F.sum("size").alias("sum"))
    earlier = F.sum("sum").over(Window.partitionBy("number").orderBy("bucket")) - F.col("sum")
    sums = sums.select("number", "bucket", earlier.alias("earlier"))
    inside = Window.partitionBy("number", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = queue.withColumn("sent", F.sum("size").over(inside)).join(sums, ["number", "bucket"])
    queue = stored(queue.withColumn("sent", F.col("sent") + F.col("earlier")).drop("order", "bucket", "earlier"), "mixing")

    # Finish times from 0 to infinity fall into slots in their own order; half of the slots end at 1.
    slots = 1 + REPEATS * (n_docs or 0) // BUCKET_ROWS * 4

    def finish(copy):
        return (F.col("sent") + copy * F.col("source_size")) / F.col("target")

    def slot(copy):
        return F.floor(finish(copy) / (1 + finish(copy)) * slots)

    copies = F.array(*(F.lit(k) for k in range(REPEATS)))
    used = queue.where("size > 0")
    each = used.select("*", F.explode(copies).alias("copy")).withColumn("slot", slot(F.col("copy")))
    filled = each.groupBy("slot").agg(F.sum("size").alias("sum"))
    upto = F.sum("sum").over(Window.partitionBy(F.lit(0)).orderBy("slot"))
    last = filled.select("slot", upto.alias("upto"), "sum").where(F.col("upto") > (budget or 0)).orderBy("slot").first()
    last_slot, spent = (last.slot, last.upto - last["sum"]) if last else (slots + 1, 0)

    rest = each.where(F.col("slot") == last_slot).withColumn("finish", finish(F.col("copy")))
    running = F.sum("size").over(Window.partitionBy("slot").orderBy("finish", "number", "doc_id", "copy").rowsBetween(Window.unboundedPreceding, 0))
    rest = rest.withColumn("running", running).where(F.col("running") + spent <= (budget or 0))
    rest = rest.groupBy("doc_id", "number", "sent").agg(F.count("*").alias("more"))
    whole = sum((F.when(slot(F.lit(k)) < last_slot, 1).otherwise(0) for k in range(REPEATS)), F.lit(0))
    taken = F.when(F.col("size") > 0, F.col("size") * (whole + F.coalesce("more", F.lit(0)))).otherwise(0)
    return queue.join(rest, ["doc_id", "number", "sent"], "left").select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with the number of times it takes each as copies."""
    taken = mixed(docs).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return docs.drop("copies").join(taken, "doc_id")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources at weights 5, 2 and 1 in turn, to as many words as there are."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet"))
