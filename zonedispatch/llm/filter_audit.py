"""Shows how text filters overlap: what each removes first, last and on average, in every order.

Removal is a cooperative game: a set of filters is worth the documents that at least one of them
removes. Documents are counted by the set of filters they fail, so a part of the corpus comes down
to one number for each such set, whatever its size. From these follow the worth of all coalitions,
the steps of every order as differences of two coalitions, and the potential of Hart and Mas-Colell:
P(S) = (worth(S) + sum of P(S without i)) / |S|. A filter's Shapley value is the potential of all
filters minus the potential without that one.
"""

from __future__ import annotations

import hashlib
import math
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from zonedispatch.llm.text import Texts, map_texts, mix, span_hashes, stored, words

#: The text filters; a document fails A if it is short, B if it repeats words, C if it shouts,
#: D if it holds symbols of code or markup, E if it copies a document with a smaller doc_id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
#: Parts of the corpus that one step of the last stage turns into rows.
PARTS = 64
_COUNTS = ("n", "good", "toxic")


def _marks(min_words: int, distinct_percent: int, upper_percent: int):
    def run(batch: pa.RecordBatch, texts: Texts) -> dict:
        data, offsets = texts.data, texts.offsets

        def total(flags: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(flags))
            return sums[offsets[1:]] - sums[offsets[:-1]]

        own = words(texts)
        owners = own.owners()
        keys = mix(span_hashes(data, own.starts, own.ends) ^ mix(owners.astype(np.uint64)))
        distinct = np.bincount(owners[np.unique(keys, return_index=True)[1]], minlength=len(offsets) - 1)
        n_words = np.diff(own.firsts)
        failed = [
            n_words < min_words,
            100 * distinct < distinct_percent * n_words,
            100 * total((data >= 65) & (data <= 90)) > upper_percent * total((data & 0xC0) != 0x80),
            total(SYMBOLS[data]) > 0,
        ]
        return {
            "doc_id": batch.column("doc_id"),
            "part": batch.column("part"),
            "mask": sum(f.astype(np.int64) << k for k, f in enumerate(failed)),
            "digest": [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])],
        }

    return run


def failure_counts(
    docs: DataFrame, labels: DataFrame, min_words: int = 200, distinct_percent: int = 50, upper_percent: int = 2
) -> DataFrame:
    """Documents of each source by the set of ``FILTERS`` they fail: part, mask, n, good, toxic.

    Bit k of ``mask`` stands for filter k. ``good`` counts documents labelled quality 1 and ``toxic``
    those labelled toxic 1; several labels of one document count as one, unlabelled ones as neither. A
    null text is empty, and a null source is the part ''. Of rows that share a doc_id and a text, all
    but one count as copies.

    Copies are found without bringing them together: rows with equal text, source and labels are
    counted before the shuffle, every row then counts as a copy, and the first of each text is
    moved back.
    """
    flags = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    schema = "doc_id long, part string, mask long, digest binary"
    marked = map_texts(docs, schema, _marks(min_words, distinct_percent, upper_percent)).join(flags, "doc_id", "left")
    marked = marked.fillna(False, ["good", "toxic"])
    kinds = ["part", "mask", "good", "toxic"]
    texts = stored(marked.groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("first")), "filter-audit")
    firsts = texts.groupBy("digest").agg(F.min(F.struct("first", *kinds)).alias("x")).select("x.*")
    as_copy = F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask")
    moved = (
        texts.select("part", as_copy, "good", "toxic", "n")
        .union(firsts.select("part", as_copy, "good", "toxic", F.lit(-1)))
        .union(firsts.select(*kinds, F.lit(1)))
    )
    return moved.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def potentials(worth: np.ndarray) -> np.ndarray:
    """The potential of each coalition times lcm(1, ..., filters), which makes it a whole number.

    The last axis of ``worth`` runs over coalitions as bit sets; the empty one is worth nothing.
    """
    filters = worth.shape[-1].bit_length() - 1
    scale = math.lcm(*range(1, filters + 1))
    out = np.zeros_like(worth)
    for coalition in range(1, worth.shape[-1]):
        smaller = [coalition ^ (1 << k) for k in range(filters) if coalition >> k & 1]
        out[..., coalition] = (scale * worth[..., coalition] + out[..., smaller].sum(axis=-1)) // len(smaller)
    return out


def _steps(names: str):
    """The rows of all orders, for batches of parts with their counts."""
    size, everyone = 1 << len(names), (1 << len(names)) - 1
    sets = np.arange(size)
    hits = (sets[:, None] & sets > 0).astype(np.int64)
    orders = [(order, step) for order in permutations(range(len(names))) for step in range(len(names))]
    own = np.array([order[step] for order, step in orders])
    before = np.array([sum(1 << k for k in order[:step]) for order, step in orders])
    bit = 1 << own
    labels = pa.array(["".join(names[k] for k in order) for order, _ in orders])
    scale = math.factorial(len(names)) // math.lcm(*range(1, len(names) + 1))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PARTS):
                some = batch.slice(start, PARTS)
                lists = some.column("counts")
                owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                flat = lists.flatten()
                table = np.zeros((len(lists), len(_COUNTS), size), np.int64)
                for k, name in enumerate(_COUNTS):
                    table[owners, k, flat.field("mask").to_numpy()] = flat.field(name).to_numpy()
                worth = table @ hits
                removed, good, toxic = worth[:, 0], worth[:, 1], worth[:, 2]
                potential = potentials(removed)
                here = removed[:, before | bit] - removed[:, before]
                columns = {
                    "kept": table[:, 0].sum(axis=1, keepdims=True) - removed[:, before | bit],
                    "removed": here,
                    "redundant": removed[:, bit] - here,
                    "unique_fails": removed[:, [everyone]] - removed[:, everyone ^ bit],
                    "good_lost": good[:, before | bit] - good[:, before],
                    "toxic_lost": toxic[:, before | bit] - toxic[:, before],
                    "shapley": scale * (potential[:, [everyone]] - potential[:, everyone ^ bit]),
                }
                at = np.tile(np.arange(len(orders)), len(lists))
                yield pa.RecordBatch.from_pydict({
                    "part": some.column("part").take(pa.array(np.repeat(np.arange(len(lists)), len(orders)))),
                    "filter_order": labels.take(pa.array(at)),
                    "step": np.array([step + 1 for _, step in orders], np.int32)[at],
                    **{name: values.reshape(-1) for name, values in columns.items()},
                })

    return run


def filter_interactions(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """What each step of every order of the filters does, for each part of a ``failure_counts`` table.

    One row for each part, filter_order and step: documents kept after the step, removed by it,
    redundant (they fail the step's filter but were gone already), unique_fails (they fail no other
    filter), good_lost and toxic_lost (labelled documents removed here), and shapley, the step's filter's
    removals summed over all orders. Counts may list a (part, mask) once only. A table without rows
    gives none.
    """
    sets = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *_COUNTS)).alias("counts"))
    longs = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in longs)
    return sets.mapInArrow(_steps(names), schema)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five text filters overlap on the document table, for each source."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(failure_counts(docs, labels))
