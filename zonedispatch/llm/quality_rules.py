"""Judges document quality with gradient-boosted trees over text statistics.

Statistics of all documents are computed once and stored. The trees learn from at most ``sample``
labelled documents, on the driver, in numpy. They are complete and flattened into node arrays, so
scoring a batch takes one vectorised step for each level. More symbols, repeated lines or
repeated words can only lower a document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from zonedispatch.llm.text import IS_SPACE, Texts, map_texts, mix, shingle_hashes, span_hashes, stored, within, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")
#: Features of the trees, each a share of words, characters or lines, and the direction each may push a score.
FEATURES = {
    "log_words": (0, "log(1 + n_words)"),
    "word_length": (0, "word_chars / greatest(n_words, 1)"),
    "symbols": (-1, "n_symbols / greatest(n_words, 1)"),
    "repeated_lines": (-1, "n_dup_lines / greatest(n_lines, 1)"),
    "repeated_words": (-1, "n_repeat_words / greatest(n_words, 1)"),
    "upper_case": (0, "n_upper / greatest(word_chars, 1)"),
    "digits": (0, "n_digits / greatest(word_chars, 1)"),
    "marks": (0, "n_marks / greatest(n_words, 1)"),
}


class Trees(NamedTuple):
    """Complete binary trees: node k's children are 2k + 1 and 2k + 2; leaves come last."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it stands earlier, and whether it occurs twice or more."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return later, counts[inverse] > 1


def _statistics(batch: pa.RecordBatch, texts: Texts) -> dict:
    own, data, offsets = words(texts), texts.data, texts.offsets

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    hashes = span_hashes(data, own.starts, own.ends)
    whole = within(own, 3)
    owner = own.owners()
    keys = mix(shingle_hashes(hashes, 3)[whole] ^ mix(owner[: len(whole)][whole].astype(np.uint64)))
    repeated = np.zeros(len(hashes), bool)
    starts = np.flatnonzero(whole)[_again(keys)[1]]
    for k in range(3):
        repeated[starts + k] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_starts
    filled = np.searchsorted(own.starts, line_ends) > np.searchsorted(own.starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    lines = mix(span_hashes(data, line_starts, line_ends) ^ mix(line_owner.astype(np.uint64)))

    n = len(offsets) - 1
    return {
        "doc_id": batch.column("doc_id"),
        "n_words": np.diff(own.firsts),
        "word_chars": total(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_owner[_again(lines)[0]], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_upper": total((data >= 65) & (data <= 90)),
        "n_digits": total((data >= 48) & (data <= 57)),
        "n_marks": total((data == 33) | (data == 63)),
    }


def statistics(docs: DataFrame) -> DataFrame:
    """Counts for each document: doc_id and the columns ``COUNTS``. A null text has none of anything.

    n_dup_lines counts lines with a word that equal an earlier line of the text, n_repeat_words the
    words in three-word windows that the text has twice or more, n_symbols the characters #*$%&|<>.
    """
    return map_texts(docs.select("doc_id", "text"), ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)]), _statistics)


def _split(bins, gradient, weight, node, nodes, low, high, directions, n_bins):
    """The best cut of each node and the values it gives the two sides."""
    best = np.full(nodes, 1e-9)
    feature, cut = np.zeros(nodes, int), np.full(nodes, n_bins)
    for f, direction in enumerate(directions):
        at = node * n_bins + bins[:, f]
        g = np.bincount(at, gradient, nodes * n_bins).reshape(nodes, -1).cumsum(axis=1)
        h = np.bincount(at, weight, nodes * n_bins).reshape(nodes, -1).cumsum(axis=1)
        total_g, total_h = g[:, -1:], h[:, -1:]
        left, right = g / (h + 1), (total_g - g) / (total_h - h + 1)
        left, right = (np.clip(x, low[:, None], high[:, None]) for x in (left, right))
        gain = g * left + (total_g - g) * right - (h * left**2 + (total_h - h) * right**2) / 2
        gain -= (total_g**2 / (total_h + 1)) / 2
        gain[(h < 2) | (total_h - h < 2) | (direction * (right - left) < 0)] = 0
        top = gain.argmax(axis=1)
        better = gain[np.arange(nodes), top] > best
        best[better], feature[better], cut[better] = gain[np.arange(nodes), top][better], f, top[better]
    return feature, cut


def fit_trees(x: np.ndarray, y: np.ndarray, directions, rounds: int = 60, depth: int = 4, rate: float = 0.2, n_bins: int = 64) -> Trees:
    """Boost complete trees on the logistic loss; directions hold -1, 0 or 1 for each feature."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins)[1:-1])) for c in x.T]
    bins = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score = np.full(len(y), start)
    features = np.zeros((rounds, 2**depth - 1), int)
    cuts = np.full((rounds, 2**depth - 1), np.inf)
    leaves = np.zeros((rounds, 2**depth))
    for tree in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = y - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(y), int), np.full(1, -4.0), np.full(1, 4.0)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            feature, cut = _split(bins, gradient, weight, node, nodes, low, high, directions, n_bins)
            features[tree, first : first + nodes] = feature
            cuts[tree, first : first + nodes] = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut)]
            right = bins[np.arange(len(y)), feature[node]] > cut[node]
            node = 2 * node + right
            value = (np.bincount(node, gradient, 2 * nodes) / (np.bincount(node, weight, 2 * nodes) + 1)).reshape(-1, 2)
            # Below a cut on a constrained feature, one side may not cross the middle into the other.
            middle = np.clip(value.mean(axis=1), low, high)
            low, high = np.repeat(low, 2).reshape(-1, 2), np.repeat(high, 2).reshape(-1, 2)
            direction = np.where(cut < n_bins, np.take(directions, feature), 0)
            up, down = direction > 0, direction < 0
            high[up, 0] = low[up, 1] = middle[up]
            low[down, 0] = high[down, 1] = middle[down]
            low, high = low.reshape(-1), high.reshape(-1)
        leaves[tree] = rate * np.clip(value.reshape(-1), low, high)
        score += leaves[tree][node]
    return Trees(features, cuts, leaves, start)


def tree_scores(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of good quality for each row of features."""
    score, rows = np.full(len(x), trees.start), np.arange(len(x))
    for features, cuts, leaves in zip(trees.features, trees.cuts, trees.leaves):
        node = np.zeros(len(x), int)
        while len(node) and node[0] < len(features):
            node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
        score += leaves[node - len(features)]
    return 1 / (1 + np.exp(-score))


def judge(docs: DataFrame, labels: DataFrame, sample: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """Add quality (0 to 1), base_failed and kept to each document's statistics.

    ``labels`` has doc_id and quality (0 or 1; null is ignored). base_failed marks documents with fewer
    than 50 words or with more than half of their words in repeated windows; they are never kept. Without
    labels of both kinds only that rule decides.
    """
    counts = stored(statistics(docs), "quality")
    features = counts.select("*", *(F.expr(f"cast({e} as double)").alias(f) for f, (_, e) in FEATURES.items()))
    known = features.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample).select(*FEATURES, "quality").collect()
    data = np.array(rows, float).reshape(len(rows), len(FEATURES) + 1)
    x, y = data[:, :-1], data[:, -1]
    trees = fit_trees(x, y, [d for d, _ in FEATURES.values()]) if 0 < y.sum() < len(y) else None

    def score(batches):
        for batch in batches:
            own = np.column_stack([batch.column(f).to_numpy() for f in FEATURES])
            quality = tree_scores(trees, own) if trees else np.ones(len(own))
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("doc_id", *COUNTS)}, "quality": quality})

    scored = features.mapInArrow(score, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "quality double"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select("*", failed.alias("base_failed"), (~failed & (F.col("quality") >= threshold)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by trees fitted to the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return judge(docs, labels).select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
