"""Decides which URLs to keep: by rules, and by two character models where no rule fits.

One model learns the URLs that rules allow, the other those that rules block. Each is a Markov
model of variable order: the chance of a character blends what followed its last four characters
with what followed the last three, and so on down to single characters. A URL's score is the
difference of its log-likelihoods divided by its length, and a threshold calibrated on URLs held
back from training turns it into a verdict.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from zonedispatch.llm.text import LOWER, Texts, gram_hashes, pieces

ORDER = 5
SLOTS = 1 << 18
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


class UrlModel(NamedTuple):
    """Counts by class, n-gram length and hash slot, and the lowest score to allow."""

    counts: np.ndarray
    threshold: float


def _grams(texts: Texts) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each character the slots of the n-grams that end at it, and of those that end before it.

    Both lists start at n = 1. Each URL begins after ``ORDER`` blanks.
    """
    lengths = np.diff(texts.offsets)
    at = np.arange(len(texts.data)) + np.repeat(np.arange(1, len(lengths) + 1) * ORDER, lengths)
    data = np.full(len(texts.data) + ORDER * len(lengths), 32, np.uint8)
    data[at] = LOWER[texts.data]
    slots = [(gram_hashes(data, n) >> np.uint64(46)).astype(np.int64) for n in range(1, ORDER + 1)]
    return [s[at - n] for n, s in enumerate(slots)], [s[at - n - 1] for n, s in enumerate(slots[:-1])]


def _likelihoods(counts: np.ndarray, texts: Texts) -> np.ndarray:
    """Log-likelihood of each URL's characters under one class."""
    grams, contexts = _grams(texts)
    chance = (counts[0][grams[0]] + 1) / (counts[0].sum() + 256)
    for n in range(1, ORDER):
        before = counts[n - 1][contexts[n - 1]]
        chance = (np.minimum(counts[n][grams[n]], before) + 2 * chance) / (before + 2)
    sums = np.append(0, np.cumsum(np.log(chance)))
    return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]


def url_scores(counts: np.ndarray, texts: Texts) -> np.ndarray:
    """How much likelier each URL is as an allowed than as a blocked one, for each character."""
    allowed, blocked = (_likelihoods(c, texts) for c in counts)
    return (allowed - blocked) / np.maximum(np.diff(texts.offsets), 1)


def _texts(urls: list[str]) -> Texts:
    data = [u.encode() for u in urls]
    return Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def train(urls: list[str], allowed: np.ndarray) -> UrlModel:
    """Fit both models; every fifth URL is held back to find the threshold with the fewest errors by class."""
    counts = np.zeros((2, ORDER, SLOTS))
    held = np.arange(len(urls)) % 5 == 0
    for number, kind in enumerate((allowed, ~allowed)):
        grams, _ = _grams(_texts([u for u, use in zip(urls, kind & ~held) if use]))
        for n, slots in enumerate(grams):
            counts[number, n] = np.bincount(slots, minlength=SLOTS)
    scores, right = url_scores(counts, _texts([u for u, use in zip(urls, held) if use])), allowed[held]
    if right.all() or not right.any():
        return UrlModel(counts, 0.0)
    order = np.argsort(scores, kind="stable")
    scores, right = scores[order], right[order]
    errors = np.append(0, np.cumsum(right)) / right.sum() + (1 - np.append(0, np.cumsum(~right)) / (~right).sum())
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([scores[:1] - 1, (scores[1:] + scores[:-1]) / 2, scores[-1:] + 1])
    return UrlModel(counts, float(edges[best[len(best) // 2]]))


def with_rule(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add host, path and the longest rule that fits; a URL without ``://`` has neither host nor path.

    A rule is a host followed by the beginning of a path. It fits the host and its subdomains.
    """
    has = F.coalesce(F.locate("://", "url"), F.lit(0)) > 0
    rest = F.when(has, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    out = pages.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, path = rule.partition("/")
        fits = ((F.col("host") == name) | F.endswith(F.col("host"), F.lit(f".{name}"))) & F.startswith(F.col("path"), F.lit(slash + path))
        found = F.when(fits, rule).otherwise(found)
    return out.withColumn("rule", found)


def judge_urls(pages: DataFrame, rules: dict[str, str], sample: int = 20_000) -> DataFrame:
    """Give each page a verdict, ``allow`` or ``block``: page_id, host, path, rule, verdict, score.

    The models learn from at most ``sample`` URLs of each kind. A null or empty URL scores 0. If the rules
    catch URLs of one kind only, all scores are compared with 0.
    """
    known = with_rule(pages.select("page_id", "url"), rules)
    ruled = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None)
    known = known.withColumn("ruled", ruled.cast("string"))
    kinds = [
        known.where(F.col("ruled") == kind).select("url", "ruled").orderBy(F.xxhash64("page_id", "url"), "url").limit(sample).collect()
        for kind in ("allow", "block")
    ]
    rows = [r for kind in kinds for r in kind]
    shared = pages.sparkSession.sparkContext.broadcast(train([r.url for r in rows], np.array([r.ruled == "allow" for r in rows], bool)))

    def run(batches):
        for batch in batches:
            for piece, texts in pieces(batch, "url"):
                score = url_scores(shared.value.counts, texts)
                verdict = np.where(score >= shared.value.threshold, "allow", "block")
                piece = piece.drop_columns(["url"]).append_column("score", pa.array(score))
                yield piece.append_column("judged", pa.array(verdict.tolist(), pa.string()))

    schema = "page_id long, host string, path string, rule string, ruled string, score double, judged string"
    judged = known.select("page_id", "url", "host", "path", "rule", "ruled").mapInArrow(run, schema)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "judged").alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URLs."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), RULES)
