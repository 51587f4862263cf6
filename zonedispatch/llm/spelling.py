"""Groups spelling variants: words of a corpus that are one edit apart, led by the more common one.

The vocabulary becomes a minimised acceptor. Composed with a transducer that makes one edit, and with
the acceptor again, it accepts exactly the pairs of words that are one edit apart. No task holds the
whole acceptor: two such words share their first or their last half, so Spark deals words out by
both halves, and each half is an initial state from which one task composes what follows. Words of a
group differ in the other half only, which keeps groups small however often a word occurs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from zonedispatch.llm.text import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1 << 19


def _count(min_length: int):
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # Bytes lower-case A-Z alone.
                for word, n in Counter(RUN.findall((text.as_py() or "").encode().lower().decode())).items():
                    if len(word) >= min_length:
                        counts[word] += n
                if len(counts) >= HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, schema)
                    counts = Counter()
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, schema)

    return run


def vocabulary(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words and their counts n: runs of letters up to U+00FF, with A-Z in lower case.

    Words shorter than ``min_length`` or rarer than ``min_count`` are left out. A null text has none.
    """
    found = docs.select("text").mapInArrow(_count(min_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def acceptor(words: list[str]) -> tuple[list[dict[str, int]], list[bool], int]:
    """The smallest acceptor of sorted, distinct words: arcs and finality of each state, and the start."""
    arcs, final, known = [], [], {}
    path: list[tuple[dict[str, int], bool]] = [({}, False)]

    def close(depth: int) -> int:
        state = -1
        while len(path) > depth:
            out, ends = path.pop()
            key = (ends, *out.items())
            state = known.setdefault(key, len(arcs))
            if state == len(arcs):
                arcs.append(out)
                final.append(ends)
            if path:
                path[-1][0][last[len(path) - 1]] = state
        return state

    last = ""
    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        close(shared + 1)
        path.extend(({}, False) for _ in word[shared:])
        path[-1] = (path[-1][0], True)
        last = word
    return arcs, final, close(0)


def near_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of the sorted, distinct words that differ by one inserted, deleted or replaced character.

    A state of the composition is a state of each acceptor and the symbol that may not follow: None
    before the edit, and after a deletion the deleted symbol, so that a run of one letter loses its last only.
    """
    arcs, final, start = acceptor(words)
    open_ = [(start, start, "", "", None)]
    while open_:
        p, q, left, right, banned = open_.pop()
        if banned is None:
            for a, after in arcs[p].items():
                open_.append((after, after, left + a, left + a, None))
                open_.append((after, p, left + a, left, a))
                open_.extend((after, other, left + a, left + b, "") for b, other in arcs[p].items() if a < b)
            continue
        if final[p] and final[q]:
            yield left, right
        for a, after in arcs[p].items():
            if a != banned and a in arcs[q]:
                open_.append((after, arcs[q][a], left + a, right + a, ""))


def _compose(batches):
    """Near words of each initial state; rows arrive sorted by (length, backwards, half)."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("length", "backwards", "half", "rest", "n"))))
    for (length, backwards, half), group in groupby(rows, itemgetter(0, 1, 2)):
        counts = {rest: n for _, _, _, rest, n in group}
        if len(counts) == 1:
            continue
        found = []
        for pair in near_pairs(sorted(counts)):
            full = [(rest[::-1] + half if backwards else half + rest) for rest in pair]
            # The pair is of this length, and one with equal first halves is found forwards only.
            cut = length // 2
            if max(map(len, full)) == length and not (backwards and full[0][:cut] == full[1][:cut]):
                found += [(full[0], full[1], counts[pair[1]]), (full[1], full[0], counts[pair[0]])]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each word one edit away, and that one's count: word, near, near_n.

    Of two such words the longer has some length L, and they share their first or last L // 2 characters.
    A word takes part for its own length and as the shorter partner of the next.
    """
    size = F.length("word")
    placed = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))
    placed = placed.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    cut = F.floor(F.col("length") / 2).cast("int")
    head, tail = F.substring("word", F.lit(1), cut), F.reverse(F.substring("word", F.lit(1), size - cut))
    placed = placed.select(
        "length", "backwards", "n",
        F.when(F.col("backwards"), F.substring("word", size - cut + 1, cut)).otherwise(head).alias("half"),
        F.when(F.col("backwards"), tail).otherwise(F.substring("word", cut + 1, size)).alias("rest"),
    )
    key = ["length", "backwards", "half"]
    return placed.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compose, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), "ahead"), "spelling")
        if roots.where("ahead is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The likely standard form of each word of a vocabulary (word, n).

    Returns word, form (the near word with the largest count, by code point order among equals, if it
    occurs ``ratio`` times as often; else null), root (where following forms ends; the word itself without
    one), n, n_near (words one edit away) and form_n. Words must be distinct and not null; ``ratio`` must be
    above 1, so that forms never lead in a circle.
    """
    words = stored(words.select("word", "n"), "spelling")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    found = words.join(best, "word", "left")
    leads = -F.col("best.n") >= ratio * F.col("n")
    found = stored(found.select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.n")).alias("form_n"),
    ), "spelling")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
