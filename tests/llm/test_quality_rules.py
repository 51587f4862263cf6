import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from zonedispatch.llm.quality_rules import fit_trees, judge, statistics, tree_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_statistics_equal_brute_force(documents):
    rng = random.Random(1)
    parts = ["a", "b", "ü", " ", " ", " ", "\n", "\n", "a b c\n", "#", "\r", "漢"]
    texts = [None, "", "\n", "a", "a\na", "a\na\n", " a\na", "a " * 30_000] + ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    got = {r.doc_id: tuple(r[1:6]) for r in statistics(documents(texts).withColumn("n_words", F.lit(0))).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_trees_learn_and_keep_to_their_directions():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = ((x[:, 0] < 0.5) & (x[:, 1] > 0.3) | (rng.random(3000) < 0.05)).astype(float)
    trees = fit_trees(x[:2000], y[:2000], [-1, 0, 1])
    assert ((tree_scores(trees, x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    low = x.copy()
    for value in np.linspace(0, 1, 30):
        high = low.copy()
        high[:, 0] = value
        higher = high.copy()
        higher[:, 0] += 0.05
        assert (tree_scores(trees, higher) <= tree_scores(trees, high) + 1e-12).all()
        high[:, 2], higher = value, high.copy()
        higher[:, 2] = value + 0.05
        assert (tree_scores(trees, higher) >= tree_scores(trees, high) - 1e-12).all()


def test_labelled_junk_is_dropped(spark, documents):
    rng = random.Random(2)

    def text(junk):
        return " ".join(f"w{rng.randrange(9999)}" + "%" * junk * rng.randrange(3) for _ in range(80))

    texts = [text(i % 4 == 0) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(200)] + [(1, None, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in judge(documents(texts + ["few words"]), labels).collect()}
    assert sum(got[i] == (i % 4 != 0) for i in range(200, 400)) >= 195 and not got[400]
    assert judge(documents([]), labels).collect() == []
    assert judge(documents([text(0)]), labels.where("false")).first().kept
