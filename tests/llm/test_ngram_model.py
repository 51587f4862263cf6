import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zonedispatch.llm.ngram_model import _asked, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_counts_are_exact_and_the_model_is_better(documents):
    rng = random.Random(1)
    phrases = [" ".join(f"w{rng.randrange(3000)}" for _ in range(8)) for _ in range(60)]
    texts = [None, "", " \n", "É Word word WORD", "a " * 50_000] + [" ".join(rng.choices(phrases, k=rng.randrange(1, 30))) for _ in range(300)]
    got = {r.doc_id: r for r in score_texts(documents(texts).withColumn("block", F.lit(1)), F.col("doc_id") % 3 != 0).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 3 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), n)
        assert got[i].n_known == sum(t in counts for t in own)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
    held = [got[i] for i in range(6, len(texts), 3)]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert all(r.score <= 0 for r in got.values())


def test_without_training_texts(documents):
    row = score_texts(documents(["a b"]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
    assert score_texts(documents([]), F.lit(True)).collect() == []


def test_scores_do_not_depend_on_the_filter_size(documents):
    texts = [f"often seen x{i % 40} y{i % 40}" for i in range(400)]
    wide, narrow = (score_texts(documents(texts), F.lit(True), size).agg(F.sum("score")).first()[0] for size in (1 << 20, 40))
    # False hits in the filter may round a few pairs up by a step.
    assert narrow == pytest.approx(wide, rel=0.01) and wide < 0


def test_pairs_seen_once_count(documents):
    """Both texts have the same words, each seen twice; only the first has pairs from the training text."""
    texts = ["a b c d e f g h", "h g f e d c b a", "a b c d e f g h", "b d f h g e c a"] + ["x y"] * 9
    got = {r.doc_id: r.score for r in score_texts(documents(texts), F.col("doc_id").isin(1, *range(4, 13))).collect()}
    assert got[1] > got[0] + 1


def test_chances_of_different_texts_add_up_to_one_at_most(documents):
    rng = random.Random(3)
    known = [f"w{i}" for i in range(200)]
    training = [" ".join(rng.choices(known, k=rng.randrange(1, 4))) for _ in range(600)]
    spellings = {"".join(rng.choices("abcw0123456789é", k=rng.randrange(1, 4))) for _ in range(3000)} | set(known)
    others = ["", *sorted(spellings), *sorted({f"{a} {b}" for a, b in zip(rng.choices(known, k=3000), rng.choices(known, k=3000))})]
    rows = score_texts(documents(training + others), F.col("doc_id") < len(training)).where(F.col("doc_id") >= len(training))
    total = sum(10**r.score for r in rows.collect())
    assert 0.3 < total <= 1


def test_unseen_long_words_have_a_finite_score(documents):
    row = score_texts(documents(["a b c", "q" * 5000]), F.col("doc_id") == 0).where("doc_id = 1").first()
    assert -20_000 < row.score < -1000


def test_tasks_that_ask_for_counts_load_the_filter_only_for_pairs_beyond_it():
    class Filter:
        @property
        def value(self):
            raise AssertionError("loaded")

    texts = pa.table({"doc_id": [1, 2], "text": ["one two", "two"], "block": [0, 0]})
    asked = _asked(1, True, Filter())(texts)
    assert [len(x) // 8 for x in asked.column("grams").to_pylist()] == [3]
    with pytest.raises(AssertionError, match="loaded"):
        _asked(1, False, Filter())(texts)
