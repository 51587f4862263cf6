import random
from itertools import combinations

from zonedispatch.llm.spelling import acceptor, near_pairs, spelling_variants, vocabulary


def one_edit(a, b):
    a, b = sorted((a, b), key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def check(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r.word: tuple(r[1:]) for r in spelling_variants(table).collect()} == brute_force(counts)


def test_composition_accepts_exactly_the_pairs_one_edit_apart():
    rng = random.Random(1)
    for _ in range(300):
        words = sorted({"".join(rng.choices("abc", k=rng.randrange(6))) for _ in range(rng.randrange(1, 40))})
        assert sorted(tuple(sorted(p)) for p in near_pairs(words)) == [p for p in combinations(words, 2) if one_edit(*p)]


def test_acceptor_is_minimal():
    arcs, final, start = acceptor(sorted(a + b + c for a in "xyz" for b in "pq" for c in ("s", "ing")))
    # One state for each level: start, after x/y/z, after p/q, i, n, and the end.
    assert len(arcs) == 6 and sum(final) == 1 and len(arcs[start]) == 3


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(400)}
    check(spark, {w: int(3 * 2 ** rng.uniform(0, 6)) for w in words})


def test_chains_ties_and_long_words(spark):
    counts = {"aaaaa" + "b" * k: 3 * 2**k for k in range(9)} | {"x" * 3000: 9, "x" * 2999: 3, "tiger": 5, "timer": 50, "tiler": 50, "alone": 3}
    check(spark, counts)


def test_no_words(spark, documents):
    assert spelling_variants(vocabulary(documents([None, "", "a b"]))).collect() == []


def test_vocabulary_counts_runs_of_letters(documents):
    texts = ["Straße straße-STRASSE 1straße2", "naïve" * 3, None, "Éclair éclair éclair éclair", "shop shop shop", "only only2 onlyy"]
    assert {tuple(r) for r in vocabulary(documents(texts)).collect()} == {("straße", 3), ("éclair", 3)}
