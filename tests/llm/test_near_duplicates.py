import itertools
import random
import re

from pyspark.sql import functions as F

from zonedispatch.llm import near_duplicates
from zonedispatch.llm.near_duplicates import near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute_force(rows, n, percent):
    """Doc id -> (set size, component), by comparing all pairs."""
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def check(df, n, percent):
    want = brute_force([(r.doc_id, r.text) for r in df.collect()], n, percent)
    got = near_duplicate_groups(df, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(want)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_groups_of_copies_equal_brute_force(documents):
    rng = random.Random(5)
    texts = []
    for group in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 30, 150, 400]))]
        texts += [edited(rng, base, rng.randrange(0, 1 + len(base) // 25)) for _ in range(rng.choice([1, 2, 9, 25]))]
    rng.shuffle(texts)
    check(documents(texts), 3, 85)
    check(documents(texts), 5, 80)


def test_regions_in_blocks_keep_links(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION", 40)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    check(documents([edited(rng, base, rng.randrange(4)) for _ in range(120)]), 3, 85)


def test_pairs_in_a_crowded_family_are_found(documents):
    """5,000 texts share most of their words but are too different to link, except for 500 pairs."""
    rng = random.Random(7)
    shared, texts = [f"w{i}" for i in range(100)], []
    for pair in range(2500):
        own = [f"p{pair}x{i}" for i in range(8)]
        for copy in range(2):
            rest = own if pair < 500 else [f"{w}y{copy}" for w in own]
            texts.append(" ".join(shared + rest[:4] + [f"z{rng.random()}" for _ in range(12)] + rest[4:]))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts), 1, 80).collect()}
    assert got == {i: i - i % 2 if i < 1000 else i for i in range(5000)}


def test_odd_texts(documents):
    texts = [None, "", " \t\n", "One", "one", "two words", "TWO\u000bwords", "É a b", "é a b", "a " * 50000, "a a a", None]
    check(documents(texts).withColumn("component_id", F.lit(0)), 3, 85)


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).collect() == []
