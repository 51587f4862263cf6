import random

from zonedispatch.llm import decontamination
from zonedispatch.llm.decontamination import benchmark_overlaps, without_benchmark


def prose(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_items_are_found_with_replaced_words(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 300)
    rng = random.Random(1)
    items = [prose(rng, rng.choice([8, 20, 45])) for _ in range(40)]
    texts, want = [], set()
    for doc in range(300):
        words = prose(rng, rng.randrange(200))
        if doc % 3 == 0:
            item = rng.randrange(40)
            leak = list(items[item])
            for at in range(rng.randrange(9), len(leak), 9):
                leak[at] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = " ".join(leak).upper().split() if doc % 2 else leak
            want.add((doc, item))
        texts.append(" ".join(words))
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "w1 w2")], "item_id long, text string"
    )
    found = benchmark_overlaps(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    kept = {r.doc_id for r in without_benchmark(documents(texts + [None, "", "w1 w2 w3"]), benchmark).collect()}
    assert kept == set(range(303)) - {d for d, _ in want}


def test_tables_without_rows(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(documents(["a b"]), benchmark).collect() == []
    assert benchmark_overlaps(documents([]), benchmark.union(spark.createDataFrame([(1, "a " * 9)]))).collect() == []
