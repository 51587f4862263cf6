import random

import pytest

from zonedispatch.llm import mixing
from zonedispatch.llm.mixing import mixed, mixed_documents


def targets(sizes, weights=(5, 2, 1)):
    """Water-filling, one capped source after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    out, left = {}, set(sizes)
    while left:
        level = (sum(sizes.values()) - sum(out.values())) / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > 3 * sizes[s]}
        out |= {s: 3 * sizes[s] for s in over} if over else {s: level * weight[s] for s in left}
        left = left - over if over else set()
    return out


def test_sources_come_near_their_targets(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 50)
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(40), "en", rng.choice(["big"] * 6 + ["a", "B", "é", None, ""])) for i in range(1500)]
    rows += [(2000, None, "en", "tiny"), (2001, "one", "en", "tiny"), (2002, " ", "en", "void")]
    got = mixed(documents(rows)).collect()
    source, sizes, taken = {r[0]: r[3] for r in rows}, {}, {}
    for r in got:
        s = source[r.doc_id]
        sizes[s], taken[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 80 for s in want) and 0 <= sum(sizes.values()) - sum(taken.values()) <= 40
    assert len(got) == len(rows) and sorted(got) == sorted(mixed(documents(rows).repartition(7)).collect())


def test_taken_documents_keep_their_columns(documents):
    rows = mixed_documents(documents([(1, "a b", "en", "x"), (2, None, "en", "x"), (3, "a b", "en", "y")])).collect()
    assert {r.doc_id for r in rows} <= {1, 3} and all(r.text == "a b" and r.copies >= 1 for r in rows)


def test_empty_table(documents):
    assert mixed(documents([])).collect() == []
    assert mixed(documents([None])).first().taken == 0
