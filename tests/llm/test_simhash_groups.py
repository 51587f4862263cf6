import random
import re
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from zonedispatch.llm import simhash_groups as module
from zonedispatch.llm.simhash_groups import fingerprints, gray_rank, links_within, masks, simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(" ".join(run), 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(codes):
    root = {i: i for i in codes}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(codes), 2):
        if (codes[a] ^ codes[b]).bit_count() <= 3:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in codes}


def check(df):
    codes = {r.doc_id: fingerprint(r.text) for r in df.collect()}
    want = {i: (f"{codes[i]:016x}", first) for i, first in components(codes).items()}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(df).collect()} == want


def texts(rng, families, members):
    out = [None, "", " \n", "a", "a b", "A b", "a b c", "a\tb\vc"]
    for _ in range(families):
        words = rng.choices([f"w{k}" for k in range(900)], k=rng.choice([40, 200, 700]))
        for _ in range(members):
            words = words[:]
            words[rng.randrange(len(words))] = "ü"
            out.append(" ".join(words))
    return out


def test_groups_equal_brute_force(documents):
    check(documents(texts(random.Random(1), 30, 12)))


def test_crowded_nodes_are_parted(documents, monkeypatch):
    monkeypatch.setattr(module, "NODE", 4)
    check(documents(texts(random.Random(2), 6, 40)))


def test_repeated_texts_and_no_texts(documents):
    check(documents([(i, t, None, None) for i, t in enumerate(["same old text here", None] * 40, 5)]))
    assert simhash_groups(documents([])).collect() == []


def test_long_runs_of_one_shingle(documents):
    rows = fingerprints(documents(["a " * 70_000, "b a " * 300])).collect()
    assert [r.bits % 2**64 for r in rows] == [fingerprint("a a a"), fingerprint("b a " * 300)]


def test_index_finds_all_links_of_a_group():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 1 << 14, 900).astype(np.uint64) << np.uint64(50))
    groups = rng.integers(0, 3, len(codes))
    a, b = links_within(codes, np.arange(len(codes)), groups)
    for group in range(3):
        own = {int(i): int(codes[i]) for i in np.flatnonzero(groups == group)}
        want = components(own)
        reach = dict.fromkeys(own)
        found = {i: i for i in own} | {int(y): int(x) for x, y in zip(a, b) if int(y) in own}
        names = {}
        for i in reach:
            assert names.setdefault(found[i], want[i]) == want[i]
        assert len(names) == len(set(want.values()))


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(4096, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


def test_masks_fix_every_block_once():
    for parts in masks():
        by_node = {}
        for node, wider in parts:
            by_node.setdefault(node % 2**64, []).append((wider ^ node) % 2**64)
        for node, blocks in by_node.items():
            assert len(blocks) == 4 and sum(blocks) == 2**64 - 1 - node
