import hashlib
import os
import random

import numpy as np

from zonedispatch.llm import repeated_passages
from zonedispatch.llm.repeated_passages import document_repeats, merge_runs, without_repeats


def brute_force(rows, length=100):
    """Doc id -> (bytes, removed, spans, hash of the rest), from a set of all earlier strings."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        keep = [True] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                keep[i : i + length] = [False] * length
            seen.add(window)
        rest = bytes(b for b, k in zip(data, keep) if k)
        spans = sum(not k and (i == 0 or keep[i - 1]) for i, k in enumerate(keep))
        out[doc] = (len(data), keep.count(False), spans, hashlib.sha256(rest).hexdigest())
    return out


def check(spark, df, folder):
    df.repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    want = brute_force([(r.doc_id, r.text) for r in df.collect()])
    got = {r[0]: tuple(r[1:]) for r in document_repeats(spark, str(folder)).collect()}
    assert got == want


def prose(rng, n):
    return " ".join("".join(rng.choice("aeinrstü") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_copied_passages_equal_brute_force(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_passages, "RUN_BYTES", 4000)
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (14, 15, 16, 17, 40, 200)]
    texts = [None, "", "ab " * 300, "a" * 99, "a" * 100, "a" * 101, "x" * 5000, "ab " * 200]
    for _ in range(150):
        parts = [prose(rng, rng.randrange(60)), rng.choice(passages), prose(rng, rng.randrange(30)), rng.choice(passages)]
        text = " ".join(parts)
        at = rng.randrange(len(text))
        texts.append(text if rng.random() < 0.5 else text[:at] + "#" + text[at + 1 :])
    texts += rng.sample(texts, 40)
    rng.shuffle(texts)
    check(spark, documents(texts), tmp_path)


def test_empty_table(spark, documents, tmp_path):
    check(spark, documents([]), tmp_path)


def test_merged_rows_are_sorted():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 3, (400, 5)).astype(np.uint64)
    runs = [r[np.lexsort(r.T[::-1])] for r in np.array_split(rows, 7)]
    run, row, shared = merge_runs(runs)
    out = [tuple(runs[a][b]) for a, b in zip(run, row)]
    assert out == sorted(map(tuple, rows))
    same = [next((i for i in range(5) if a[i] != b[i]), 5) for a, b in zip(out, out[1:])]
    assert shared[1:].tolist() == same


def test_texts_lose_later_copies_only(documents):
    rng = random.Random(4)
    passage, own = prose(rng, 60), [prose(rng, 30) for _ in range(3)]
    rows = [own[0] + passage, own[1] + passage + own[2], passage, None, "", "ü" * 200]
    df = documents(rows).withColumnRenamed("lang", "spans_")
    got = {r.doc_id: r for r in without_repeats(df).collect()}
    assert got[0].text == rows[0] and got[1].text == own[1] + own[2] and got[1].n_chars == len(got[1].text)
    assert 2 not in got and got[3].text is None and got[4].text == "" and set(got[5].text) == {"ü"}
