import base64
import os
import random

import numpy as np
import pytest

from zonedispatch.llm import token_counts
from zonedispatch.llm.token_counts import Counter, edited_token_counts

EDITS = "doc_id long, seq long, start long, length long, replacement string"


@pytest.fixture(scope="module")
def ranks():
    """The vocabulary in TOKENIZER_DIR, or else a made-up one of all bytes and a few merges."""
    if "TOKENIZER_DIR" in os.environ:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
            return f.read()
    merges = [b" a", b" b", b" t", b"he", b" the", b"wo", b"rd", b"word", b"12", b"..", b"xx", b"xxxx", b"\n\n", b"  "]
    tokens = [bytes([i]) for i in range(256)] + merges
    return b"\n".join(b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens))


def apply(text, edits):
    text = text or ""
    for _, _, start, length, new in edits:
        start = min(start, len(text))
        text = text[:start] + (new or "") + text[start + length :]
    return text


def test_counts_after_edits_equal_full_encoding(spark, documents, ranks, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 3)
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "don't", "é", "\u00a0", "123", "...", " the", " a", "\t", "漢字", "\u2003x"]
    texts = [None, "", " ", "a", " a b ", "x" * 3000] + ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(80)]
    edits = []
    for doc, text in enumerate(texts):
        for seq in range(rng.randrange(6)):
            new = "".join(rng.choices(parts, k=rng.randrange(4))) or None
            edits.append((doc, seq, rng.randrange(len(text or "") + 5), rng.choice([0, 0, 1, 2, 30]), new))
    got = {r.doc_id: r for r in edited_token_counts(documents(texts), spark.createDataFrame(edits, EDITS), ranks).collect()}
    encoding = Counter(ranks).encoding
    for doc, text in enumerate(texts):
        own = [e for e in edits if e[0] == doc]
        assert got[doc].n_tokens == len(encoding.encode_ordinary(text or ""))
        assert got[doc].new_tokens == len(encoding.encode_ordinary(apply(text, own)))
        assert got[doc].n_edits == len(own)


def test_an_edit_encodes_its_surroundings_only(spark, documents, ranks):
    text = " ".join(f"word{i}" for i in range(20_000))
    edit = spark.createDataFrame([(0, 1, 90_000, 5, "new")], EDITS)
    assert edited_token_counts(documents([text]), edit, ranks).first().n_encoded < 2000


def test_tables_without_rows(spark, documents, ranks):
    none = spark.createDataFrame([], EDITS)
    assert edited_token_counts(documents([]), none, ranks).collect() == []
    assert edited_token_counts(documents(["a b"]), none, ranks).first().new_tokens == 2


def test_inner_nodes_hold_sums():
    assert token_counts.grow(np.array([1, 2, 3])).tolist() == [0, 6, 3, 3, 1, 2, 3, 0]
