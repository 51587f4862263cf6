"""Token counts that follow edits without encoding whole documents again.

A byte-level BPE encodes pre-tokens one by one, and a space between two words always begins a new
one. Texts are cut at such spaces into chunks whose token counts add up. Each task remembers the
counts of the chunks it has seen, so each distinct chunk is encoded about once.

A document keeps a segment tree: its leaves cover about ``LEAF`` chunks each and hold their
characters and tokens, every other node the sums of its two children. An edit walks down to the
leaves it touches, encodes these again together with a neighbour whose border it may have changed,
and updates the sums on the way up.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from zonedispatch.llm.text import IS_SPACE, Texts, pieces, span_hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
#: Chunk counts that a task remembers before it starts anew (16 bytes each).
REMEMBERED = 4_000_000


class Counter:
    """Counts tokens of chunks, remembering those seen."""

    def __init__(self, ranks: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def chunk_counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Where each chunk starts, and its tokens."""
        data = texts.data
        gap = IS_SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & ~gap[:-2] & ~gap[2:]
        begins = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        cut[begins] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = span_hashes(data, starts, ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        counts = np.zeros(len(distinct), np.int64)
        counts[~new] = self.counts[at[~new]]
        chunks = [data[starts[i] : ends[i]].tobytes().decode() for i in first[new]]
        counts[new] = [self.count(chunk) for chunk in chunks]
        if len(self.hashes) > REMEMBERED:
            self.hashes, self.counts, at, new = distinct, counts, at[:0], np.zeros(len(distinct), bool)
        self.hashes, self.counts = np.insert(self.hashes, at[new[: len(at)]], distinct[new]), np.insert(self.counts, at[new[: len(at)]], counts[new])
        return starts, counts[inverse]

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


@functools.lru_cache(maxsize=1)
def _counter(ranks: bytes) -> Counter:
    return Counter(ranks)


def grow(leaves: np.ndarray) -> np.ndarray:
    """A tree as an array: node k has the children 2k and 2k + 1, the root is node 1."""
    size = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, np.int64)
    tree[size : size + len(leaves)] = leaves
    while size > 1:
        tree[size // 2 : size] = tree[size : 2 * size].reshape(-1, 2).sum(axis=1)
        size //= 2
    return tree


def _leaf_at(chars: np.ndarray, at: int) -> tuple[int, int]:
    """The leaf that holds a character, and where the leaf starts."""
    node, start, size = 1, 0, len(chars) // 2
    while node < size:
        node *= 2
        if at - start >= chars[node]:
            start += int(chars[node])
            node += 1
    return node - size, start


def edit(text: str, chars: np.ndarray, tokens: np.ndarray, start: int, length: int, new: str, count) -> tuple[str, int]:
    """Replace ``length`` characters from ``start`` on; updates both trees and returns text and characters encoded."""
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    size = len(chars) // 2
    # A leaf border rests on the character before it and the two after it.
    low, left = _leaf_at(chars, max(0, min(start - 2, len(text) - 1)))
    high, right = _leaf_at(chars, max(0, min(end + 1, len(text) - 1)))
    right += int(chars[size + high])
    region = text[left:start] + new + text[end:right]
    chars[size + low : size + high + 1] = tokens[size + low : size + high + 1] = 0
    chars[size + low], tokens[size + low] = len(region), count(region)
    low, high = size + low, size + high
    while low > 1:
        low, high = low // 2, high // 2
        for tree in (chars, tokens):
            tree[low : high + 1] = tree[2 * low : 2 * high + 2].reshape(-1, 2).sum(axis=1)
    return text[:start] + new + text[end:], len(region)


def _trees(counter: Counter, texts: Texts):
    """The trees of each text of a piece, over characters and over tokens."""
    starts, counts = counter.chunk_counts(texts)
    chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
    firsts = np.searchsorted(starts, texts.offsets)
    for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
        if a == b:
            yield np.zeros(2, np.int64), np.zeros(2, np.int64)
            continue
        cuts = np.arange(a, b, LEAF)
        edges = np.append(starts[cuts], texts.offsets[i + 1])
        yield grow(np.diff(chars[edges])), grow(np.add.reduceat(counts[a:b], cuts - a))


def edited_token_counts(docs: DataFrame, edits: DataFrame, ranks: bytes) -> DataFrame:
    """Token counts before and after edits: doc_id, n_tokens, n_edits, new_tokens, n_encoded.

    ``edits`` has doc_id, seq, start (in characters, from 0), length and replacement (null: empty). A
    document's edits apply in the order of seq, each to the result of the one before; positions beyond
    the text mean its end. ``ranks`` is the content of a tiktoken rank file. n_encoded counts the characters that edits
    caused to be encoded. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    own = F.sort_array(F.collect_list(F.struct("seq", "start", "length", F.coalesce("replacement", F.lit("")).alias("new"))))
    own = edits.where("seq is not null and start is not null and length is not null").groupBy("doc_id").agg(own.alias("edits"))

    def run(batches):
        counter = _counter(shared.value)
        for batch in batches:
            for piece, texts in pieces(batch):
                out = []
                for row, (chars, tokens) in enumerate(_trees(counter, texts)):
                    before, encoded = int(tokens[1]), 0
                    changes = piece.column("edits")[row].as_py() or []
                    text = (piece.column("text")[row].as_py() or "") if changes else ""
                    for c in changes:
                        text, n = edit(text, chars, tokens, c["start"], c["length"], c["new"], counter.count)
                        encoded += n
                    out.append((before, len(changes), int(tokens[1]), encoded))
                columns = np.array(out, np.int64).reshape(-1, 4).T
                names = ("n_tokens", "n_edits", "new_tokens", "n_encoded")
                yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), **dict(zip(names, columns))})

    joined = docs.select("doc_id", "text").join(own, "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_tokens long, n_edits long, new_tokens long, n_encoded long")
