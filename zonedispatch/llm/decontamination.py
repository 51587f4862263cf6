"""Finds benchmark items in documents by spaced seeds, even where words were replaced.

A seed looks at six words of a run of up to eight and ignores the others. Four fixed masks make
four seeds at each word. A document that shares a seed with an item is laid beside the whole item at
that place, and counts as contaminated if ``window`` neighbouring words (the whole item, if it is
shorter) agree in four of five places or more. Case is ignored.

The benchmark is the query set: it passes through the driver in blocks of at most ``BLOCK_WORDS``
words, and each block is compared with all documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonedispatch.llm.text import LOWER, Texts, Words, map_texts, mix, pieces, span_hashes, words

MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 6, 7), (0, 1, 3, 5, 6, 7), (0, 2, 3, 4, 5, 7))
SPAN = 8
BLOCK_WORDS = 1 << 20
_BITS = 24


class Block(NamedTuple):
    """Benchmark items: ids, their words one after the other, and their seeds in sorted order."""

    items: np.ndarray
    firsts: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    known: np.ndarray


def _hashed(texts: Texts) -> tuple[Words, np.ndarray]:
    own = words(texts)
    return own, span_hashes(LOWER[texts.data], own.starts, own.ends)


def _seeds(hashes: np.ndarray, firsts: np.ndarray):
    """Seeds of every mask with the word they start at; seeds stay within a text."""
    ends = np.repeat(firsts[1:], np.diff(firsts))
    for number, mask in enumerate(MASKS):
        count = max(0, len(hashes) - mask[-1])
        seed = np.full(count, number + 1, np.uint64)
        for offset in mask:
            seed = seed * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count]
        at = np.flatnonzero(np.arange(count) + mask[-1] < ends[:count])
        yield mix(seed[at]), at


def _blocks(benchmark: DataFrame):
    rows, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        batch = pa.RecordBatch.from_pydict({"text": pa.array([text], pa.string())})
        hashes = np.concatenate([_hashed(t)[1] for _, t in pieces(batch)])
        rows.append((item, hashes))
        size += len(hashes)
        if size >= BLOCK_WORDS:
            yield _block(rows)
            rows, size = [], 0
    if rows:
        yield _block(rows)


def _block(rows) -> Block:
    firsts = np.cumsum([0, *(len(h) for _, h in rows)])
    hashes = np.concatenate([h for _, h in rows])
    seeds, places = (np.concatenate(x) for x in zip(*_seeds(hashes, firsts)))
    order = np.argsort(seeds, kind="stable")
    known = np.zeros(1 << _BITS, bool)
    known[seeds >> np.uint64(64 - _BITS)] = True
    return Block(np.array([i for i, _ in rows]), firsts, hashes, seeds[order], places[order], known)


def _hits(block: Block, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct alignments: an item, and where its first word would stand among the documents' words."""
    found = []
    for seeds, at in _seeds(hashes, firsts):
        some = block.known[seeds >> np.uint64(64 - _BITS)]
        seeds, at = seeds[some], at[some]
        low = np.searchsorted(block.seeds, seeds, "left")
        counts = np.searchsorted(block.seeds, seeds, "right") - low
        each = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        place = block.places[each]
        item = np.searchsorted(block.firsts, place, "right") - 1
        found.append(np.column_stack([item, np.repeat(at, counts) - (place - block.firsts[item]), np.repeat(at, counts)]))
    hits = np.concatenate(found)
    doc = np.searchsorted(firsts, hits[:, 2], "right") - 1
    hits = np.unique(np.column_stack([doc, hits[:, :2]]), axis=0)
    return hits


def _agreement(block: Block, hashes, firsts, hit, window: int, percent: int) -> tuple[int, int]:
    """First word and number of agreeing words of the item's overlap with a document, if it has one."""
    doc, item, start = hit
    own = block.words[block.firsts[item] : block.firsts[item + 1]]
    low, high = max(start, firsts[doc]), min(start + len(own), firsts[doc + 1])
    same = np.append(0, np.cumsum(own[low - start : high - start] == hashes[low:high]))
    width = min(window, len(own))
    if high - low < width:
        return 0, 0
    good = np.flatnonzero(100 * (same[width:] - same[:-width]) >= percent * width)
    if not len(good):
        return 0, 0
    return int(low - firsts[doc] + good[0]), int(same[good[-1] + width] - same[good[0]])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 80) -> DataFrame:
    """One row for each document and benchmark item that overlap: doc_id, item_id, first_word, n_same.

    first_word is where the overlap begins in the document, n_same how many of its words agree. Null
    or empty texts overlap with nothing, nor do items of fewer than six words, which could
    stand anywhere by chance.
    """
    schema = "doc_id long, item_id long, first_word long, n_same long"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batch, texts, shared=shared):
            own, hashes = _hashed(texts)
            best = {}
            for hit in _hits(shared.value, hashes, own.firsts).tolist():
                at, same = _agreement(shared.value, hashes, own.firsts, hit, window, percent)
                if same > best.get(tuple(hit[:2]), (0, 0))[1]:
                    best[tuple(hit[:2])] = at, same
            rows, items = (np.array([k[i] for k in best], np.int64) for i in (0, 1))
            return {
                "doc_id": batch.column("doc_id").to_numpy()[rows],
                "item_id": shared.value.items[items].astype(np.int64),
                "first_word": np.array([v[0] for v in best.values()], np.int64),
                "n_same": np.array([v[1] for v in best.values()], np.int64),
            }

        out = out.union(map_texts(docs.select("doc_id", "text"), schema, run))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item."""
    found = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return benchmark_overlaps(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
