"""Scores texts with a bigram model whose counts sit in a log-frequency Bloom filter.

Counting. Tasks count the words and word pairs of runs of text and deal the counts out by hash
ranges; each range adds its counts up. Nothing about the corpus passes through the driver but
counts of counts and the finished filter.

Filter. A pair's count is quantised to steps of a factor of the square root of two, and each step up
to it is one entry, so a pair's count is read by probing step after step until one is missing. Each
hash range builds its own segment of the filter. The filter takes 12 bits an entry and
``filter_bytes`` at most. Corpora whose pairs need more keep the most frequent ones there, and blocks
of texts ask the hash ranges for the counts of the others, so scores don't depend on the filter's size.

Probability of a word after another: ``w * pair count / first word's count + (1 - w) * p(word)``. The
weight w is the chance that the next pair has been seen before, by Good and Turing's estimate.
Word counts are exact; blocks of texts ask the hash ranges for them. Each loses a constant discount, and all
words never seen share what that frees, by how likely their spelling is: a chain over the bytes of a word,
whose chances add up to 1 over all words there could be. So the chances of different texts don't exceed 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from zonedispatch.llm.bits import probe
from zonedispatch.llm.text import IS_SPACE, LOWER, mix, pieces, shingle_hashes, span_hashes, stored, words

RUN_BYTES = 16 << 20
#: The token that ends each text, and stands before its first word.
TEXT_END = np.uint64(0x5851F42D4C957F2D)
LEVELS = 64
BITS_PER_ENTRY, PROBES = 12, 4
#: Kinds of counts: pairs of neighbouring bytes, words, and pairs of words.
BYTES, WORDS, PAIRS = range(3)
#: Stands for every kind of space, and for the edges of a word.
EDGE = 32


class Model(NamedTuple):
    parts: int
    tokens: int
    vocabulary: int
    discount: float
    weight: float
    lowest: int
    bits: bytes
    offsets: np.ndarray
    spelling: np.ndarray


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end before and after each text, and where each text's words begin.

    The tokens of text i are at ``starts[i] + 1`` to ``starts[i + 1]``.
    """
    own = words(texts)
    hashes = span_hashes(LOWER[texts.data], own.starts, own.ends)
    return np.append(TEXT_END, np.insert(hashes, own.firsts[1:], TEXT_END)), own.firsts + np.arange(len(own.firsts))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Each byte with the one before it, as one number; spaces and edges are alike."""
    chars = np.full(len(data) + 2, EDGE, np.uint64)
    chars[1:-1] = np.where(IS_SPACE[data], EDGE, LOWER[data])
    return chars[:-1] << np.uint64(8) | chars[1:]


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _dealt(hashes: np.ndarray, parts: int):
    """Cut sorted hashes into their parts."""
    part = _part(hashes, parts)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield int(part[start]), slice(start, end)


def _run_counts(parts: int):
    def flush(rows, orders):
        out = {"part": [], "size": [], "grams": [], "counts": []}
        for size, runs in zip(orders, zip(*rows)):
            grams, counts = np.unique(np.concatenate(runs), return_counts=True)
            for part, own in _dealt(grams, parts):
                for k, v in zip(out, (part, size, grams[own].tobytes(), counts[own].astype(np.uint32).tobytes())):
                    out[k].append(v)
        return pa.RecordBatch.from_pydict(out, schema=_COUNTS)

    def run(batches):
        rows, seen, letters = [], 0, np.zeros(1 << 16, np.int64)
        for batch in batches:
            for _, texts in pieces(batch):
                tokens = _tokens(texts)[0]
                rows.append((tokens[1:], shingle_hashes(tokens, 2)))
                letters += np.bincount(_byte_pairs(texts.data).astype(np.int64), minlength=1 << 16)
                seen += len(texts.data) + len(texts.offsets)
                if seen >= RUN_BYTES:
                    yield flush(rows, (WORDS, PAIRS))
                    rows, seen = [], 0
        if rows:
            yield flush(rows, (WORDS, PAIRS))
        used = np.flatnonzero(letters)
        if len(used):
            own = (used.astype(np.uint64).tobytes(), np.minimum(letters[used], 2**32 - 1).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_pydict({"part": [0], "size": [BYTES], "grams": [own[0]], "counts": [own[1]]}, schema=_COUNTS)

    return run


_COUNTS = pa.schema([("part", pa.int32()), ("size", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])


def _level(counts: np.ndarray) -> np.ndarray:
    """Steps of the square root of two: 0 for 1, 1 for 2, 2 for 3, 3 for 4 and 5, and so on."""
    return (np.floor(2 * np.log2(counts) + 1e-9).astype(np.int64) - (counts > 1)).clip(0, LEVELS - 1)


def _rounded(level: np.ndarray) -> np.ndarray:
    """The smallest count of a level, not rounded up."""
    return 2.0 ** ((level + (level > 0)) / 2)


def _summed(table: pa.Table) -> pa.Table:
    """Add up the counts of one part."""
    size = table.column("size")[0].as_py()
    grams = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("counts")])
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    grams, counts = grams[starts], np.add.reduceat(counts.astype(np.int64), starts)
    level = _level(counts)
    types = np.bincount(level, minlength=LEVELS)
    mass = np.bincount(level, weights=counts, minlength=LEVELS).astype(np.int64)
    return pa.table({
        "part": pa.array([table.column("part")[0].as_py()], pa.int32()),
        "size": pa.array([size], pa.int32()),
        "grams": pa.array([grams.tobytes()], pa.binary()),
        "counts": pa.array([counts.tobytes()], pa.binary()),
        "types": [types.tolist()],
        "mass": [mass.tolist()],
    })


def _position(grams: np.ndarray, level: int, number: int, size) -> np.ndarray:
    """One of the bits of the entry (gram, level) in a segment of ``size`` bits."""
    salt = (level * PROBES + number + 1) * 0x9E3779B97F4A7C15 % 2**64
    return (mix(grams + np.uint64(salt)) >> np.uint64(32)) * size >> np.uint64(32)


def _segments(lowest: int):
    def run(batches):
        for batch in batches:
            out = []
            for grams, counts in zip(batch.column("grams"), batch.column("counts")):
                grams = np.frombuffer(grams.as_buffer(), np.uint64)
                level = _level(np.maximum(np.frombuffer(counts.as_buffer(), np.int64), 1))
                grams, level = grams[level >= lowest], level[level >= lowest]
                size = -(-int((level - lowest + 1).sum()) * BITS_PER_ENTRY // 64) * 64
                bits = np.zeros(size, bool)
                for step in range(lowest, 1 + level.max(initial=0)):
                    for number in range(PROBES):
                        bits[_position(grams[level >= step], step, number, np.uint64(size)).astype(np.int64)] = True
                out.append(np.packbits(bits, bitorder="little").tobytes())
            yield pa.RecordBatch.from_pydict({"part": batch.column("part"), "bits": pa.array(out, pa.binary())})

    return run


def count_grams(docs: DataFrame, parts: int) -> DataFrame:
    """Counts of all words and pairs in parts by hash, and of all byte pairs in one; ``size`` tells the kind."""
    runs = docs.select("text").mapInArrow(_run_counts(parts), "part int, size int, grams binary, counts binary")
    schema = "part int, size int, grams binary, counts binary, types array<long>, mass array<long>"
    return stored(runs.groupBy("part", "size").applyInArrow(_summed, schema), "ngram-model")


def build_model(counts: DataFrame, parts: int, filter_bytes: int = 256 << 20) -> Model:
    letters = np.zeros(1 << 16)
    for row in counts.where(F.col("size") == BYTES).select("grams", "counts").collect():
        letters[np.frombuffer(row["grams"], np.uint64).astype(np.int64)] = np.frombuffer(row["counts"], np.int64)
    each = counts.where(F.col("size") != BYTES).select("size", F.posexplode(F.arrays_zip("types", "mass")).alias("level", "x"))
    types, mass = np.zeros((3, LEVELS), np.int64), np.zeros((3, LEVELS), np.int64)
    for row in each.groupBy("size", "level").agg(F.sum("x.types").alias("t"), F.sum("x.mass").alias("m")).collect():
        types[row["size"], row.level], mass[row["size"], row.level] = row.t, row.m
    once, twice = types[1, 0], types[1, 1]

    def entries(lowest):
        return (types[2, lowest:] * np.arange(1, LEVELS - lowest + 1)).sum()

    lowest = next(k for k in range(LEVELS + 1) if entries(k) * BITS_PER_ENTRY <= 8 * filter_bytes)
    rows = counts.where(F.col("size") == PAIRS).select("part", "grams", "counts").mapInArrow(_segments(lowest), "part int, bits binary")
    segments = {row.part: row.bits for row in rows.toLocalIterator()}
    sizes = [len(segments.get(part, b"")) for part in range(parts)]
    return Model(
        parts=parts,
        tokens=int(mass[1].sum()),
        vocabulary=int(types[1].sum()),
        discount=float((once + 1) / (once + 2 * twice + 2)),
        weight=float(mass[2, 1:].sum() / (1 + mass[2].sum())),
        lowest=lowest,
        bits=b"".join(segments.pop(p) for p in sorted(segments)),
        offsets=8 * np.cumsum([0, *sizes]).astype(np.uint64),
        spelling=_spelling(letters.reshape(256, 256)),
    )


def _spelling(letters: np.ndarray) -> np.ndarray:
    """log10 of the chance of each byte after another, in words; every word is possible, an empty one isn't."""
    possible = np.tile(~IS_SPACE | (np.arange(256) == EDGE), (256, 1))
    possible[EDGE, EDGE] = False
    counts = np.where(possible, letters + 1, 0)
    return np.log10(np.maximum(counts, 1) / counts.sum(axis=1, keepdims=True))


def _spelling_chances(model: Model, texts) -> np.ndarray:
    """log10 of the chance of each word's bytes, and 0 for the ends of texts."""
    own = words(texts)
    chars = LOWER[texts.data].astype(np.int64)
    inner = np.append(0, np.cumsum(model.spelling[chars[:-1], chars[1:]])) if len(chars) else np.zeros(0)
    first, last = own.starts, own.ends - 1
    chances = model.spelling[EDGE, chars[first]] + inner[last] - inner[first] + model.spelling[chars[last], EDGE]
    return np.insert(chances, own.firsts[1:], 0)


def pair_counts(model: Model, pairs: np.ndarray) -> np.ndarray:
    """Quantised counts of word pairs; 0 for those that the filter doesn't hold."""
    level = np.full(len(pairs), -1)
    part = _part(pairs, model.parts)
    first, size = model.offsets[part], model.offsets[part + 1] - model.offsets[part]
    left = np.flatnonzero(size)
    bits, step = np.frombuffer(model.bits, np.uint8), model.lowest
    while len(left):
        for number in range(PROBES):
            at = first[left] + _position(pairs[left], step, number, size[left])
            left = left[probe(bits, at)]
        level[left] = step
        step += 1
    return np.where(level >= 0, _rounded(level), 0)


def _asked(parts: int, complete: bool, shared):
    """The distinct words of a block of documents and its pairs beyond the filter, dealt out like the counts.

    A complete filter has no pairs beyond it, so tasks then don't load it.
    """

    def run(table: pa.Table) -> pa.Table:
        tokens = [_tokens(texts)[0] for batch in table.to_batches() for _, texts in pieces(batch)]
        found = {WORDS: np.unique(np.concatenate(tokens))}
        if not complete:
            pairs = np.unique(np.concatenate([shingle_hashes(x, 2) for x in tokens]))
            found[PAIRS] = pairs[pair_counts(shared.value, pairs) == 0]
        rows = [(part, size, grams[own].tobytes()) for size, grams in found.items() for part, own in _dealt(grams, parts)]
        part, size, grams = zip(*rows)
        block = [table.column("block")[0].as_py()] * len(rows)
        return pa.table({"part": pa.array(part, pa.int32()), "size": pa.array(size, pa.int32()), "block": block, "grams": pa.array(grams, pa.binary())})

    return run


def _answered(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """The counts of the words or pairs that each block asked for; those never seen are left out."""
    known = [np.frombuffer(x.as_buffer(), np.uint64) for x in counts.column("grams")]
    total = [np.frombuffer(x.as_buffer(), np.int64) for x in counts.column("counts")]
    known, total = (np.concatenate([*x, np.zeros(0, t)]) for x, t in ((known, np.uint64), (total, np.int64)))
    out = {"grams": [], "counts": []}
    for grams in asked.column("grams"):
        grams = np.frombuffer(grams.as_buffer(), np.uint64)
        at = np.searchsorted(known, grams)
        hit = at < len(known)
        hit[hit] = known[at[hit]] == grams[hit]
        out["grams"].append(grams[hit].tobytes())
        out["counts"].append(total[at[hit]].tobytes())
    return pa.table({"block": asked.column("block"), "size": asked.column("size"), **{k: pa.array(v, pa.binary()) for k, v in out.items()}})


def _lookup(answers: pa.Table, size: int):
    """A function from words or pairs to their answered counts; 0 for those without an answer."""
    own = answers.filter(pa.array(answers.column("size").to_numpy() == size))
    known = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in own.column("grams"))])
    total = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x.as_buffer(), np.int64) for x in own.column("counts"))])
    order = np.argsort(known)
    known, total = np.append(known[order], np.uint64(2**64 - 1)), np.append(total[order], 0)

    def counts(grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(known, grams)
        return np.where(known[at] == grams, total[at], 0)

    return counts


def _scored(shared):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        model = shared.value
        words_, pairs = _lookup(answers, WORDS), _lookup(answers, PAIRS)
        out = [_score(model, words_, pairs, *piece) for batch in docs.to_batches() for piece in pieces(batch)]
        return pa.Table.from_batches(out, _SCORES)

    return run


def _score(model: Model, word_counts, rare_counts, batch, texts) -> pa.RecordBatch:
    tokens, starts = _tokens(texts)
    counts = word_counts(tokens)
    before, own = counts[:-1], counts[1:]
    size = max(1, model.tokens)
    alone = np.maximum(own - model.discount, 0) / size
    pairs = shingle_hashes(tokens, 2)
    together, rare = pair_counts(model, pairs), rare_counts(pairs)
    # Rare pairs are rounded like those of the filter.
    together = np.where((together == 0) & (rare > 0), _rounded(_level(np.maximum(rare, 1))), together)
    # A pair is no more frequent than its words; that also bounds what false hits of the filter do.
    follows = np.minimum(together, np.minimum(before, own)) / np.maximum(before, 1)
    known = np.where(own > 0, model.weight * follows + (1 - model.weight) * alone, 1)
    unseen = (1 - model.weight) * model.discount * model.vocabulary / size if model.tokens else 1
    spelt = _spelling_chances(model, texts) if model.tokens else 0
    chance = np.where(own > 0, np.log10(known), np.log10(unseen) + spelt)
    base = np.log10((own + 1) / (model.tokens + model.vocabulary + 1))
    return pa.RecordBatch.from_pydict({
        "doc_id": batch.column("doc_id"),
        "n_tokens": np.diff(starts),
        "n_known": np.add.reduceat((own > 0).astype(np.int64), starts[:-1]),
        "train_tokens": np.full(len(starts) - 1, model.tokens),
        "base_score": np.add.reduceat(base, starts[:-1]),
        "score": np.add.reduceat(chance, starts[:-1]),
    }, schema=_SCORES)


_SCORES = pa.schema([
    ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
    ("base_score", pa.float64()), ("score", pa.float64()),
])


def score_texts(docs: DataFrame, training: Column, filter_bytes: int = 256 << 20) -> DataFrame:
    """Score all texts by a model of those for which ``training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the training texts have),
    train_tokens, base_score (log10 probability under add-one word counts) and score (the model's). A null
    text counts as empty and has its end as only token. Without training texts every score is 0.
    """
    docs = docs.withColumn("training", training).select("doc_id", "text", "training")
    parts = 4 * max(1, docs.rdd.getNumPartitions())
    counts = count_grams(docs.where("training"), parts)
    model = build_model(counts, parts, filter_bytes)
    complete = model.lowest == 0
    shared = docs.sparkSession.sparkContext.broadcast(model)
    del model
    blocks = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("block"))
    asked = blocks.groupBy("block").applyInArrow(_asked(parts, complete, shared), "part int, size int, block long, grams binary")
    known = counts.where(F.col("size") != BYTES).select("part", "size", "grams", "counts")
    known = known.where(F.col("size") == WORDS) if complete else known
    answers = asked.groupBy("part", "size").cogroup(known.groupBy("part", "size")).applyInArrow(
        _answered, "block long, size int, grams binary, counts binary"
    )
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scored(shared), schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document; a seventh of the documents is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
