"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits are linked.

Fingerprints are indexed by shared bit patterns. Two of them that differ in at most ``BITS`` places
agree fully in one of ``BITS`` + 1 blocks of bits, so each goes to one node for each block, named by
the block's mask and the bits under it. A node with too many fingerprints is parted again in the same
way by the bits still free, so no node stays large, and no link is lost.

Inside a node one task sorts the fingerprints by Gray rank, which puts similar ones side by side, and
builds further levels over runs of them. A run keeps the bits that all its members share. Comparing
two runs sums the differences of their shared bits; beyond ``BITS`` the whole groups are passed over.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from zonedispatch.llm.components import connected_components
from zonedispatch.llm.text import Texts, map_texts, stored

BITS = 3
SEED = 42
#: Fingerprints that a node may hold before it is parted again.
NODE = 4096
#: Rounds of parting; they leave 20 free bits, so a node holds 2^20 fingerprints at most.
ROUNDS = 4
#: Runs of this many members make up a node of the next level.
FAN = 8
#: Fingerprints a task indexes at once, and pairs it compares at once.
INDEXED, COMPARED = 1 << 18, 1 << 21
#: The bits of a byte, one in each byte of a 64-bit number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def _hashes(text: bytes, shingle: int) -> list[int]:
    words = text.lower().split()
    if len(words) <= shingle:
        return [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    return list(map(xxh64_intdigest, runs, repeat(SEED)))


def _majorities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits that are set in over half of them."""
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    # Bits are summed in bytes, so no sum may cover more than 255 hashes.
    sizes = sizes[filled]
    chunks = -(-sizes // 255)
    own = np.append(0, np.cumsum(chunks))
    step = np.arange(own[-1]) - np.repeat(own[:-1], chunks)
    starts = np.repeat(np.cumsum(sizes) - sizes, chunks) + 255 * step
    sums = np.add.reduceat(_SPREAD[hashes.astype(">u8").view(np.uint8).reshape(-1, 8)], starts, axis=0)
    totals = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64).astype(np.int64), own[:-1], axis=0)
    out[filled] = np.packbits(2 * totals > sizes[:, None], axis=1).view(">u8")[:, 0]
    return out


def _fingerprints(shingle: int):
    def run(batch: pa.RecordBatch, texts: Texts) -> dict:
        hashes = [_hashes(texts.data[a:b].tobytes(), shingle) for a, b in zip(texts.offsets, texts.offsets[1:])]
        sizes = np.array([len(x) for x in hashes], np.int64)
        flat = np.fromiter(chain.from_iterable(hashes), np.uint64, sizes.sum())
        return {"doc_id": batch.column("doc_id"), "bits": _majorities(flat, sizes).view(np.int64)}

    return run


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The SimHash of each text: doc_id and bits.

    A-Z count as lower case. A bit is set if over half of the XXH64 hashes (seed 42) of all runs of
    ``shingle`` words have it. A shorter text has its whole sequence of words as its one run; a text that is
    null or without words has no bit set.
    """
    return map_texts(docs.select("doc_id", "text"), "doc_id long, bits long", _fingerprints(shingle))


def _blocks(free: list[int]) -> list[list[int]]:
    return [list(x) for x in np.array_split(free, BITS + 1)]


def _number(places) -> int:
    """The signed 64-bit number with these bits set."""
    value = sum(1 << int(k) for k in places)
    return value - (1 << 64) if value >> 63 else value


def masks(rounds: int = ROUNDS) -> list[list[tuple[int, int]]]:
    """For each round of parting, pairs of a node's mask and one that fixes a further block of its free bits."""
    out, nodes = [], [frozenset()]
    for _ in range(rounds):
        parted = [(node, node | set(block)) for node in nodes for block in _blocks(sorted(set(range(64)) - node))]
        out.append([(_number(a), _number(b)) for a, b in parted])
        nodes = list({b for _, b in parted})
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[tuple]:
    """Levels of the index from the fingerprints up: shared bits, their mask, first and last child, group."""
    n = len(codes)
    low, high, at = codes, codes, np.arange(n)
    levels = [(codes, np.full(n, ~np.uint64(0)), at, at + 1, groups)]
    while (groups[1:] == groups[:-1]).any():
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
        first = np.flatnonzero(place % FAN == 0)
        low, high = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first)
        groups = groups[first]
        levels.append((low, ~(low ^ high), first, np.append(first[1:], len(place)), groups))
    return levels


def _compare(levels: list[tuple]):
    """Pairs of fingerprints of one group that differ in at most ``BITS`` bits, in blocks."""
    top = np.arange(len(levels[-1][0]))
    open_ = [(len(levels) - 1, top, top)]
    while open_:
        level, a, b = open_.pop()
        if not level:
            yield a, b
            continue
        _, _, first, last, _ = levels[level]
        wide = last[b] - first[b]
        counts = (last[a] - first[a]) * wide
        ends = np.cumsum(counts)
        if len(a) > 1 and ends[-1] > COMPARED:
            half = len(a) // 2
            open_ += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), counts)
        step = np.arange(len(pair)) - np.repeat(ends - counts, counts)
        left, right = first[a][pair] + step // wide[pair], first[b][pair] + step % wide[pair]
        bits, shared = levels[level - 1][:2]
        near = np.bitwise_count((bits[left] ^ bits[right]) & shared[left] & shared[right]) <= BITS
        near &= left < right if level == 1 else left <= right
        if near.any():
            open_.append((level - 1, left[near], right[near]))


def _join(firsts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of the linked members; each member points at its group's first."""
    while True:
        x, y = firsts[a], firsts[b]
        apart = x != y
        if not apart.any():
            return firsts
        a, b = a[apart], b[apart]
        np.minimum.at(firsts, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (firsts != firsts[firsts]).any():
            firsts = firsts[firsts]


def links_within(codes: np.ndarray, nodes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the first that it can reach in its group over steps of ``BITS`` bits."""
    order = np.lexsort((gray_rank(codes), groups))
    codes, nodes, groups = codes[order], nodes[order], groups[order]
    firsts = np.arange(len(codes))
    for a, b in _compare(_levels(codes, groups)):
        firsts = _join(firsts, a, b)
    own = firsts != np.arange(len(codes))
    return nodes[firsts[own]], nodes[own]


def _link(batches):
    """Index whole groups at once; rows arrive sorted by group."""

    def flush(rows):
        codes, nodes, masked, keys = (np.concatenate(x) for x in zip(*rows))
        changes = (masked[1:] != masked[:-1]) | (keys[1:] != keys[:-1])
        a, b = links_within(codes.view(np.uint64), nodes, np.append(0, np.cumsum(changes)))
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    rows, held = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        part = [batch.column(c).to_numpy() for c in ("bits", "node", "mask", "key")]
        if held >= INDEXED:
            # Flush up to the last group that is surely whole.
            last = rows[-1]
            same = (part[2] == last[2][-1]) & (part[3] == last[3][-1])
            end = len(same) if same.all() else int(np.argmin(same))
            rows.append([c[:end] for c in part])
            part = [c[end:] for c in part]
            if len(part[0]):
                yield flush(rows)
                rows, held = [], 0
        rows.append(part)
        held += len(part[0])
    if rows:
        yield flush(rows)


def _placed(prints: DataFrame) -> DataFrame:
    """The nodes of all fingerprints (bits, node, mask, key): those that hold several, parted until small."""
    spark, settled = prints.sparkSession, None
    places = prints.withColumn("mask", F.lit(0).cast("long"))
    for number, parts in enumerate(masks()):
        # A constant table of at most 4^ROUNDS pairs of masks.
        table = spark.createDataFrame(parts, "mask long, next long")
        places = places.join(F.broadcast(table), "mask").select("bits", "node", F.col("next").alias("mask"))
        places = places.withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
        sizes = places.groupBy("mask", "key").count().where("count > 1")
        places = stored(places.join(sizes, ["mask", "key"]), "simhash")
        small = places if number == ROUNDS - 1 else places.where(F.col("count") <= NODE)
        small = small.select("bits", "node", "mask", "key")
        settled = small if settled is None else settled.union(small)
        places = places.where(F.col("count") > NODE)
        if places.isEmpty():
            break
    return settled


def simhash_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``BITS`` bits, directly or over others.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest doc_id of the group). All
    texts without words have the fingerprint zero and so form one group. Further columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle), "simhash")
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "simhash")
    placed = _placed(prints.select("bits", "node"))
    groups = placed.repartition("mask", "key").sortWithinPartitions("mask", "key")
    links = stored(groups.mapInArrow(_link, "a long, b long").distinct(), "simhash")
    found = connected_components(links)
    labels = stored(prints.join(found, "node", "left").select("bits", "n", F.coalesce("component", "node").alias("component_id")), "simhash")

    # Fingerprints of over a thousandth of all documents number under a thousand and come by broadcast, so
    # that no task gets all copies of a text.
    common = 1000 * F.col("n") > prints.agg(F.sum("n")).first()[0]
    busy = F.broadcast(labels.where(common).drop("n"))
    rest = marked.join(busy, "bits", "left_anti").join(labels.where(~common).drop("n"), "bits")
    both = marked.join(busy, "bits").unionByName(rest)
    return both.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of the document table, on three-word shingles."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
