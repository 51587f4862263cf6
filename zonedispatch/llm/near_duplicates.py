"""Near-duplicate documents: a MinHash forest proposes pairs, full shingle sets confirm them.

Each text's set of word shingles gets 128 minimum hashes, dealt over 16 trees. Texts that agree in the
first 4 hashes of a tree form a region. Inside a region the hashes estimate the similarity of texts,
and the best pairs become candidates.

Candidates are settled in two rounds. The first links each text of a region to its most similar
predecessor and to the region's most central text, and confirms these links on the full sets. The
second takes every pair of a region that the first round left in different components and whose
estimate is near the threshold. No partner is capped, yet a group of thousands of copies costs a few
links for each text instead of all pairs. Texts with equal sets are folded into one beforehand.

A region with more than ``REGION`` texts is spread over tasks. The first round takes it in blocks, dealt
anew in each tree. The second sorts it by component, cuts it into tiles and compares every two tiles
that hold more than one component, so no pair of a region is left out, whatever the region's size.

A pair shares a region with a probability of 0.9998 at a similarity of 0.80, and 0.99999 at 0.85.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from zonedispatch.llm.bits import bit_array, probe
from zonedispatch.llm.components import connected_components
from zonedispatch.llm.text import (
    LOWER, Texts, binaries, map_texts, mix, pieces, shingle_hashes, span_hashes, stored, within, words,
)

TREES, HASHES, DEPTH = 16, 128, 4
#: About how many texts are compared with each other in one step.
REGION = 2048
#: Size of the bit array that tells which texts are in a region, so that only their sets are stored: so many
#: bits for each text, and no more than the second number.
TEXT_BITS, MEMBER_BITS = 256, 1 << 28
#: How far an estimate from 128 hashes may fall below a true similarity: four standard deviations.
SLACK = 0.13
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SET_BITS = np.uint64(48)


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles of each text as sorted 48-bit hashes, and where each text starts.

    A-Z count as lower case. A text with fewer than n words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    data = LOWER[texts.data]
    own = words(texts)
    hashes = span_hashes(data, own.starts, own.ends)
    whole = within(own, n)
    shingles, owners = shingle_hashes(hashes, n)[whole], own.owners()[: len(whole)][whole]
    counts = np.diff(own.firsts)
    for length in range(1, min(n, 1 + counts.max(initial=0))):
        short = np.flatnonzero(counts == length)
        if len(short):
            sequence = np.full(len(short), length, np.uint64)
            for k in range(length):
                sequence = mix(sequence ^ hashes[own.firsts[short] + k])
            shingles, owners = np.append(shingles, sequence), np.append(owners, short)
    keys = np.unique((owners.astype(np.uint64) << _SET_BITS) | (shingles >> np.uint64(16)))
    starts = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << _SET_BITS)
    return keys & np.uint64((1 << 48) - 1), starts


def _regions(signature: np.ndarray) -> np.ndarray:
    """Each text's region in each tree."""
    trees = signature.reshape(-1, TREES, HASHES // TREES).astype(np.uint64)
    region = np.broadcast_to(np.arange(1, TREES + 1, dtype=np.uint64), trees.shape[:2])
    for depth in range(DEPTH):
        region = mix(region ^ trees[:, :, depth])
    return region


def _signatures(n: int):
    def run(batch: pa.RecordBatch, texts: Texts) -> dict:
        elements, starts = shingle_sets(texts, n)
        mixed = mix(elements + np.uint64(1))
        sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (mixed, mix(mixed))]
        keys = [(s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums]
        filled = np.flatnonzero(np.diff(starts))
        signature = np.zeros((len(filled), HASHES), np.uint32)
        if len(filled):
            small = (mixed >> np.uint64(32)).astype(np.uint32)
            for k, factor in enumerate(_FACTORS):
                signature[:, k] = np.minimum.reduceat(small * factor, starts[filled])
        own = np.zeros(len(starts), np.int64)
        own[filled + 1] = 1
        at = np.cumsum(own)
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": np.diff(starts).astype(np.int64),
            "key_a": keys[0],
            "key_b": keys[1],
            "regions": binaries(_regions(signature).reshape(-1), at * TREES),
            "sketch": binaries(signature.astype(np.uint8).reshape(-1), at * HASHES),
        }

    return run


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    """A binary column with values of one length as a matrix with a row for each."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return flat.view(dtype).reshape(len(column), -1)


def _places(batches):
    """A row for each text and tree."""
    for batch in batches:
        if batch.num_rows:
            regions = _matrix(batch.column("regions"), np.int64)
            yield pa.RecordBatch.from_pydict({"node": np.repeat(batch.column("node").to_numpy(), TREES), "region": regions.reshape(-1)})


def _closeness(sketches: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(sketches.T)
    equal = [(columns == own[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8) for own in sketches]
    return np.stack(equal) / np.float32(HASHES)


def _spanning_pairs(nodes, groups, sketches, least: float) -> dict | None:
    """Each text with its most similar predecessor and with the region's most central text."""
    close = _closeness(sketches)
    right = np.concatenate([np.arange(len(nodes))] * 2)
    left = np.concatenate([np.tril(close, -1).argmax(axis=1), np.full(len(nodes), close.sum(axis=1).argmax())])
    keep = (close[left, right] >= least) & (left != right)
    left, right = nodes[left[keep]], nodes[right[keep]]
    return {"a": np.minimum(left, right), "b": np.maximum(left, right)} if len(left) else None


def _open_members(nodes, groups, sketches, least: float) -> dict | None:
    """The texts that are similar enough to one of another component, as one block."""
    if (groups == groups[0]).all():
        return None
    open_ = ((_closeness(sketches) >= least) & (groups[:, None] != groups)).any(axis=1)
    nodes = nodes[open_]
    if not len(nodes):
        return None
    block = int(np.bitwise_xor.reduce(mix(nodes.view(np.uint64))).view(np.int64))
    return {"block": np.full(len(nodes), block), "node": nodes}


def _by_group(choose, least: float):
    """Run ``choose`` on each group of texts; rows arrive sorted by group."""

    def flush(rows):
        nodes, components, sketches = (np.concatenate(x) for x in zip(*rows))
        found = choose(nodes, components, sketches, least) if len(nodes) > 1 else None
        return [pa.RecordBatch.from_pydict(found)] if found else []

    def run(batches):
        last, rows = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column("group").to_numpy()
            nodes, components = batch.column("node").to_numpy(), batch.column("component").to_numpy()
            sketches = _matrix(batch.column("sketch"), np.uint8)
            cuts = np.flatnonzero(np.diff(groups)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(groups)]):
                if rows and groups[start] != last:
                    yield from flush(rows)
                    rows = []
                last = groups[start]
                rows.append((nodes[start:end], components[start:end], sketches[start:end]))
        if rows:
            yield from flush(rows)

    return run


def _blocks(regions: DataFrame) -> DataFrame:
    """Regions as groups (node, group); one that is too large for a group is dealt over several."""
    block = F.pmod(F.xxhash64("node", "region"), F.ceil(F.col("count") / REGION))
    return regions.select("node", F.when(F.col("count") > REGION, F.xxhash64("region", block)).otherwise(F.col("region")).alias("group"))


def _open_groups(regions: DataFrame, components: DataFrame) -> DataFrame:
    """Groups (node, group) in which any two texts of a region meet that are in different components."""
    small = regions.where(F.col("count") <= REGION).select("node", F.col("region").alias("group"))
    order = Window.partitionBy("region").orderBy("component", "node")
    tile = F.floor((F.row_number().over(order) - 1) / (REGION // 2))
    large = regions.where(F.col("count") > REGION).join(components, "node")
    large = stored(large.select("region", "node", "component", tile.alias("tile")), "near-duplicates")
    # Tiles are sorted by component, so two hold only one if the first begins with what the second ends with.
    tiles = large.groupBy("region", "tile").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    pairs = tiles.select("region", F.col("tile").alias("a"), "low").join(tiles.select("region", F.col("tile").alias("b"), "high"), "region")
    pairs = pairs.where("a < b and low < high").select("region", F.xxhash64("region", "a", "b").alias("group"), F.explode(F.array("a", "b")).alias("tile"))
    return small.union(large.join(pairs, ["region", "tile"]).select("node", "group"))


def _sets(n: int, members):
    """Full sets of the texts that are in a region, and of the few others that share their bits."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(probe(members.value, batch.column("slot").to_numpy().view(np.uint64))))
            for piece, texts in pieces(batch):
                elements, starts = shingle_sets(texts, n)
                packed = elements.view(np.uint8).reshape(-1, 8)[:, :6]
                yield pa.RecordBatch.from_pydict({"node": piece.column("doc_id"), "elements": binaries(packed.reshape(-1), starts * 6)})

    return run


def _elements(value) -> np.ndarray:
    packed = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, 6)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :6] = packed
    return out.view(np.uint64)[:, 0]


def _confirm(percent: int):
    """Keep the pairs whose full sets are similar enough."""

    def run(batches):
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i, (left, right) in enumerate(zip(batch.column("left"), batch.column("right"))):
                left, right = _elements(left), _elements(right)
                both = np.sort(np.concatenate([left, right]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked[i] = 100 * shared >= percent * (len(left) + len(right) - shared)
            keep = pa.array(linked)
            yield pa.RecordBatch.from_pydict({"a": batch.column("a").filter(keep), "b": batch.column("b").filter(keep)})

    return run


def _links_within(percent: int):
    """Compare all full sets of a block and link each text to the first that it can reach there."""

    def run(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        sets = [_elements(x) for x in block.column("elements")]
        sizes = np.array([len(x) for x in sets])
        owners = np.repeat(np.arange(len(sets)), sizes)
        known, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = np.cumsum(uses > 1) - 1
        owners, column = owners[uses[column] > 1], common[column[uses[column] > 1]]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(common[-1]) + 1, 4096):
            some = (column >= start) & (column < start + 4096)
            has = np.zeros((len(sets), 4096), np.float32)
            has[owners[some], column[some] - start] = 1
            shared += has @ has.T
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(linked, True)
        first, last = np.arange(len(sets)), None
        while last is None or (first != last).any():
            last = first
            first = np.where(linked, first, len(sets)).min(axis=1)
        own = first != np.arange(len(sets))
        return pa.table({"a": nodes[first[own]], "b": nodes[own]})

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept (true
    for that document). Texts that are null, empty or without words have no shingles and stay alone.
    Further columns of the input are ignored; doc_id must be unique.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, key_a long, key_b long, regions binary, sketch binary"
    marked = stored(map_texts(docs, schema, _signatures(shingle)), "near-duplicates")
    equal = ["key_a", "key_b", "n_shingles"]
    firsts = marked.where("n_shingles > 0").groupBy(*equal).agg(F.min(F.struct("doc_id", "regions", "sketch")).alias("x"))
    firsts = stored(firsts.select(*equal, F.col("x.doc_id").alias("node"), "x.regions", "x.sketch"), "near-duplicates")

    places = firsts.select("node", "regions").mapInArrow(_places, "node long, region long")
    sizes = places.groupBy("region").count().where("count > 1")
    regions = stored(places.join(sizes, "region"), "near-duplicates")
    size = min(MEMBER_BITS, TEXT_BITS * (1 + firsts.count()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    members = regions.select(F.col("node").alias("doc_id")).select(slot)
    shared = docs.sparkSession.sparkContext.broadcast(bit_array(members, size))
    marks = docs.withColumn("slot", slot)
    sets = stored(marks.mapInArrow(_sets(shingle, shared), "node long, elements binary"), "near-duplicates")
    shared.destroy()

    def propose(groups: DataFrame, components: DataFrame, choose, schema: str) -> DataFrame:
        rows = groups.join(components, "node").repartition("group").sortWithinPartitions("group", "node")
        return rows.mapInArrow(_by_group(choose, percent / 100 - SLACK), schema).distinct()

    nodes = firsts.select("node", "sketch")
    pairs = propose(_blocks(regions), nodes.withColumn("component", F.col("node")), _spanning_pairs, "a long, b long")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    links = stored(both.mapInArrow(_confirm(percent), "a long, b long"), "near-duplicates")
    found = connected_components(links)

    grouped = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = _open_groups(regions, grouped.select("node", "component"))
    blocks = propose(groups, grouped, _open_members, "block long, node long").join(sets, "node")
    late = stored(blocks.groupBy("block").applyInArrow(_links_within(percent), "a long, b long"), "near-duplicates")
    if not late.isEmpty():
        found = connected_components(found.toDF("a", "b").union(late))

    labels = firsts.join(found, "node", "left").select(*equal, F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return marked.join(labels, equal, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the document table, on three-word shingles at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, percent=85)
