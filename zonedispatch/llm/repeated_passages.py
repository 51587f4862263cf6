"""Removes passages that already stand earlier in the corpus, by merging sorted suffix runs.

A string of ``length`` bytes that starts earlier, in a smaller doc_id or further up in the same text,
is a repeat, and every byte it covers goes. Sorting the suffixes of all positions would multiply the
corpus a hundredfold, so suffixes start at anchors only: in each window of ``length`` bytes, the
16-byte gram with the smallest hash. Equal windows have their anchor at the same place, so every
repeat shows at an anchor, and one suffix stands for about forty windows.

1. Grams of anchors that occur twice are counted and set in a bit array of fixed size. It only
   spares work: a false hit costs a suffix that turns out to be unique.
2. Each task sorts the suffixes of about ``RUN_BYTES`` of text. Equal ones after the first are repeats
   at once and don't travel. The others leave as front-coded runs, which hold only the words after
   the prefix shared with the suffix before, dealt by ranges of the gram's hash.
3. A loser tree merges the runs of a range. Each suffix carries the place and the value of its first
   difference from the last winner. These codes decide nearly all comparisons, and where two agree
   the bytes up to that place are known to be equal and are not read again.
4. Neighbours that share an anchor but differ further on are compared window by window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from zonedispatch.llm.bits import bit_array, probe
from zonedispatch.llm.text import Texts, gram_hashes, map_texts, mix, pieces

GRAM = 16
RUN_BYTES = 8 << 20
FILTER_BITS = 28
#: The largest code; stands for a run that has ended.
END = 1 << 64
_LOW = np.uint64(0xFFFFFFFF)


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of anchors, the first and last start of the windows each serves, and its gram's hash."""
    count = len(texts.data) - length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = gram_hashes(texts.data, GRAM)
    low = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    width, done = length - GRAM + 1, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    over = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(over, np.maximum(texts.offsets[:-1], texts.offsets[1:] - length + 1), 1)
    np.add.at(over, texts.offsets[1:], -1)
    starts = np.flatnonzero(np.cumsum(over[:count]) == 0)
    if not len(starts):
        return (starts,) * 3 + (grams[:0],)
    at = (low[starts] & _LOW).astype(np.int64)
    change = np.flatnonzero(np.diff(at)) + 1
    first, last = np.append(0, change), np.append(change, len(at)) - 1
    # Anchors have small hashes; mixed once more, they spread evenly over the ranges.
    return at[first], starts[first], starts[last], mix(grams[at[first]]) >> np.uint64(8)


def _words(chars: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of big-endian words of seven bytes."""
    out = np.zeros((len(chars), chars.shape[1] // 7, 8), np.uint8)
    out[:, :, 1:] = chars.reshape(len(chars), -1, 7)
    return out.reshape(len(chars), -1).view(">u8").astype(np.uint64)


def _side(length: int) -> int:
    """Bytes kept on either side of an anchor's gram, in whole words."""
    return -(-(length - GRAM) // 7) * 7


def _suffixes(data, at, first, last, grams, length: int) -> np.ndarray:
    """Each anchor's suffix as words: gram, what follows, what precedes, and the windows served.

    Bytes outside the served windows count as zero.
    """
    side = _side(length)
    spread = np.arange(side)
    right = at[:, None] + GRAM + spread
    left = at[:, None] - 1 - spread
    after = np.where(right < (last + length)[:, None], data[np.minimum(right, len(data) - 1)], 0)
    before = np.where(left >= first[:, None], data[np.maximum(left, 0)], 0)
    served = ((at - first) << 20 | (at - last)).astype(np.uint64)
    return np.column_stack([grams, _words(after), _words(before), served])


def _first_differences(words: np.ndarray) -> np.ndarray:
    """For each row the first word that differs from the row before; the row's length if none does."""
    differs = words[1:] != words[:-1]
    return np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), words.shape[1]))


def _sorted_runs(repeated, length: int, parts: int):
    """Front-coded suffix runs of the texts, and the spans that repeat within a run."""

    def flush(rows):
        docs, at, words = (np.concatenate(x) for x in zip(*rows))
        order = np.lexsort((at, docs))
        keys = words.astype(">u8").view(f"S{8 * words.shape[1]}")[:, 0]
        order = order[np.argsort(keys[order], kind="stable")]
        docs, at, words = docs[order], at[order], words[order]
        again = _first_differences(words) == words.shape[1]
        served = words[again, -1].astype(np.int64)
        known = np.column_stack([docs[again], at[again] - (served >> 20), at[again] - (served & 0xFFFFF) + length])
        docs, at, words = docs[~again], at[~again], words[~again]
        part = (words[:, 0].astype(np.float64) / 2.0**56 * parts).astype(np.int64).clip(0, parts - 1)
        out = {k: [] for k in ("part", "docs", "at", "shared", "tails", "known")}
        for chunk in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            own = words[chunk]
            shared = _first_differences(own)
            tails = own[np.arange(own.shape[1]) >= shared[:, None]]
            row = (int(part[chunk[0]]), docs[chunk], at[chunk], shared.astype(np.uint8), _packed(tails), np.zeros(0, np.int64))
            for k, v in zip(out, row):
                out[k].append(v if k == "part" else v.tobytes())
        if len(known):
            for k, v in zip(out, (int(docs[0]) % parts, b"", b"", b"", b"", _merged(known).tobytes())):
                out[k].append(v)
        return pa.RecordBatch.from_pydict(out, schema=_RUNS)

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for piece, texts in pieces(batch):
                at, first, last, grams = anchors(texts, length)
                keep = probe(repeated.value, grams & np.uint64((1 << FILTER_BITS) - 1))
                at, first, last, grams = at[keep], first[keep], last[keep], grams[keep]
                if len(at):
                    owner = np.searchsorted(texts.offsets, at, "right") - 1
                    words = _suffixes(texts.data, at, first, last, grams, length)
                    rows.append((piece.column("doc_id").to_numpy()[owner], at - texts.offsets[owner], words))
                size += len(texts.data)
                if size >= RUN_BYTES and rows:
                    yield flush(rows)
                    rows, size = [], 0
        if rows:
            yield flush(rows)

    return run


_RUNS = pa.schema([("part", pa.int32()), *((k, pa.binary()) for k in ("docs", "at", "shared", "tails", "known"))])


def _merged(spans: np.ndarray) -> np.ndarray:
    """Unite neighbouring spans (doc, start, end) of a document; spans that stay apart may still overlap."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    new = np.ones(len(spans), bool)
    new[1:] = (spans[1:, 0] != spans[:-1, 0]) | (spans[1:, 1] > spans[:-1, 2])
    starts = np.flatnonzero(new)
    return np.column_stack([spans[starts, 0], spans[starts, 1], np.maximum.reduceat(spans[:, 2], starts)])


def merge_runs(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted word matrices with a loser tree.

    Returns run, row and first difference from the row before, in sorted order. A code holds the
    number of words from the first difference on, then the word there, so the smaller code is the
    smaller row whenever two codes refer to the same earlier winner.
    """
    width = runs[0].shape[1]
    codes, rows = [], []
    for words in runs:
        first = _first_differences(words)
        value = words[np.arange(len(words)), np.minimum(first, width - 1)]
        code = np.where(first < width, ((width - first).astype(np.uint64) << np.uint64(56)) | value, np.uint64(0))
        codes.append([*code.tolist(), END])
        rows.append(words.astype(">u8").tobytes())
    size, stride = 1 << (len(runs) - 1).bit_length(), 8 * width
    heads = [0] * size
    now = [c[0] for c in codes] + [END] * (size - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's code then refers to the winner."""
        if now[a] != now[b]:
            return (a, b) if now[a] < now[b] else (b, a)
        if now[a] in (0, END):
            return a, b
        known = 8 * (width - (now[a] >> 56) + 1)
        x = rows[a][heads[a] * stride + known : (heads[a] + 1) * stride]
        y = rows[b][heads[b] * stride + known : (heads[b] + 1) * stride]
        if x == y:
            now[b] = 0
            return a, b
        if y < x:
            a, b, x, y = b, a, y, x
        apart = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
        word = (len(x) - (apart.bit_length() + 7) // 8) // 8
        left = width - known // 8 - word
        now[b] = left << 56 | int.from_bytes(y[8 * word : 8 * word + 8], "big")
        return a, b

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    order_run, order_row, order_code = [], [], []
    while now[best] != END:
        order_run.append(best)
        order_row.append(heads[best])
        order_code.append(now[best] >> 56)
        heads[best] += 1
        now[best] = codes[best][heads[best]]
        node = (best + size) >> 1
        while node:
            other = losers[node]
            if now[other] < now[best]:
                best, losers[node] = other, best
            elif now[other] == now[best]:
                best, losers[node] = play(best, other)
            node >>= 1
    return np.array(order_run), np.array(order_row), width - np.array(order_code)


def _packed(tails: np.ndarray) -> np.ndarray:
    """Words of seven bytes without their empty eighth, compressed."""
    return np.frombuffer(pa.compress(tails.view(np.uint8).reshape(-1, 8)[:, :7].tobytes(), "zstd"), np.uint8)


def _decoded(shared: np.ndarray, packed: bytes, width: int) -> np.ndarray:
    """Restore the rows of a front-coded run."""
    own = np.arange(width) >= shared[:, None]
    tails = np.zeros((int(own.sum()), 8), np.uint8)
    tails[:, :7] = np.frombuffer(pa.decompress(packed, 7 * len(tails), "zstd"), np.uint8).reshape(-1, 7)
    tails = tails.view(np.uint64)[:, 0]
    out = np.zeros((len(shared), width), np.uint64)
    out[own] = tails
    source = np.maximum.accumulate(np.where(own, np.arange(len(shared))[:, None], 0), axis=0)
    return out[source, np.arange(width)]


def _window_keys(words: np.ndarray, group: np.ndarray, length: int):
    """For each suffix and served window: the suffix, the window's start before the anchor, a content hash."""
    side, reach = _side(length), length - GRAM
    chars = words[:, 1:-1].astype(">u8").view(np.uint8).reshape(len(words), -1, 8)[:, :, 1:].reshape(len(words), 2 * side)
    powers = np.full(side, 0x9E3779B97F4A7C15, np.uint64).cumprod(dtype=np.uint64)
    totals = []
    for half in (chars[:, :side], chars[:, side:]):
        total = np.zeros((len(words), side + 1), np.uint64)
        np.cumsum(mix(half.astype(np.uint64) + np.uint64(1)) * powers, axis=1, out=total[:, 1:])
        totals.append(total)
    before = np.arange(reach, -1, -1)
    served = words[:, -1].astype(np.int64)
    use = (before <= (served >> 20)[:, None]) & (before >= (served & 0xFFFFF)[:, None])
    keys = mix(totals[1][:, before]) + totals[0][:, reach - before] + mix(before.astype(np.uint64))
    keys = mix(keys ^ mix(group.astype(np.uint64))[:, None])
    row, column = np.nonzero(use)
    return row, before[column], keys[use]


def _repeats(length: int):
    """Merge the runs of one range and return the spans that stand earlier, as (doc_id, span)."""
    width = 2 + 2 * _side(length) // 7

    def spans_of(docs, at, words, shared):
        yield np.zeros((0, 3), np.int64)
        equal = np.cumsum(shared < width)
        order = np.lexsort((at, docs, equal))
        docs, at, words, equal = docs[order], at[order], words[order], equal[order]
        again = np.append(False, equal[1:] == equal[:-1])
        served = words[again, -1].astype(np.int64)
        yield np.column_stack([docs[again], at[again] - (served >> 20), at[again] - (served & 0xFFFFF) + length])
        docs, at, words = docs[~again], at[~again], words[~again]
        group = np.cumsum(np.append(True, words[1:, 0] != words[:-1, 0]))
        several = np.bincount(group)[group] > 1
        docs, at, words, group = docs[several], at[several], words[several], group[several]
        order = np.lexsort((at, docs, group))
        docs, at, words, group = docs[order], at[order], words[order], group[order]
        start = 0
        while start < len(group):
            end = int(np.searchsorted(group, group[min(start + 8_000, len(group) - 1)], "right"))
            row, before, keys = _window_keys(words[start:end], group[start:end], length)
            later = np.ones(len(keys), bool)
            later[np.unique(keys, return_index=True)[1]] = False
            row, before = row[later] + start, before[later]
            yield np.column_stack([docs[row], at[row] - before, at[row] - before + length])
            start = end

    def run(table: pa.Table) -> pa.Table:
        found, runs, docs, at = [], [], [], []
        for row in table.to_pylist():
            if row["known"]:
                found.append(np.frombuffer(row["known"], np.int64).reshape(-1, 3))
            if row["docs"]:
                runs.append(_decoded(np.frombuffer(row["shared"], np.uint8), row["tails"], width))
                docs.append(np.frombuffer(row["docs"], np.int64))
                at.append(np.frombuffer(row["at"], np.int64))
        if runs:
            which, row, shared = merge_runs(runs)
            row = np.cumsum([0, *map(len, runs)])[which] + row
            found += spans_of(np.concatenate(docs)[row], np.concatenate(at)[row], np.concatenate(runs)[row], shared)
        spans = np.concatenate(found)
        spans = _merged(spans) if len(spans) else spans
        return pa.table({"doc_id": spans[:, 0], "span": spans[:, 1] << 32 | spans[:, 2]})

    return run


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans of each document that repeat earlier text, as doc_id and spans (start << 32 | end).

    Spans of a document may overlap. Documents without repeats get no row. ``length`` is 32 at least.
    """
    if length < 32:
        raise ValueError("length must be 32 bytes at least")
    docs = docs.select("doc_id", "text")
    parts = 4 * docs.rdd.getNumPartitions()

    def grams(batch, texts):
        found, counts = np.unique(anchors(texts, length)[3], return_counts=True)
        return {"gram": found.view(np.int64), "n": counts}

    seen = map_texts(docs, "gram long, n long", grams).groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")
    bits = bit_array(seen.select(F.col("gram").bitwiseAND((1 << FILTER_BITS) - 1)), 1 << FILTER_BITS)
    repeated = docs.sparkSession.sparkContext.broadcast(bits)
    runs = docs.mapInArrow(
        _sorted_runs(repeated, length, parts), "part int, docs binary, at binary, shared binary, tails binary, known binary"
    )
    spans = runs.groupBy("part").applyInArrow(_repeats(length), "doc_id long, span long")
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _kept(batch: pa.RecordBatch, texts: Texts) -> np.ndarray:
    """Which bytes of a piece no span covers."""
    spans = batch.column("spans")
    counts = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    packed = spans.flatten().to_numpy()
    base = np.repeat(texts.offsets[:-1], counts)
    cover = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(cover, base + (packed >> 32), 1)
    np.add.at(cover, base + (packed & 0xFFFFFFFF), -1)
    return np.cumsum(cover[:-1]) == 0


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The documents with repeated passages cut from their texts.

    All columns stay; n_chars, if there is one, is counted anew. A character that a cut splits goes
    whole. A document of which nothing is left goes; one whose text was null or empty stays as it is.
    """
    joined = docs.join(repeated_spans(docs, length), "doc_id", "left").select(*docs.columns, "spans")

    def run(batches):
        for batch in batches:
            for piece, texts in pieces(batch):
                keep, rest = _kept(piece, texts), []
                for i, text in enumerate(piece.column("text")):
                    start, end = texts.offsets[i], texts.offsets[i + 1]
                    own = keep[start:end]
                    rest.append(text.as_py() if own.all() else texts.data[start:end][own].tobytes().decode(errors="ignore"))
                at = piece.schema.get_field_index("text")
                piece = piece.set_column(at, "text", pa.array(rest, pa.string()))
                stays = np.array([t != "" for t in rest]) | (np.diff(texts.offsets) == 0)
                yield piece.drop_columns(["spans"]).filter(pa.array(stays))

    out = joined.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 100 bytes leaves of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def digest(batch, texts):
        keep = _kept(batch, texts)
        removed = np.append(0, np.cumsum(~keep))
        begins = ~keep
        begins[1:] &= keep[:-1] | np.isin(np.arange(1, len(keep)), texts.offsets)
        begun = np.append(0, np.cumsum(begins))
        start, end = texts.offsets[:-1], texts.offsets[1:]
        return {
            "doc_id": batch.column("doc_id"),
            "n_bytes": end - start,
            "n_removed": removed[end] - removed[start],
            "n_spans": begun[end] - begun[start],
            "kept_sha256": [hashlib.sha256(texts.data[a:b][keep[a:b]].tobytes()).hexdigest() for a, b in zip(start, end)],
        }

    joined = docs.join(repeated_spans(docs), "doc_id", "left")
    return map_texts(joined, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", digest)
