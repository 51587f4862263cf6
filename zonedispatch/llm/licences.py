"""Finds the licence of each file from its notices, or from the licence file nearest above it.

Files are compared with licence texts, headings and notices by the cosine of TF-IDF vectors: every line, every
two lines in a row, every paragraph, every block between blank lines, and the whole file. So a notice may be
wrapped, stand in a comment above code, or be a licence's full text. Lines that name a copyright holder do not count.

Word weights come from document frequencies over all files. The vectors are sparse: only words
of the templates have a place of their own, all others add to a passage's length as the rarest words. A file without
a notice takes the licence of the closest directory above that has a licence file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from zonedispatch.llm.licence_texts import TEMPLATES
from zonedispatch.llm.text import IS_SPACE, LOWER, Texts, map_texts, span_hashes, stored

#: Says that there is some owner, but no licence. It counts only where no other template fits.
NO_LICENCE = "NOASSERTION"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\..*)?$"
_IN_WORD = np.array([chr(b).isalnum() or b in b".-" or b > 127 for b in range(256)])


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms (letters, digits, and dots or dashes between them), and where each starts."""
    data = np.insert(LOWER[texts.data], texts.offsets[1:], 10)
    inner = np.zeros(len(data) + 2, bool)
    inner[1:-1] = _IN_WORD[data]
    joint = np.isin(data, list(b".-"))
    after = np.append(inner[2:], False)[: len(data)]
    apart = np.flatnonzero(joint & ~after)
    inner[apart + 1] = False
    starts, ends = np.flatnonzero(inner[1:] & ~inner[:-1]), np.flatnonzero(inner[:-1] & ~inner[1:])
    owner = np.searchsorted(texts.offsets + np.arange(len(texts.offsets)), starts, "right") - 1
    return span_hashes(data, starts, ends), starts - owner


def _terms_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _terms(Texts(data, np.array([0, len(data)])))[0]


def _places(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each term's place in the sorted vocabulary, or the vocabulary's size."""
    at = np.searchsorted(vocabulary, hashes).clip(0, len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def _without_holders(texts: Texts, hashes: np.ndarray, starts: np.ndarray, edges: np.ndarray):
    """The terms but for those of lines like ``Copyright 2020 Ann``, and the line of each."""
    line = np.searchsorted(edges, starts, "right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    digits = np.append(0, np.cumsum((texts.data >= 48) & (texts.data < 58)))
    ends = np.append(edges[1:], len(texts.data))
    own = line[first[hashes[first] == _terms_of("copyright")[0]]]
    holder = np.zeros(len(edges), bool)
    holder[own] = digits[ends[own]] > digits[edges[own]]
    keep = ~holder[line]
    return hashes[keep], line[keep]


def _passages(texts: Texts, line: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages to compare: their first term, the term after their last, and their text."""
    first = np.flatnonzero(np.diff(line, prepend=-1))
    lines = line[first]
    owner = np.searchsorted(texts.offsets, edges[lines], "right") - 1
    solid = np.append(0, np.cumsum(~IS_SPACE[texts.data]))
    blank = np.cumsum(np.diff(solid[np.append(edges, len(texts.data))]) == 0)
    new_text = np.diff(owner, prepend=-1) != 0
    even = np.arange(len(lines)) % 2 == 0
    cuts = [
        np.ones(len(lines), bool),
        even,
        ~even,
        np.diff(lines, prepend=-1) != 1,
        np.diff(blank[lines], prepend=-1) != 0,
        new_text,
    ]
    begins = [np.flatnonzero(cut | new_text) for cut in cuts]
    spans = np.concatenate([np.stack([first[b], np.append(first[b], len(line))[1:], owner[b]], axis=1) for b in begins])
    return tuple(np.unique(spans, axis=0).T)


def notices_found(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """The best notice of each file that has one: path, licence and similarity (``least`` to 1).

    A passage is compared with templates of half to twice its number of terms. Of equally similar notices the
    first in the file counts.
    """
    terms = [_terms_of(text) for _, text in templates]
    sizes = np.array([len(t) for t in terms])
    vocabulary = np.unique(np.concatenate(terms))
    size = len(vocabulary)
    files = files.select("path", "text")

    def present(batch, texts):
        hashes, starts = _terms(texts)
        place = _places(hashes, vocabulary)
        owner = np.searchsorted(texts.offsets, starts, "right") - 1
        pairs = np.unique((owner * (size + 1) + place)[place < size])
        return {"place": np.append(np.arange(size), size), "n": np.append(np.bincount(pairs % (size + 1), minlength=size), batch.num_rows)}

    counts = dict(map_texts(files, "place long, n long", present).groupBy("place").agg(F.sum("n")).collect())
    total = counts.get(size, 0)
    weights = np.log((1 + total) / (1 + np.array([counts.get(i, 0) for i in range(size)]))) + 1
    rarest = np.log(1 + total) + 1
    known = np.stack([np.bincount(np.searchsorted(vocabulary, t), minlength=size) for t in terms]) * weights
    known /= np.linalg.norm(known, axis=1, keepdims=True)
    names = np.array([name for name, _ in templates], object)
    squares = np.append(weights, rarest) ** 2
    # What one occurrence of each word adds to the product with each template.
    gains = np.pad(known * weights, ((0, 0), (0, 1)))

    def best(batch, texts):
        hashes, starts = _terms(texts)
        edges = np.union1d(np.flatnonzero(texts.data == 10), texts.offsets[:-1])
        hashes, line = _without_holders(texts, hashes, starts, edges)
        place = _places(hashes, vocabulary)
        begin, end, owner = _passages(texts, line, edges)

        def sums(values):
            total = np.append(0, np.cumsum(values[place]))
            return total[end] - total[begin]

        # Repeated words make a vector longer than this, so no passage that fits is missed.
        shortest = (least - 1e-6) * np.sqrt(sums(squares))
        fits = np.zeros(len(begin), bool)
        for n, gain in zip(sizes, gains):
            alike = (2 * (end - begin) >= n) & (end - begin <= 2 * n)
            if alike.any():
                fits |= alike & (sums(gain) >= shortest)
        found = []
        for i in np.flatnonzero(fits):
            times = np.bincount(place[begin[i] : end[i]], minlength=size + 1)
            vector, n = times[:size] * weights, end[i] - begin[i]
            close = known @ vector / np.sqrt((vector**2).sum() + times[size] * rarest**2)
            close[(2 * n < sizes) | (n > 2 * sizes) | (close < least)] = 0
            # Another licence, however weak its match, comes before the note that there is none.
            top = np.lexsort((-close, names == NO_LICENCE, close == 0))[0]
            if close[top]:
                found.append((owner[i], names[top] == NO_LICENCE, -round(close[top], 6), begin[i], names[top]))
        chosen = {}
        for text, _, similarity, _, name in sorted(found):
            chosen.setdefault(text, (name, min(1.0, -similarity)))
        return {
            "path": batch.column("path").take(pa.array(list(chosen), pa.int64())),
            "licence": pa.array([name for name, _ in chosen.values()], pa.string()),
            "similarity": pa.array([similarity for _, similarity in chosen.values()], pa.float64()),
        }

    return map_texts(files, "path string, licence string, similarity double", best)


def file_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Each file's licence: path, licence, similarity and found_in.

    found_in is the file's own path, or the directory that the licence was inherited from. Files
    without either have nulls. Rows with a null path are left out; paths use ``/`` and must be unique.
    """
    files = files.where("path is not null").select("path", "text")
    own = stored(notices_found(files, templates, least), "licences")
    name, folder = F.regexp_extract("path", "[^/]*$", 0), F.regexp_replace("path", "/?[^/]*$", "")
    paths = files.select("path", folder.alias("folder"))
    granted = own.where(name.rlike(LICENCE_FILE)).select(folder.alias("above"), "licence", "path")
    granted = granted.groupBy("above").agg(F.min_by("licence", "path").alias("inherited"))

    # Directories are far fewer than files, so their ancestors are joined once for each directory.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    folders = paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(granted, "above").groupBy("folder").agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("near"))
    return paths.join(own, "path", "left").join(nearest, "folder", "left").select(
        "path",
        F.coalesce("licence", "near.inherited").alias("licence"),
        "similarity",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("found_in"),
    )
