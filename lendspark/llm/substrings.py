"""Removal of word sequences that occur more than once in a corpus.

A window is ``size`` consecutive words of one document.  Every word covered by
a window whose words also start somewhere else is removed.  Counting all
windows exactly would shuffle several times the corpus, so a count-min sketch
rules out nearly all windows first:

1. Each window is represented by its anchor, the shorter word group inside it
   with the smallest hash.  Equal windows have the same anchor at the same
   place, so an anchor occurs at least as often as any window it stands for,
   and there are about twelve times fewer anchors than windows.
2. Every partition counts its anchors in a sparse count-min sketch.  The
   sketches are merged slice by slice and reduced to one bit per counter:
   whether it reached two.
3. A second pass keeps the windows whose anchor may be repeated and groups them
   exactly, by 128 bits of hash.  An estimate is never too low, so no repeated
   window is lost.

The bits are broadcast.  Their size follows the number of anchors up to
``max_bits``; a larger corpus makes the estimates looser and the second pass
longer, and leaves the result as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import spans
from lendspark.sources import storage

SLICES = 128  # of each row of the sketch
ROWS = 2
PIECE_WINDOWS = 1 << 21  # windows gathered before a task sends them on


def _windows(chunk: spans.Chunk, size: int) -> tuple[np.ndarray, ...]:
    """Word hashes, and per window: first word, its row, anchor position; and the hashes at anchor positions."""
    starts, ends, rows = chunk.words()
    words = spans.hash_spans(chunk.data, starts, ends)
    gram = max(1, size // 3 + 1)
    if len(words) < size:
        none = np.zeros(0, np.int64)
        return words, rows, none, none, np.zeros(0, np.uint64)
    grams = spans.hash_windows(words, gram)
    # The smallest hash of each window, the first one of equal ones: the low bits hold the place.
    least = (grams & ~np.uint64((1 << 26) - 1)) | np.arange(len(grams), dtype=np.uint64)
    span, reach = size - gram + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(rows[: len(words) - size + 1] == rows[size - 1 :])
    anchor = (least[first] & np.uint64((1 << 26) - 1)).astype(np.int64)
    return words, rows, first, anchor, grams


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each hash in either row of a sketch of 2**32 counters a row."""
    return (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32)


def _at_most_twice(cells: np.ndarray) -> np.ndarray:
    cells = np.sort(cells)
    keep = np.ones(len(cells), bool)
    keep[2:] = cells[2:] != cells[:-2]
    return cells[keep]


SKETCH = "part int, cells binary"


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[list[np.ndarray]] = [[] for _ in range(ROWS)]

        def pieces():
            for row, found in enumerate(gathered):
                cells = _at_most_twice(np.concatenate(found)) if found else np.zeros(0, np.uint32)
                found.clear()
                cuts = np.searchsorted(cells, np.arange(1, SLICES, dtype=np.uint32) * np.uint32((1 << 32) // SLICES))
                parts = [x.tobytes() for x in np.split(cells, cuts)]
                yield pa.record_batch([pa.array(range(row * SLICES, (row + 1) * SLICES), pa.int32()), pa.array(parts, pa.binary())], ["part", "cells"])

        for chunk in spans.chunks(batches):
            _, _, _, anchor, grams = _windows(chunk, size)
            if len(anchor):
                for found, cells in zip(gathered, _cells(grams[anchor[np.flatnonzero(np.diff(anchor, prepend=-1))]]), strict=True):
                    found.append(cells)
            if sum(map(len, gathered[0])) > PIECE_WINDOWS:
                yield from pieces()
        yield from pieces()

    return run


def _merge(shift: int):
    """Counters that reached two, of one slice of one row; counters are merged until 2**(32-shift) are left."""

    def run(part: pa.Table) -> pa.Table:
        cells = np.frombuffer(b"".join(part["cells"].to_pylist()), np.uint32)
        number = part["part"][0].as_py()
        width = (1 << 32 >> shift) // SLICES
        counts = np.bincount((cells >> np.uint32(shift)).astype(np.int64) - number % SLICES * width, minlength=width)
        return pa.table({"part": pa.array([number], pa.int32()), "cells": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    return run


def repeated_anchors(docs: DataFrame, size: int, max_bits: int = 1 << 30) -> tuple[np.ndarray, int, int]:
    """One bit per counter of the merged sketch, the shift from hashes to counters, and about how many anchors there are."""
    sketches = storage.stage(docs.select("text").mapInArrow(_sketch(size), SKETCH).where(F.length("cells") > 0), "sketch")
    anchors = int((sketches.where(F.col("part") < SLICES).agg(F.sum(F.length("cells"))).first()[0] or 0) / 4)
    bits = min(max_bits // ROWS, max(SLICES * 8, 1 << (8 * anchors).bit_length())).bit_length() - 1
    merged = sketches.groupBy("part").applyInArrow(_merge(32 - bits), SKETCH)
    table = np.zeros((ROWS * SLICES, (1 << bits) // SLICES // 8), np.uint8)
    for row in merged.toLocalIterator():
        table[row.part] = np.frombuffer(row.cells, np.uint8)
    return table.reshape(-1), 32 - bits, anchors


CANDIDATES = "slice int, key array<bigint>, word array<int>, high array<bigint>, low array<int>, known array<boolean>"


def _candidates(size: int, repeated, shift: int, slices: int):
    """Windows whose anchor may be repeated, dealt by anchor.

    Windows found twice in what a task has gathered are known to be repeated.
    Only the first of them carries its hash on, so a very common window reaches
    the exact pass once per task, not once per document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, row_bits = repeated.value, 1 << (32 - shift)
        gathered: list[tuple[np.ndarray, ...]] = []

        def maybe(hashes: np.ndarray) -> np.ndarray:
            out = np.ones(len(hashes), bool)
            for row, cells in enumerate(_cells(hashes)):
                at = (cells >> np.uint32(shift)).astype(np.int64) + row * row_bits
                out &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            return out

        def pieces():
            if not gathered:
                return
            part, key, word, high, low = (np.concatenate(x) for x in zip(*gathered, strict=True))
            gathered.clear()
            order = np.lexsort((low, high))
            same = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
            known, again = np.zeros(len(order), bool), np.zeros(len(order), bool)
            known[order[1:]] = again[order[1:]] = same
            known[order[:-1]] |= same
            high[again] = low[again] = 0
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            offsets = pa.array(np.append(cuts, len(order)), pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (key, word, high, low, known)]
            yield pa.record_batch([pa.array(part[order][cuts], pa.int32()), *columns], ["slice", "key", "word", "high", "low", "known"])

        held = 0
        for chunk in spans.chunks(batches):
            words, rows, first, anchor, grams = _windows(chunk, size)
            if not len(first):
                continue
            new = np.flatnonzero(np.diff(anchor, prepend=-1))
            keep = np.repeat(maybe(grams[anchor[new]]), np.diff(np.append(new, len(anchor))))
            first, anchor = first[keep], anchor[keep]
            if not len(first):
                continue
            keys = chunk.rows.column("key").to_numpy(zero_copy_only=False)
            before = np.searchsorted(rows, np.arange(len(keys)))
            high, low = (spans.hash_windows(words, size, seed)[first] for seed in (0, 1))
            gathered.append(((spans.mix(grams[anchor]) % np.uint64(slices)).astype(np.int32), keys[rows[first]], (first - before[rows[first]]).astype(np.int32), high.view(np.int64), (low >> np.uint64(33)).astype(np.int32) + 1))
            held += len(first)
            if held > PIECE_WINDOWS:
                yield from pieces()
                held = 0
        yield from pieces()

    return run


FOUND = "key bigint, words array<int>"


def _exact(part: pa.Table) -> pa.Table:
    """Of the windows of one slice, those whose hash occurs again, as lists of first words by document."""
    key, word, high, low, known = (part[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("key", "word", "high", "low", "known"))
    at = np.flatnonzero(low)  # the others are known copies and carry no hash
    order = at[np.lexsort((low[at], high[at]))]
    same = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
    repeated = known.astype(bool).copy()
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    key, word = key[repeated], word[repeated]
    order = np.lexsort((word, key))
    key, word = key[order], word[order]
    cuts = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if len(key) else 0))
    return pa.table({"key": pa.array(key[cuts]), "words": pa.ListArray.from_arrays(pa.array(np.append(cuts, len(key)), pa.int32()), pa.array(word))})


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``(key, words)``: per document key, the first words (from 0) of its windows that also start elsewhere.

    ``docs`` has ``key`` and ``text``.  A document may come in several rows.
    """
    spark = docs.sparkSession
    table, shift, anchors = repeated_anchors(docs, size)
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), anchors // 100_000)
    found = docs.select("key", "text").mapInArrow(_candidates(size, spark.sparkContext.broadcast(table), shift, slices), CANDIDATES)
    return found.groupBy("slice").applyInArrow(_exact, FOUND)


def _cut(size: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept, counts, removed = batch.column("text"), [], [], []
            for text, starts in zip(texts, batch.column("words"), strict=True):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if starts.is_valid:
                    change = np.zeros(n + 1, np.int64)
                    first = np.unique(starts.values.flatten().to_numpy())
                    change[first] += 1
                    change[first + size] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
                counts.append(n)
                removed.append(n - len(words))
                kept.append(b" ".join(words))
            out = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("text", "words", "key")]
            names = [name for name in batch.schema.names if name not in ("text", "words", "key")]
            last = pa.array([x.decode() for x in kept]) if with_text else pa.array([hashlib.sha256(x).hexdigest() for x in kept])
            yield pa.record_batch([*out, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), last], [*names, "n_words", "n_removed", "kept_text" if with_text else "kept_sha256"])

    return run


def remove_repeated_windows(docs: DataFrame, size: int = 35, with_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the words left, joined by one space.

    Returns one row per input row.  Words are runs of characters other than
    ASCII white space.  A null text has no words; texts shorter than a window
    lose nothing; of equal windows none stays, not even the first.  Two rows
    with the same text are two occurrences.  Other columns are not looked at.
    With ``with_text=False`` the SHA-256 of the words left comes instead of them.
    """
    keyed = docs.select(spans.row_key("doc_id", "text").alias("key"), "doc_id", "text")
    found = repeated_windows(keyed, size).groupBy("key").agg(F.collect_list("words").alias("words"))
    last = "kept_text string" if with_text else "kept_sha256 string"
    return keyed.join(found, "key", "left").mapInArrow(_cut(size, with_text), f"doc_id bigint, n_words bigint, n_removed bigint, {last}")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of 35 and more words found elsewhere are gone."""
    return remove_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"), 35, with_text=False)
