"""Stretches of a text that repeat themselves, such as a sentence said five times over.

A *run* is a stretch of words in which words ``period`` apart are the same and
which no neighbouring word continues.  A run from ``s`` with period ``q`` is a
maximal pair: the same words start at ``s`` and at ``s + q``, with different
words before them and after them.  So runs are read off a tree of repeats:

1. The suffixes of each text are sorted by doubling, for many texts at once;
   the words that neighbours in this order share (LCP) span a tree of intervals.
2. The tree is walked bottom-up.  Each interval keeps its positions in order,
   each with its class, the word to its left.  Where two intervals join, places
   next to each other that have different classes are maximal pairs.
3. A pair whose distance is small against its shared words is a run as it is.

Only places next to each other need a look: between the first and the second
round of a run its words cannot start anywhere else.  Intervals whose places lie
too far apart for their longest shared words hold no run and are not walked.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm import spans

_BASE = 0x9E3779B97F4A7C15  # odd, so no power of it loses bits


def _repeated_suffixes(words: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Positions whose next ``least`` words also start elsewhere, sorted so that equal beginnings are together.

    ``ends`` is where the text of each position ends; words of different texts
    must differ.  A few positions with fewer shared words may be among them.
    """
    rank = np.empty(len(words), np.int64)
    order = np.argsort(words)
    rank[order] = _first_of_equal(words[order])
    found, tied, length = [], order, 1
    while True:
        # Sorted by their first ``length`` words; one that is alone with them is in its place.
        same = rank[tied][1:] == rank[tied][:-1]
        alone = ~(np.append(same, False) | np.append(False, same))[: len(tied)]
        if length > least:
            found.append(tied[alone])
        tied = tied[~alone]
        if not len(tied):
            break
        ahead = tied + length
        following = np.where(ahead < ends[tied], rank[np.minimum(ahead, len(rank) - 1)], -1)
        group = rank[tied]
        key = group * (len(rank) + 1) + following + 1
        order = np.argsort(key)
        tied, group, key = tied[order], group[order], key[order]
        rank[tied] = group + _first_of_equal(key) - _first_of_equal(group)
        length *= 2
    places = np.concatenate([np.zeros(0, np.int64), *found])
    return places[np.argsort(rank[places])]


def _first_of_equal(values: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values``, where equal ones begin."""
    at = np.arange(len(values))
    at[1:][values[1:] == values[:-1]] = 0
    return np.maximum.accumulate(at)


def _shared_words(words: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are the same from places ``a`` and ``b`` on, pair by pair, by comparing hashes of ranges."""
    powers = np.full(len(words) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=total[1:])
    low, high = np.minimum(a, b), np.maximum(a, b)
    limit, same = np.minimum(ends[low] - low, ends[high] - high), np.zeros(len(a), np.int64)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step:
        fits = np.flatnonzero(same + step <= limit)
        i, j, n = low[fits], high[fits], same[fits] + step
        equal = (total[i + n] - total[i]) * powers[j - i] == total[j + n] - total[j]
        same[fits[equal]] += step
        step >>= 1
    return same


def _walk(places: list[int], shared: list[int], left: list[int], rounds: int, least: int) -> dict[tuple[int, int], int]:
    """Runs in one tree of intervals, as ``{(start, length): period}``.

    ``shared[i]`` counts the words that ``places[i]`` shares with the place
    before it, and ``left[p]`` is the word before place ``p``.
    """
    runs: dict[tuple[int, int], int] = {}
    intervals: list[list[int]] = []  # places in order, of intervals still open
    links: list[int] = []  # shared words between them

    def look(a: int, b: int, length: int) -> None:
        period = b - a
        if length >= (rounds - 1) * period and length + period >= least and left[a] != left[b]:
            # Twice the period makes a pair of its own; the smallest one counts.
            runs[a, length + period] = min(period, runs.get((a, length + period), period))

    def join(length: int) -> None:
        small, large = sorted((intervals.pop(), intervals.pop()), key=len)
        for place in small:
            at = bisect_left(large, place)
            if at:
                look(large[at - 1], place, length)
            if at < len(large):
                look(place, large[at], length)
        if len(small) < 10:
            for place in small:
                insort(large, place)
        else:
            large.extend(small)
            large.sort()
        intervals.append(large)

    for place, link in zip(places, shared, strict=True):
        while links and links[-1] > link:
            join(links.pop())
        if intervals:
            links.append(link)
        intervals.append([place])
    while links:
        join(links.pop())
    return runs


def find_runs(words: np.ndarray, ends: np.ndarray, rounds: int = 4, least: int = 6) -> np.ndarray:
    """Start, length and smallest period of every run, one per row, in order of start and period.

    A run has at least ``rounds`` full periods and ``least`` words.  ``words``
    holds a 64-bit hash per word, which differs between texts.
    """
    enough = min(max(least - q, (rounds - 1) * q) for q in range(1, least + 1))  # shared words of any run
    places = _repeated_suffixes(words, ends, enough)
    if len(places) < 2:
        return np.zeros((0, 3), np.int64)
    shared = np.append(0, _shared_words(words, ends, places[:-1], places[1:]))
    cuts = np.flatnonzero(shared < enough)
    tree = np.repeat(np.arange(len(cuts)), np.diff(np.append(cuts, len(places))))
    # The nearest places and the most shared words of each tree.
    order = np.lexsort((places, tree))
    distance = np.diff(places[order], append=0)
    distance[np.append(cuts[1:], len(places)) - 1] = len(words)
    shared[cuts] = 0
    close = (rounds - 1) * np.minimum.reduceat(distance, cuts) <= np.maximum.reduceat(shared, cuts)
    left = np.append(np.uint64(0), words[:-1])
    left[np.flatnonzero(np.diff(ends)) + 1] = 0
    left = dict(zip(places.tolist(), left[places].tolist(), strict=True)) if close.any() else {}
    runs = []
    for a, b in zip(cuts[close].tolist(), np.append(cuts[1:], len(places))[close].tolist(), strict=True):
        found = _walk(places[a:b].tolist(), shared[a:b].tolist(), left, rounds, least)
        runs += [(start, length, period) for (start, length), period in found.items()]
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


FOUND = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _collapse(rounds: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in spans.chunks(batches):
            starts, ends, rows = chunk.words()
            n_rows = chunk.rows.num_rows
            bounds = np.searchsorted(rows, np.arange(n_rows + 1))
            words = spans.mix(spans.hash_spans(chunk.data, starts, ends) + spans.mix(rows.astype(np.uint64)))
            runs = find_runs(words, bounds[rows + 1], rounds, least)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            drop = np.cumsum(change[:-1]) > 0
            data, kept = chunk.data.tobytes(), []
            for row in range(n_rows):
                text = data[chunk.offsets[row] : chunk.offsets[row + 1]].split()
                gone = drop[bounds[row] : bounds[row + 1]]
                kept.append(b" ".join([text[i] for i in np.flatnonzero(~gone)] if gone.any() else text))
            owner = rows[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
            columns = [pa.array(runs[:, 0] - bounds[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n_rows + 1)), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            yield pa.record_batch([chunk.rows.column("doc_id"), pa.array(np.diff(bounds)), lists, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, rounds: int = 4, least: int = 6) -> DataFrame:
    """Per row of ``docs``: its number of words, its runs, and its words with every run cut to its first round.

    A run repeats its first ``period`` words at least ``rounds`` times, the last
    time maybe in part, and has at least ``least`` words; ``start`` counts words
    from 0.  Runs may overlap.  Words are runs of characters other than ASCII
    white space and come back joined by one space.  A null or empty text has no
    words and no runs.  Needs ``doc_id`` and ``text``; other columns are not
    looked at.  A text is held whole, at about 100 bytes a word.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapse(rounds, least), FOUND)


def digests(found: DataFrame) -> DataFrame:
    """Of each text with its runs: how many there are, the longest one, and hashes of all runs and of the words left."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    listed = F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
