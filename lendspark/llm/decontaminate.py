"""Removal of benchmark passages from training documents, with an FM-index per shard.

A phrase is ``window`` consecutive words of a benchmark item, or the whole item
if it has fewer.  Every shard of documents gets its own index: the words are
sorted by what follows them, a wavelet matrix over the word before each entry
answers rank queries, and all phrases are searched backwards at the same time,
one word per step.  Places are found by stepping back to the next sampled
position.  Documents never leave their partition.

Words that occur in no phrase cannot be part of one, so only runs of phrase
words at least as long as the shortest phrase are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import spans
from lendspark.sources import storage

# Letters, digits and everything beyond ASCII.
WORD = spans.byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
BLOCK_CHARS = 20_000_000  # of benchmark text that is broadcast at once


class FmIndex:
    """An index of a token sequence; tokens are numbers from 2 on, 1 separates texts."""

    def __init__(self, tokens: np.ndarray, every: int = 8):
        tokens = np.append(tokens, 0).astype(np.int64)
        order = self._sorted_suffixes(tokens)
        self.before = tokens[order - 1]
        self.counts = np.concatenate(([0], np.cumsum(np.bincount(tokens))))
        self.sampled = order % every == 0
        self.samples, self.sample_of = order[self.sampled], np.cumsum(self.sampled) - 1
        self.levels = []
        column = self.before
        for bit in reversed(range(int(tokens.max()).bit_length())):
            ones = (column >> bit & 1).astype(bool)
            ranks = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, ranks, len(column) - int(ranks[-1])))
            column = np.concatenate((column[~ones], column[ones]))

    @staticmethod
    def _sorted_suffixes(tokens: np.ndarray) -> np.ndarray:
        """Start positions in the order of what follows; sorted by twice as many tokens in each turn."""
        rank, reach = tokens, 1
        while True:
            after = np.zeros(len(rank), np.int64)
            after[:-reach] = rank[reach:] + 1
            both = rank * (int(rank.max()) + 2) + after
            order = np.argsort(both, kind="stable")
            step = np.diff(both[order], prepend=-1) != 0
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(step) - 1
            reach *= 2
            if step.all() or reach >= len(tokens):
                return order

    def rank(self, token: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each token occurs in the column before the given row."""
        start = np.zeros(len(token), np.int64)
        for bit, ranks, zeros in self.levels:
            ones = (token >> bit & 1).astype(bool)
            start = np.where(ones, zeros + ranks[start], start - ranks[start])
            end = np.where(ones, zeros + ranks[end], end - ranks[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the entries that begin with each phrase; a phrase is a row of tokens."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        known = phrases.max(axis=1, initial=0) < len(self.counts) - 1
        high[~known] = 0
        alive = np.flatnonzero(known)
        for token in phrases.T[::-1]:
            now = token[alive]
            low[alive] = self.counts[now] + self.rank(now, low[alive])
            high[alive] = self.counts[now] + self.rank(now, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the given rows in the sequence."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            token = self.before[rows[walking]]
            rows[walking] = self.counts[token] + self.rank(token, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_of[rows]] + steps


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` values each."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


class Phrases:
    """The distinct phrases of a block of benchmark items, as token numbers, and the items that have each."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        table = pa.table({"text": pa.array([text for _, text in items], pa.string())})
        vocabulary: list[np.ndarray] = []
        found: dict[bytes, set[int]] = {}
        row = 0
        for chunk in spans.chunks(iter(table.to_batches())):
            data = spans.LOWER[chunk.data]
            starts, ends, rows = _lower_words(chunk, data)
            words = spans.hash_spans(data, starts, ends)
            vocabulary.append(words)
            cuts = np.searchsorted(rows, np.arange(chunk.rows.num_rows + 1))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                for i in range(a, max(a + 1, b - window + 1) if b > a else a):
                    found.setdefault(words[i : min(b, i + window)].tobytes(), set()).add(row)
                row += 1
        self.items = [item for item, _ in items]
        self.words = np.unique(np.concatenate(vocabulary)) if vocabulary else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.words & np.uint64(len(self.maybe) - 1)] = True
        self.by_length: dict[int, tuple[np.ndarray, list[list[int]]]] = {}
        for length in sorted({len(x) // 8 for x in found}):
            own = [x for x in found if len(x) == 8 * length]
            tokens = np.searchsorted(self.words, np.frombuffer(b"".join(own), np.uint64)).reshape(-1, length) + 2
            self.by_length[length] = tokens, [sorted(found[x]) for x in own]

    def tokens(self, words: np.ndarray) -> np.ndarray:
        """Token numbers of word hashes; 1 for words of no phrase."""
        out = np.ones(len(words), np.int64)
        at = np.flatnonzero(self.maybe[words & np.uint64(len(self.maybe) - 1)])
        place = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
        out[at] = np.where(self.words[place] == words[at], place + 2, 1)
        return out


def _lower_words(chunk: spans.Chunk, lowered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spans.Chunk(chunk.rows, lowered, chunk.offsets).words(WORD)


def find_phrases(phrases: Phrases, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie inside a phrase, and the distinct pairs of row and item number."""
    inside, pairs = np.zeros(len(words) + 1, np.int64), []
    if not len(words) or not phrases.by_length:
        return inside[:-1].astype(bool), np.zeros((0, 2), np.int64)
    tokens = phrases.tokens(words)
    first = np.flatnonzero((np.diff(tokens > 1, prepend=False) | (np.diff(rows, prepend=-1) != 0)) & (tokens > 1))
    stops = np.flatnonzero(np.append(tokens[1:] == 1, True) | (np.append(np.diff(rows), 1) != 0))
    stops = stops[tokens[stops] > 1] + 1
    long = stops - first >= min(phrases.by_length)
    first, counts = first[long], (stops - first)[long]
    if not len(first):
        return inside[:-1].astype(bool), np.zeros((0, 2), np.int64)
    # Runs one after the other, with one separator after each.
    places = _expand(first, counts + 1)
    sequence = np.append(tokens, 1)[places]
    sequence[np.cumsum(counts + 1) - 1] = 1
    index = FmIndex(sequence)
    for length, (wanted, items) in phrases.by_length.items():
        low, high = index.search(wanted)
        hit = np.flatnonzero(high > low)
        if not len(hit):
            continue
        counts = (high - low)[hit]
        at = places[index.locate(_expand(low[hit], counts))]
        np.add.at(inside, at, 1)
        np.add.at(inside, at + length, -1)
        which = np.unique(np.column_stack((np.repeat(hit, counts), rows[at])), axis=0)
        pairs += [(row, item) for phrase, row in which.tolist() for item in items[phrase]]
    return np.cumsum(inside[:-1]) > 0, np.unique(np.array(pairs, np.int64).reshape(-1, 2), axis=0)


FOUND = {"n_words": "bigint", "hit_starts": "array<int>", "hit_ends": "array<int>", "items": "array<bigint>"}


def _scan(block, window: int):
    """Adds the hits of one block of benchmark items to those that earlier blocks have left in the columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = None
        for chunk in spans.chunks(batches):
            phrases = phrases or Phrases(block.value, window)
            data = spans.LOWER[chunk.data]
            starts, ends, rows = _lower_words(chunk, data)
            inside, pairs = find_phrases(phrases, spans.hash_spans(data, starts, ends), rows)
            n, before = chunk.rows.num_rows, chunk.rows.to_pydict() if "items" in chunk.rows.schema.names else None
            cuts = np.searchsorted(rows, np.arange(n + 1))
            out = {name: chunk.rows.column(name) for name in chunk.rows.schema.names if name not in FOUND}
            hit_starts, hit_ends, items = [[] for _ in range(n)], [[] for _ in range(n)], [[] for _ in range(n)]
            for row, item in pairs.tolist():
                items[row].append(phrases.items[item])
            touched = {row for row, _ in pairs.tolist()}
            for row in range(n) if before else touched:
                own = inside[cuts[row] : cuts[row + 1]]
                if before:
                    own = own.copy()
                    for a, b in zip(before["hit_starts"][row], before["hit_ends"][row], strict=True):
                        own[a:b] = True
                    items[row] += before["items"][row]
                edge = np.diff(own.astype(np.int8), prepend=0, append=0)
                hit_starts[row], hit_ends[row] = np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()
            items = [list(dict.fromkeys(x)) for x in items]
            out |= {"n_words": pa.array(np.diff(cuts), pa.int64()), "hit_starts": pa.array(hit_starts, pa.list_(pa.int32())), "hit_ends": pa.array(hit_ends, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.int64()))}
            yield pa.record_batch(list(out.values()), list(out))

    return run


def _chained(steps: list):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def _search(docs: DataFrame, benchmark: DataFrame, window: int, block_chars: int, last: list, schema: str) -> DataFrame:
    """Scan ``docs`` for one block of benchmark items after the other; ``last`` steps follow the last scan.

    What a scan finds is written down before the next one, so no task ever holds
    more than one block.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    numbered = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    found = _schema(docs, FOUND)
    for block in range(blocks):
        items = sorted({(r.item_id, r.text) for r in numbered.where(F.col("block") == block).collect()}, key=repr)
        shared = docs.sparkSession.sparkContext.broadcast(items)
        if block < blocks - 1:
            docs = storage.stage(docs.mapInArrow(_scan(shared, window), found), "scanned")
            shared.destroy()
    return docs.mapInArrow(_chained([_scan(shared, window), *last]), schema)


def _schema(docs: DataFrame, added: dict[str, str]) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{name} {kind}" for name, kind in added.items())])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, the word spans that are benchmark text, and the ``items`` found.

    Spans are ``hit_starts`` and ``hit_ends`` (exclusive), counted in words, merged
    and in order.  Words are runs of letters, digits and characters beyond ASCII;
    A-Z count as lower case.  A null text has no words; an item without words is
    never found.  ``docs`` needs ``text``; columns with the names of those added
    are replaced.  ``benchmark`` (``item_id``, ``text``) is broadcast in blocks of
    about ``block_chars`` characters, each searched in turn.
    """
    docs = docs.drop(*FOUND)
    return _search(docs, benchmark, window, block_chars, [], _schema(docs, FOUND))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        hits = [i for i, x in enumerate(batch.column("hit_starts").to_pylist()) if x]
        for i in hits:
            one = batch.slice(i, 1)
            raw = texts[i].encode()
            chunk = next(spans.chunks(iter([one])))
            starts, ends, _ = _lower_words(chunk, spans.LOWER[chunk.data])
            kept, at = [], 0
            for a, b in zip(one.column("hit_starts")[0].as_py(), one.column("hit_ends")[0].as_py(), strict=True):
                kept.append(raw[at : starts[a]])
                at = ends[b - 1]
            texts[i] = b"".join([*kept, raw[at:]]).decode()
        out = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in FOUND} | {"text": pa.array(texts, pa.string())}
        yield pa.record_batch(list(out.values()), list(out))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; see :func:`find_benchmark`."""
    docs = docs.drop(*FOUND)
    return _search(docs, benchmark, window, block_chars, [_remove], _schema(docs, {}))


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are benchmark text, and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate(F.zip_with("hit_ends", "hit_starts", lambda b, a: b - a), F.lit(0).cast("bigint"), lambda n, x: n + x)
    names = F.array_join(F.sort_array(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.size("hit_starts") > 0).alias("contaminated"))
