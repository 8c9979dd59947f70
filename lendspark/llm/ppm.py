"""How likely texts are under a byte model learned from a corpus: prediction by partial matching.

The model is a trie of byte contexts.  A byte is predicted from the four bytes
before it if it was ever seen there, else the model escapes to three bytes, and
so on down to none.  Each symbol seen after a context leaves half a count to the
escape.  Symbols of a longer context are excluded from the shorter
ones, so all predictions after a context add up to one.

The trie grows with the corpus, so no machine holds it.  Documents are packed in
runs of a few megabytes, and a pack asks for each of its distinct byte groups
(and words, for the unigram score) once:

1. Every pack counts its groups.  The counts are added up over all packs.
2. Groups that end in the same context of two bytes are brought together; there
   the escapes of all longer contexts are known.  Shorter contexts fit into a
   table of 256 x 256 counts, which every task gets.
3. Logarithms of probabilities go back to the packs that asked for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import spans
from lendspark.sources import storage

ORDER = 4  # bytes of the longest context
EDGE = 255  # stands before and after each text; no byte of UTF-8 has this value
PACK_BYTES = 8 << 20
SLICE = 1 << 21  # places looked at together
PACKS_TOGETHER = 500


def _groups(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte of the texts, and their ends, with the ``ORDER`` bytes before it as one number, and its row."""
    begin = offsets[:-1] + (ORDER + 1) * np.arange(len(offsets) - 1)
    padded = np.full(len(data) + (ORDER + 1) * len(begin), EDGE, np.uint8)
    predicted = np.ones(len(padded), bool)
    for i in range(ORDER):
        predicted[begin + i] = False
    inside = predicted.copy()
    inside[begin + ORDER + np.diff(offsets)] = False
    padded[inside] = data
    for a in range(0, len(padded), SLICE):
        at = a + np.flatnonzero(predicted[a : a + SLICE])
        codes = np.zeros(len(at), np.int64)
        for i in range(ORDER, -1, -1):
            codes = codes << 8 | padded[at - i]
        yield codes, np.searchsorted(begin, at, "right") - 1


def _words(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A hash of each word and its row; zero stands for the end of a text."""
    chunk = spans.Chunk(None, data, offsets)
    starts, ends, rows = chunk.words()
    texts = np.arange(len(offsets) - 1)
    yield np.append(spans.hash_spans(data, starts, ends).view(np.int64), np.zeros(len(texts), np.int64)), np.append(rows, texts)


def _distinct(pieces: Iterator[tuple[np.ndarray, np.ndarray]], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key in order, and how often it occurs in rows to ``learn`` from."""
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for codes, rows in pieces:
        known = learn[rows]
        for part, weight in ((codes[known], 1), (codes[~known], 0)):
            found, n = np.unique(part, return_counts=True)
            keys.append(found)
            counts.append(n * weight)
    every, at = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(at, np.concatenate(counts), len(every)).astype(np.int64)


PACKS = ("pack bigint, ids array<bigint>, held_out array<boolean>, ends array<bigint>, text binary, "
         "groups array<bigint>, group_counts array<bigint>, words array<bigint>, word_counts array<bigint>")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for chunk in spans.chunks(batches, size=PACK_BYTES):
        data = spans.LOWER[chunk.data]
        held_out = chunk.rows.column("held_out").fill_null(False)
        learn = ~held_out.to_numpy(zero_copy_only=False).astype(bool)
        columns = [[number], [chunk.rows.column("doc_id").to_pylist()], [held_out.to_pylist()], [chunk.offsets[1:]], [pa.compress(data.tobytes(), "zstd", asbytes=True)]]
        for pieces in (_groups, _words):
            columns += [[x] for x in _distinct(pieces(data, chunk.offsets), learn)]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.int64())] * 4]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], [c.split()[0] for c in PACKS.split(", ")])
        number += 1


def log_probabilities(groups: np.ndarray, counts: np.ndarray, short: np.ndarray) -> np.ndarray:
    """log10 of the probability of each group's last byte after the bytes before it.

    ``groups`` are distinct and hold all that end in the same context of two
    bytes; ``counts`` is how often each was seen, which may be never.
    ``short[a << 8 | b]`` counts byte ``b`` after byte ``a``.
    """
    alone = short.reshape(256, 256).sum(axis=0)
    pairs = np.arange(1 << 16)
    # By length of context: the keys (context and byte), their counts, and what is known of each key's context.
    levels = [(np.arange(256), alone, np.zeros(256, np.int64)), (pairs, short, alone[pairs & 255])]
    for length in range(2, ORDER + 1):
        keys, at = np.unique(groups & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
        shorter, above = levels[-1][:2]
        levels.append((keys, np.bincount(at, counts, len(keys)).astype(np.int64), above[np.searchsorted(shorter, keys & ((1 << 8 * length) - 1))]))
    result, open_ = np.zeros(len(groups)), np.ones(len(groups), bool)
    excluded, excluded_symbols = np.zeros(len(groups)), np.zeros(len(groups))
    for length in range(ORDER, -1, -1):
        keys, seen, below = levels[length]
        context = np.unique(keys >> 8, return_inverse=True)[1]
        total, symbols, next_excluded = (np.bincount(context, x) for x in (seen, seen > 0, np.where(seen > 0, below, 0)))
        at = np.searchsorted(keys, groups & ((1 << 8 * (length + 1)) - 1))
        n, place = seen[at], context[at]
        left_symbols = symbols[place] - excluded_symbols
        everything = total[place] - excluded
        # Where all symbols are excluded, the escape is certain.
        look = np.flatnonzero(open_ & (everything > 0))
        result[look] += np.log10(np.where(n[look] > 0, n[look] - 0.5, left_symbols[look] / 2) / everything[look])
        open_ &= n == 0
        excluded, excluded_symbols = next_excluded[place], symbols[place]
    result[open_] -= np.log10(256 - np.count_nonzero(alone))
    return result


def _model(short: np.ndarray):
    def run(part: pa.Table) -> pa.Table:
        groups = part["key"].to_numpy()
        return pa.table({"key": groups, "value": log_probabilities(groups, part["n"].to_numpy(), short)})

    return run


def _deal(buckets: int):
    """The keys of each pack, dealt to buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts = (batch.column(c)[row].values.to_numpy() for c in ("keys", "counts"))
                bucket = keys % buckets
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                offsets = pa.array(np.append(cuts, len(order)), pa.int32())
                yield pa.record_batch([
                    pa.array(bucket[order][cuts]), batch.column("pack")[row : row + 1].take(pa.array(np.zeros(len(cuts), np.int64))),
                    *(pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (keys, counts)),
                ], ["bucket", "pack", "keys", "counts"])

    return run


DEALT = "bucket bigint, pack bigint, keys array<bigint>, counts array<bigint>"
ANSWERS = "pack bigint, bucket bigint, answers array<double>"


def _answers(asked: pa.Table, values: np.ndarray) -> pa.Table:
    lists = asked["keys"].combine_chunks()
    return pa.table({"pack": asked["pack"], "bucket": asked["bucket"], "answers": pa.ListArray.from_arrays(lists.offsets, pa.array(values))})


def _look_up(asked: pa.Table, model: pa.Table) -> pa.Table:
    keys, values = model["key"].to_numpy(), model["value"].to_numpy()
    order = np.argsort(keys)
    return _answers(asked, values[order][np.searchsorted(keys[order], asked["keys"].combine_chunks().flatten().to_numpy())])


def _add_up(asked: pa.Table) -> pa.Table:
    """To each word asked for, how often all packs have it; and to no pack, how many different words there are."""
    keys, counts = (asked[c].combine_chunks().flatten().to_numpy() for c in ("keys", "counts"))
    _, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, counts)
    size = pa.table({"pack": pa.array([None], pa.int64()), "bucket": asked["bucket"][:1], "answers": pa.array([[float(np.count_nonzero(total))]])})
    return pa.concat_tables([_answers(asked, total[at]), size])


SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _score(buckets: int, tokens: int, vocabulary: int):
    def run(packs: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: packs[name][0] for name in packs.column_names}
        offsets = np.append(0, row["ends"].values.to_numpy())
        data = np.frombuffer(pa.decompress(row["text"].as_py(), int(offsets[-1]), "zstd"), np.uint8)
        n = len(offsets) - 1
        answers = answers.sort_by("bucket")

        def sums(pieces, kind: str, *functions) -> list[np.ndarray]:
            keys = _distinct(pieces(data, offsets), np.zeros(n, bool))[0]
            values = np.empty(len(keys))
            values[np.argsort(keys % buckets, kind="stable")] = answers.filter(pa.compute.equal(answers["kind"], kind))["answers"].combine_chunks().flatten().to_numpy()
            totals = [np.zeros(n) for _ in functions]
            for codes, rows in pieces(data, offsets):
                found = values[np.searchsorted(keys, codes)]
                for total, function in zip(totals, functions, strict=True):
                    total += np.bincount(rows, function(found), n)
            return totals

        (score,) = sums(_groups, "group", lambda x: x)
        length, known, base = sums(_words, "word", np.ones_like, lambda c: c > 0, lambda c: np.log10((c + 1) / (tokens + vocabulary + 1)))
        whole = [pa.array(x.astype(np.int64)) for x in (length, known, np.full(n, tokens))]
        return pa.table([row["ids"].values, row["held_out"].values, *whole, pa.array(base), pa.array(score)], [c.split()[0] for c in SCORES.split(", ")])

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 of the probability of every text, by a model of the texts that are not ``held_out``.

    ``score`` is that of the byte model, ``base_score`` that of single words
    (runs of characters other than ASCII white space, and one end a text) whose
    counts are raised by one; ``n_known`` of ``n_tokens`` words occur in the
    texts learned from, which have ``train_tokens`` in all.  A-Z count as a-z.

    Returns one row per input row.  A null text is an empty one, and a null
    ``held_out`` is false.  Without texts to learn from, every byte has the same
    probability.  Needs ``doc_id`` and ``text``; other columns are not looked at.
    """
    packs = storage.stage(docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(_pack, PACKS), "packs")
    size = packs.agg(
        F.count("*").alias("packs"), F.coalesce(F.sum(F.size("groups") + F.size("words")), F.lit(0)).alias("keys"),
        F.coalesce(F.sum(F.aggregate("word_counts", F.lit(0).cast("bigint"), lambda a, x: a + x)), F.lit(0)).alias("tokens"),
    ).first()
    buckets = size["keys"] // 1_000_000 * 2 + 15  # odd, as keys are dealt by their remainder

    def dealt(keys: str, counts: str) -> DataFrame:
        return packs.select("pack", F.col(keys).alias("keys"), F.col(counts).alias("counts")).mapInArrow(_deal(buckets), DEALT)

    seen = packs.select(F.explode(F.arrays_zip(F.col("groups").alias("key"), F.col("group_counts").alias("n"))).alias("g")).groupBy("g.key").agg(F.sum("g.n").alias("n"))
    seen = storage.stage(seen, "byte_groups")
    pairs = seen.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()  # at most 65,536 rows
    short = np.zeros(1 << 16, np.int64)
    short[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    # A context of two bytes has at most 2**24 groups.
    context = F.pmod(F.shiftright("key", 8).bitwiseAND(0xFFFF), F.lit(buckets))
    model = seen.groupBy(context).applyInArrow(_model(short), "key bigint, value double")

    # Frequent groups are asked for by every pack, so packs are parted and each part gets the bucket's model.
    parts = size["packs"] // PACKS_TOGETHER + 1
    asked = dealt("groups", "group_counts").withColumn("part", F.pmod(F.xxhash64("pack"), F.lit(parts)))
    offered = model.select("key", "value", F.pmod("key", F.lit(buckets)).alias("bucket"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"))
    group_answers = asked.groupBy("bucket", "part").cogroup(offered.groupBy("bucket", "part")).applyInArrow(_look_up, ANSWERS)
    word_answers = storage.stage(dealt("words", "word_counts").groupBy("bucket").applyInArrow(_add_up, ANSWERS), "word_counts")
    vocabulary = word_answers.where("pack is null").agg(F.sum(F.col("answers")[0])).first()[0] or 0

    answers = group_answers.withColumn("kind", F.lit("group")).unionByName(word_answers.where("pack is not null").withColumn("kind", F.lit("word")))
    texts = packs.select("pack", "ids", "held_out", "ends", "text")
    return texts.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(_score(buckets, size["tokens"], int(vocabulary)), SCORES)


def text_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
