"""Removal of lines that many documents share, such as menus and license notes.

Only hashes of lines are shuffled.  They are range-partitioned and sorted by
line, document and position, so one pass over a partition sees all places of a
line next to each other and counts its documents as they stream by.  A line so
common that it spreads over several partitions is counted in each of them, and
the few counts at partition borders are added up afterwards.

What comes back is small: for each document that loses a line, a compressed
bitmap of the lines it keeps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import spans
from lendspark.sources import storage

LINES = "high bigint, low bigint, doc_id bigint, key bigint, line int"


def _lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in spans.chunks(batches):
            data = spans.LOWER[chunk.data]
            breaks = np.flatnonzero(data == 10)
            starts = np.sort(np.concatenate((chunk.offsets[:-1], breaks + 1)))
            ends = np.sort(np.concatenate((breaks, chunk.offsets[1:])))
            counts = np.bincount(chunk.row_of(breaks), minlength=chunk.rows.num_rows) + 1
            rows = np.repeat(np.arange(len(counts)), counts)
            number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            # Without the white space at both ends.
            solid = np.append(np.flatnonzero(spans.NOT_WHITE[data]), 0)
            first, last = np.searchsorted(solid[:-1], starts), np.searchsorted(solid[:-1], ends)
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            starts, ends = solid[first], np.where(last > first, solid[last - 1] + 1, solid[first])
            keep = np.flatnonzero((last > first) & (chars[ends] - chars[starts] >= min_chars))
            high, low = (spans.hash_spans(data, starts[keep], ends[keep], seed).view(np.int64) for seed in (0, 1))
            at = pa.array(rows[keep])
            yield pa.record_batch([pa.array(high), pa.array(low), chunk.rows.column("doc_id").take(at), chunk.rows.column("key").take(at), pa.array(number[keep], pa.int32())], ["high", "low", "doc_id", "key", "line"])

    return run


PLACES = "high bigint, low bigint, key bigint, line int, first boolean, part int, open boolean, documents bigint"


def _stream(min_docs: int):
    """Places of lines found in ``min_docs`` documents, and of lines that may go on in another partition.

    Lines at a partition's borders are ``open``; one more row, without a key,
    says how many of their documents lie in this partition.  Places in a line's
    first document are ``first``.  Only the places of a line's first ``min_docs``
    documents are ever held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, now, owner, last, documents, held, border, out = TaskContext.get().partitionId(), None, None, None, 0, [], True, []

        def emit(places: list[tuple], is_open: bool) -> None:
            out.extend((*now, key, line, first, part, is_open, None) for key, line, first in places)
            places.clear()

        def end(is_border: bool) -> None:
            if now is not None and is_border:
                emit(held, True)
                out.append((*now, None, None, None, part, True, documents))
            held.clear()

        def batch() -> pa.RecordBatch:
            made = pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, x, strict=True)) for x in out], SCHEMA)
            out.clear()
            return made

        for rows in batches:
            high, low, key, line = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("high", "low", "key", "line"))
            cuts = np.flatnonzero((np.diff(high) != 0) | (np.diff(low) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(high)], strict=True):
                if a == b:
                    continue
                if (high[a], low[a]) != now:
                    end(border)
                    border, now, last, documents = now is None, (high[a], low[a]), None, 0
                keys = key[a:b]
                fresh = last is None
                owner = keys[0] if fresh else owner
                documents += int(np.count_nonzero(np.diff(keys))) + (fresh or int(keys[0] != last))
                last = keys[-1]
                held += zip(keys.tolist(), line[a:b].tolist(), (keys == owner).tolist(), strict=True)
                if border or documents >= min_docs:
                    emit(held, border)
            if out:
                yield batch()
        end(True)
        if out:
            yield batch()

    return run


SCHEMA = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("key", pa.int64()), ("line", pa.int32()), ("first", pa.bool_()), ("part", pa.int32()), ("open", pa.bool_()), ("documents", pa.int64())])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for lines in batch.column("lines"):
            dropped = lines.values.to_numpy()
            keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch([batch.column("key"), pa.array(packed, pa.binary())], ["key", "keep"])


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``(key, keep)``: a compressed bitmap of the lines kept, for documents that lose any.

    Lines are compared without white space at their ends and with A-Z
    lower-cased; those of fewer than ``min_chars`` characters always stay.  A
    line found in ``min_docs`` documents goes everywhere, or everywhere but in
    its first document (by ``doc_id``) with ``keep_first``, which so keeps a text
    whole that repeats a line.  ``docs`` has ``doc_id``, ``text`` and ``key``;
    rows with the same key are one document.
    Lines beyond the end of a bitmap stay.
    """
    lines = docs.select("doc_id", "text", "key").mapInArrow(_lines(min_chars), LINES)
    order = ["high", "low", "doc_id", "key"]
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order, "line")
    places = storage.stage(ordered.mapInArrow(_stream(min_docs), PLACES), "lines")
    # At most two rows per partition.
    borders = places.where("key is null").groupBy("high", "low").agg(F.sum("documents").alias("total"), F.min("part").alias("first_part"))
    dropped = places.drop("documents").where("key is not null").join(F.broadcast(borders), ["high", "low"], "left")
    dropped = dropped.where(~F.col("open") | (F.col("total") >= min_docs))
    if keep_first:
        dropped = dropped.where(~(F.col("first") & (F.col("part") == F.coalesce("first_part", "part"))))
    return dropped.groupBy("key").agg(F.collect_list("line").alias("lines")).mapInArrow(_bitmaps, "key bigint, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
            lines = (text or "").split("\n")
            n = len(lines)
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:n]
                lines = [x for x, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits) :]
                text = "\n".join(lines)
            texts.append(text)
            counts.append(n)
            dropped.append(n - len(lines))
        out = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        del out["keep"], out["key"]
        yield pa.record_batch(list(out.values()), list(out))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that many documents share, and ``n_lines`` (before) and ``n_dropped``.

    See :func:`keep_bitmaps` for what is dropped.  A null text is one empty line
    and stays null.  Needs ``doc_id`` and ``text``; other columns pass through,
    but for ``key``, ``keep``, ``n_lines`` and ``n_dropped``, which are replaced.
    """
    docs = docs.drop("key", "keep", "n_lines", "n_dropped").withColumn("key", spans.row_key("doc_id", "text"))
    # The bitmaps grow with the documents, so they are never broadcast, whatever their guessed size.
    joined = docs.join(keep_bitmaps(docs, min_docs, min_chars, keep_first).hint("merge"), "key", "left")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("key", "keep")]
    return joined.mapInArrow(_apply, ", ".join([*fields, "n_lines bigint", "n_dropped bigint"]))


def common_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses when lines found in ten documents go, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
