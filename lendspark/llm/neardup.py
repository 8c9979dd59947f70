"""Groups of near-identical documents, found with min-max hashing.

A document's set holds its distinct runs of a few words, lower-cased; three
unless told otherwise.  Two documents are linked when their sets share at least
a given percentage of their union, by default 85, and linked documents form
groups, through others if need be.

Each permutation of the hashes gives two signature values, the smallest and the
largest hash, so half as many permutations are evaluated as with minima alone.
Documents that agree in a band of values are candidates.  Candidate pairs are
not listed, because a template or a much-copied text would have far too many:

1. Documents with equal sets become one node.
2. Every node of a band bucket is joined to the bucket's first node, and the
   components of that graph are clusters.  All links lie inside clusters.
3. The texts of a cluster meet in one task, which searches the links from node
   to node on the full sets.  Only texts that share one of their rarest values
   are compared, and what was reached is dropped, so most pairs never are.
4. A cluster too large for one task is cut into random blocks, twice, which
   joins nearly all that belongs together.  The few nodes left over are then
   compared with the whole cluster, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import spans
from lendspark.operators.components import connected_components
from lendspark.sources import storage

SHINGLE_WORDS = 3
PERCENT = 85
# A band has 3 permutations, that is 6 values.  A pair just similar enough is missed with at most this chance.
PERMUTATIONS, MISSED = 3, 3e-7
BLOCK_SHINGLES = 1_000_000


def bands_for(percent: int) -> int:
    """How many bands find pairs that share ``percent`` of their union: 32 for 85, 50 for 80."""
    agree = min(percent, 99) / 100
    return math.ceil(math.log(MISSED) / math.log1p(-(agree ** (2 * PERMUTATIONS))))


def shingle_sets(chunk: spans.Chunk, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every row; fewer words than a shingle count as one shingle."""
    chunk.data = spans.LOWER[chunk.data]
    starts, ends, rows = chunk.words()
    words = spans.hash_spans(chunk.data, starts, ends)
    shingles = spans.hash_windows(words, size)
    cuts = np.searchsorted(rows, np.arange(chunk.rows.num_rows + 1))
    sets = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(shingles[a : b - size + 1])
            sets.append(found[np.diff(found, prepend=~found[:1]) != 0])
        else:
            sets.append(spans.hash_windows(words[a:b], b - a)[:1] if b > a else words[:0])
    return sets


SIGNATURES = "doc_id bigint, key bigint, n_shingles bigint, node bigint, bands array<bigint>"


def _signatures(size: int, n_bands: int):
    seeds = np.random.RandomState(7).randint(1, 1 << 62, (n_bands * PERMUTATIONS, 2)).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in spans.chunks(batches):
            sets = shingle_sets(chunk, size)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            node = np.zeros(len(sets), np.uint64)
            bands = np.zeros((len(sets), n_bands), np.uint64)
            if len(full):
                values, starts = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                node[full] = spans.mix(np.add.reduceat(spans.mix(values), starts))
                for i, (times, plus) in enumerate(zip(seeds[:, 0] | np.uint64(1), seeds[:, 1], strict=True)):
                    turned = (values ^ plus) * times
                    for extreme in (np.minimum, np.maximum):
                        bands[full, i // PERMUTATIONS] = spans.mix(bands[full, i // PERMUTATIONS] + extreme.reduceat(turned, starts) + np.uint64(i))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * n_bands, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
            rows = chunk.rows
            yield pa.record_batch([rows.column("doc_id"), rows.column("key"), pa.array(sizes, pa.int64()), pa.array(node.view(np.int64), mask=sizes == 0), lists], ["doc_id", "key", "n_shingles", "node", "bands"])

    return run


class _Rarest:
    """Nodes by the rarest values of their sets.

    Two sets that share ``percent`` of their union have one of their rarest
    values in common, if each shows as many as it may lack and one more.  So
    texts that share only a template never meet.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        owner = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.cumsum(sizes) - sizes
        order = np.lexsort((codes, np.bincount(codes)[codes], owner))
        shown = sizes + percent * sizes // -100 + 1
        order = order[np.arange(len(order)) - starts[owner] < shown[owner]]
        self.codes, self.owner = codes[order], owner[order]
        self.cuts = np.append(0, np.cumsum(shown))
        by_code = np.argsort(self.codes, kind="stable")
        self.listed, self.nodes, self.values = self.codes[by_code], self.owner[by_code], int(codes.max()) + 1
        self.drop(np.zeros(len(sizes), bool))

    def drop(self, gone: np.ndarray) -> None:
        """Forget nodes that need not be found again."""
        keep = ~gone[self.nodes]
        self.listed, self.nodes = self.listed[keep], self.nodes[keep]
        self.starts = np.searchsorted(self.listed, np.arange(self.values + 1))

    def near(self, node: int) -> np.ndarray:
        """Nodes that share a rare value with ``node``."""
        own = self.codes[self.cuts[node] : self.cuts[node + 1]]
        first, counts = self.starts[own], self.starts[own + 1] - self.starts[own]
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.unique(self.nodes[at])


def _links(size: int, percent: int):
    """Links that join all nodes of a block that belong together, found on the full sets."""

    def run(block: pa.Table) -> pa.Table:
        nodes, first = np.unique(block["node"].to_numpy(), return_index=True)
        rows = pa.table({"text": block["text"].take(pa.array(first))}).combine_chunks().to_batches()
        sets = [s for chunk in spans.chunks(iter(rows)) for s in shingle_sets(chunk, size)]
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        cuts = np.concatenate(([0], np.cumsum(sizes)))
        rarest, mark = _Rarest(codes, sizes, percent), np.zeros(len(values), bool)
        gone, dropped, n_gone = np.zeros(len(nodes), bool), 0, 0
        found = []
        for start in range(len(nodes)):
            if gone[start]:
                continue
            gone[start], n_gone, reached = True, n_gone + 1, [start]
            while reached:
                at = reached.pop()
                near = rarest.near(at)
                near = near[~gone[near]]
                if not len(near):
                    continue
                own = codes[cuts[at] : cuts[at + 1]]
                mark[own] = True
                counts = sizes[near]
                ends = np.cumsum(counts)
                places = np.repeat(cuts[near] - ends + counts, counts) + np.arange(ends[-1])
                common = np.add.reduceat(mark[codes[places]], ends - counts, dtype=np.int64)
                mark[own] = False
                linked = near[100 * common >= percent * (len(own) + counts - common)]
                found += [(nodes[at], nodes[x]) for x in linked]
                reached += linked.tolist()
                gone[linked] = True
                n_gone += len(linked)
                if n_gone - dropped > (len(nodes) - dropped) // 4:
                    rarest.drop(gone)
                    dropped = n_gone
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"src": pa.array(a, pa.int64()), "dst": pa.array(b, pa.int64())})

    return run


def _search(members: DataFrame, size: int, percent: int) -> DataFrame:
    return members.select("cluster", "block", "node", "text").groupBy("cluster", "block").applyInArrow(_links(size, percent), "src bigint, dst bigint")


def _block(salt: int):
    return F.pmod(F.xxhash64("node", F.lit(salt)), F.col("blocks")).cast("int")


def confirmed_links(members: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Links between the nodes of each cluster; ``members`` has ``cluster``, ``blocks``, ``node`` and ``text``."""
    links = storage.stage(_search(members.withColumn("block", _block(1)), size, percent), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    links = storage.stage(links.unionByName(_search(large.withColumn("block", _block(2)), size, percent)), "links")
    named = large.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = named.groupBy("cluster", "component").count()
    main = counts.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    placed = storage.stage(named.join(main, "cluster").withColumn("block", _block(3)).withColumn("rest", F.col("component") != F.col("main")), "members")
    rests = placed.where("rest").groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) * F.first("blocks") / F.first("size")).cast("int").alias("rests"))
    placed = placed.join(rests, "cluster").withColumn("part", F.pmod(F.xxhash64("node", F.lit(4)), "rests"))
    against = placed.withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)))
    queries = placed.where("rest").withColumn("row", F.col("part")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["cluster", "node", "text", (F.col("row") * F.col("blocks") + F.col("block")).alias("block")]
    return links.unionByName(_search(against.select(*columns).unionByName(queries.select(*columns)), size, percent))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` for every row of ``docs``.

    Documents are linked that share ``percent`` of their runs of ``size`` words.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included; nulls count only where a group has nothing else.  ``kept`` marks
    rows whose ``doc_id`` is that id.  A row without words, or with a null text,
    is linked with nothing.  ``key`` is :func:`spans.row_key` of the row.
    """
    keyed = docs.select("doc_id", "text", spans.row_key("doc_id", "text").alias("key"))
    signed = storage.stage(keyed.mapInArrow(_signatures(size, bands_for(percent)), SIGNATURES), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("src"), F.max("node").alias("last")).where("src < last").select("band", "src")
    clusters = connected_components(banded.join(shared, "band").select("src", F.col("node").alias("dst")))
    members = clusters.withColumnRenamed("component", "cluster").join(nodes.drop("bands"), "node")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("of"))
    members = members.drop("size").join(blocks.withColumnRenamed("of", "size"), "cluster")
    texts = storage.stage(keyed.select("key", "text").join(members, "key"), "members")
    roots = connected_components(confirmed_links(texts, size, percent)).withColumnRenamed("component", "root")
    rooted = signed.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
        F.expr("root is null or doc_id <=> least").alias("kept"), "key", "root",
    )


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-identical documents: the one with the smallest ``doc_id``.

    ``size`` and ``percent`` are those of :func:`near_duplicates`.  Rows without
    words stay.  Columns and their order stay as they are.
    """
    found = near_duplicates(docs, size, percent)
    first = found.where("root is not null").groupBy("root").agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("_key"))
    keys = first.select("_key").unionByName(found.where("root is null").select(F.col("key").alias("_key")).distinct())
    kept = docs.withColumn("_key", spans.row_key("doc_id", "text")).join(keys, "_key", "left_semi")
    words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return kept.where(~words).unionByName(kept.where(words).dropDuplicates(["_key"])).drop("_key")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near-identical documents it belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("key", "root")
