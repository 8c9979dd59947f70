"""Books borrowed together by many of the same members.

The count of common members of two books is an entry of AᵀA, where A is the
0/1 member-by-book borrowing matrix.  It is computed as a sparse matrix product
by rows rather than by joining every two books of every member:

1. Only books borrowed by at least ``min_members`` members can be part of a
   qualifying pair, so the others are dropped and the rest are numbered, the
   most borrowed first.  A member is the sorted list of their books' numbers.
2. A pair is counted with its less borrowed book.  Books are dealt into groups
   of about ``BOOK_BLOCK``, and a group gets the list of every member who has a
   book in it, up to that book: once, however many of the group they have.
3. A group's pairs are expanded ``PAIR_CHUNK`` at a time with numpy.  All members of a pair are in one group, so its count is final and
   only qualifying pairs leave the task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators.ranking import global_position
from lendspark.sources import storage
from lendspark.sources.tables import Library

BOOK_BLOCK = 1024
# Members whose lists one task deals to the groups.
MEMBERS_PER_BLOCK = 50_000
# Pairs expanded in memory at once inside a group.
PAIR_CHUNK = 4_000_000

COUNT_SCHEMA = "a long, b long, common_members long"

# Ship this module's code to the Python workers with the functions that use
# it, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pair_codes(books: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunk: int) -> Iterator[np.ndarray]:
    """Codes ``b << 32 | a`` of the pairs of each book at ``ends`` with those from ``starts`` on before it, in pieces.

    A piece has at most ``chunk`` pairs, or those of one book of one member.
    """
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    at = 0
    while at < len(ends):
        stop = max(int(np.searchsorted(bounds, bounds[at] + chunk, side="right")) - 1, at + 1)
        sizes = ends[at:stop] - starts[at:stop]
        first = np.repeat(starts[at:stop] - (bounds[at:stop] - bounds[at]), sizes)
        yield np.repeat(books[ends[at:stop]] << 32, sizes) | books[first + np.arange(len(first))]
        at = stop


def _count_group(group: int, groups: int, min_members: int, chunk: int, table: pa.Table) -> pa.Table:
    """The pairs of one group's books with more borrowed ones that have at least ``min_members`` members."""
    lists = table.column("books").combine_chunks()
    books = lists.flatten().to_numpy().astype(np.int64)
    sizes = lists.value_lengths().to_numpy()
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.flatnonzero(books % groups == group)
    ends = ends[np.argsort(books[ends], kind="stable")]
    found, codes, counts = [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    for piece in _pair_codes(books, starts[ends], ends, chunk):
        new, n = np.unique(piece, return_counts=True)
        # Pairs come in order of their second book, so only its last one can go on in the next piece.
        codes, where = np.unique(np.concatenate([codes, new]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        done = np.searchsorted(codes, codes[-1] >> 32 << 32) if len(codes) else 0
        enough = counts[:done] >= min_members
        found.append((codes[:done][enough], counts[:done][enough]))
        codes, counts = codes[done:], counts[done:]
    found.append((codes[counts >= min_members], counts[counts >= min_members]))
    codes, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"a": codes & 0xFFFFFFFF, "b": codes >> 32, "common_members": counts})


def co_borrowed_pairs(loans: DataFrame, min_members: int = 20) -> DataFrame:
    """Pairs isbn_a < isbn_b with at least ``min_members`` common borrowers."""
    if min_members < 1:
        raise ValueError("min_members must be at least 1")
    borrowed = storage.stage(loans.where(F.col("issued_member_id").isNotNull() & F.col("issued_book_isbn").isNotNull()).select(
        F.col("issued_member_id").alias("member_id"), F.col("issued_book_isbn").alias("isbn")
    ).distinct(), "borrowed")
    frequent = borrowed.groupBy("isbn").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_members)
    index = storage.stage(global_position(frequent, [F.desc("n"), F.asc("isbn")], "pos").select("isbn", (F.col("pos") - 1).cast("int").alias("idx")), "book_index")
    n_books = index.count()
    if n_books < 2:
        return loans.sparkSession.createDataFrame([], "isbn_a string, isbn_b string, common_members bigint")
    groups = -(-n_books // BOOK_BLOCK)
    lists = storage.stage(borrowed.join(index, "isbn").groupBy("member_id").agg(F.sort_array(F.collect_list("idx")).alias("books")).where(
        F.size("books") > 1).select("books"), "book_lists")
    # The group of each book, from the last to the second; the first of a member has none before it.
    dealt = lists.repartition(lists.count() // MEMBERS_PER_BLOCK + 1).withColumn(
        "of", F.reverse(F.transform(F.slice("books", 2, F.size("books")), lambda b: b % groups)))
    dealt = dealt.select("books", "of", F.explode(F.array_distinct("of")).alias("group"))
    upto = F.size("books") + 1 - F.array_position("of", F.col("group")).cast("int")
    grouped = dealt.select("group", F.slice("books", F.lit(1), upto).alias("books")).groupBy("group")
    chunk = PAIR_CHUNK

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _count_group(key[0].as_py(), groups, min_members, chunk, table.select(["books"]))

    counts = grouped.applyInArrow(count, COUNT_SCHEMA)
    named = counts.join(index.select(F.col("idx").alias("a"), F.col("isbn").alias("x")), "a").join(
        index.select(F.col("idx").alias("b"), F.col("isbn").alias("y")), "b")
    return named.select(F.least("x", "y").alias("isbn_a"), F.greatest("x", "y").alias("isbn_b"), "common_members")


def co_borrowed_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_borrowed_pairs(Library(spark, data_dir).loans)


CO_BORROWED_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT issued_member_id AS m, issued_book_isbn AS i FROM issued_status
           WHERE issued_member_id IS NOT NULL AND issued_book_isbn IS NOT NULL)
SELECT x.i AS isbn_a, y.i AS isbn_b, COUNT(*) AS common_members
FROM b x JOIN b y ON x.m = y.m AND x.i < y.i
GROUP BY x.i, y.i HAVING COUNT(*) >= 20
"""
