"""Co-borrowed pairs against a self-join in SQL, including a multi-block layout."""

from __future__ import annotations

import pyarrow as pa
import pytest

from lendspark.plans import pairs as P
from lendspark.sources.tables import SCHEMAS
from tests.conftest import data_dir, duck, rows_of, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, sf):
    folder = data_dir(sf)
    got = rows_of_spark(P.co_borrowed_pairs_job(spark, folder))
    want = rows_of_duck(duck(folder), P.CO_BORROWED_PAIRS_SQL)
    assert got == want and len(got) > 0


def test_small_blocks_and_a_heavy_member(spark, monkeypatch):
    monkeypatch.setattr(P, "BOOK_BLOCK", 4)
    monkeypatch.setattr(P, "MEMBERS_PER_BLOCK", 3)
    monkeypatch.setattr(P, "PAIR_CHUNK", 5)
    rows = []
    # Invented loans: one member borrows every book, others borrow overlapping ranges.
    for b in range(15):
        rows.append((f"H{b}", "HEAVY", "t", None, f"P{b:02d}", "E1"))
    for m in range(12):
        for b in range(m % 5, m % 5 + 6):
            rows.append((f"L{m}-{b}", f"M{m}", "t", None, f"P{b:02d}", "E1"))
            rows.append((f"L{m}-{b}x", f"M{m}", "t", None, f"P{b:02d}", "E1"))
    loans = spark.createDataFrame(rows, SCHEMAS["issued_status"])
    got = rows_of_spark(P.co_borrowed_pairs(loans, min_members=3))
    members = {}
    for r in rows:
        members.setdefault(r[4], set()).add(r[1])
    books = sorted(members)
    want = [(a, b, len(members[a] & members[b])) for i, a in enumerate(books) for b in books[i + 1:]
            if len(members[a] & members[b]) >= 3 and len(members[a]) >= 3 and len(members[b]) >= 3]
    assert got == rows_of(want)


def test_a_group_only_gives_qualifying_pairs_however_it_is_cut():
    members = [[0, 1, 3, 5], [0, 1, 5], [1, 3, 5], [0, 3], [0, 1, 3]]
    table = pa.table({"books": pa.array(members, pa.list_(pa.int32()))})
    want = {(a, b): n for b in (1, 3, 5) for a in range(b) if (n := sum(a in m and b in m for m in members)) >= 3}
    for chunk in (1, 2, 100):
        got = P._count_group(1, 2, 3, chunk, table).to_pylist()
        assert {(r["a"], r["b"]): r["common_members"] for r in got} == want and len(got) == len(want)
