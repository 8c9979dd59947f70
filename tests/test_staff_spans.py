"""Chains of managers, members by span of months, and unfit values."""

from __future__ import annotations

import re

import pytest

from lendspark.plans import catalog, conformity, spans, staff
from lendspark.sources.tables import BOOK_COLUMNS, Library
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark


def climb(emp_id, branch_of, manager_of):
    """One employee's chain, step by step."""
    chain, last = [], emp_id
    while True:
        boss = manager_of.get(branch_of[last])
        if boss is None:
            return chain, "no_manager"
        if boss == last:
            return chain, "self_managed"
        if boss == emp_id or boss in chain:
            return chain, "cycle"
        if boss not in branch_of:
            return chain, "unknown_manager"
        chain.append(boss)
        last = boss


def test_chains_match_a_loop(spark):
    for employees, branch in [
        (Library(spark, data_dir("odd")).employees, Library(spark, data_dir("odd")).branch),
        # Made-up staff: a chain of 120 managers, a circle of three, and a manager who left.
        (spark.createDataFrame([(f"e{i}", "x", f"b{i}") for i in range(130)] + [("n", None, None)], "emp_id string, emp_name string, branch_id string"),
         spark.createDataFrame([(f"b{i}", f"e{i + 1}" if i < 120 else f"e{120 + (i - 119) % 3}" if i < 123 else "gone" if i < 125 else f"e{i}") for i in range(129)], "branch_id string, manager_id string")),
    ]:
        branch_of = {r.emp_id: r.branch_id for r in employees.collect()}
        manager_of = {r.branch_id: r.manager_id for r in branch.collect()}
        got = {r.emp_id: (r.chain, r.end_reason) for r in staff.management_chain(employees, branch).collect()}
        assert got == {e: climb(e, branch_of, manager_of) for e in branch_of}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_spans_match_sql(spark, sf):
    assert rows_of_spark(spans.active_members_by_span_job(spark, data_dir(sf))) == rows_of_duck(duck(data_dir(sf)), spans.ACTIVE_MEMBERS_BY_SPAN_SQL)


def test_unfit_values(spark):
    folder = data_dir("odd")
    got = rows_of_spark(conformity.conform_values_job(spark, folder))
    assert [r for r in got if r[0] != "catalog_feed"] == rows_of_duck(duck(folder), conformity.CONFORM_TABLES_SQL)
    want = []
    for row in catalog.feed_values(Library(spark, folder).catalog_feed).collect():
        values = [row[c] for c in BOOK_COLUMNS]
        if row.n_fields != 7 or values == BOOK_COLUMNS:
            continue
        for name, limit in (("isbn", 50), ("book_title", 100)):
            if row[name] is not None and len(row[name]) > limit:
                want.append(("catalog_feed", str(row.line_id), name, "too_long", row[name]))
        price = row.rental_price
        if price is not None and not (re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", price) and float(price) < 1e8):
            want.append(("catalog_feed", str(row.line_id), "rental_price", "not_convertible", price))
    assert want and sorted(r for r in got if r[0] == "catalog_feed") == sorted(want)
