"""Data-quality jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from lendspark.operators import integrity
from lendspark.plans import quality as Q
from lendspark.sources.tables import Library
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (Q.load_library_job, Q.LOAD_LIBRARY_SQL),
    (Q.clean_loans_job, Q.CLEAN_LOANS_SQL),
    (Q.conflicting_book_rows_job, Q.CONFLICTING_BOOK_ROWS_SQL),
    (Q.isbn_checksum_audit_job, Q.ISBN_CHECKSUM_AUDIT_SQL),
    (Q.date_anomalies_job, Q.DATE_ANOMALIES_SQL),
    (Q.double_returns_job, Q.DOUBLE_RETURNS_SQL),
    (Q.returns_before_issue_job, Q.RETURNS_BEFORE_ISSUE_SQL),
    (Q.title_mismatches_job, Q.TITLE_MISMATCHES_SQL),
    (Q.shared_titles_job, Q.SHARED_TITLES_SQL),
    (Q.never_lent_books_job, Q.NEVER_LENT_BOOKS_SQL),
    (Q.book_status_reconcile_job, Q.BOOK_STATUS_RECONCILE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert len(got) == len(want)
    assert got == want


def test_repeated_keys_tells_copies_from_other_rows(spark):
    rows = [("A", "x", None), ("A", None, "x"), ("B", "x", None), ("B", "x", None), ("C", "x", "y"), (None, "x", "y"), (None, "x", "z")]
    found = integrity.repeated_keys(spark.createDataFrame(rows, "k string, a string, b string"), "k").collect()
    assert sorted(tuple(r) for r in found) == [("A", True), ("B", False)]


def test_loans_are_shuffled_once_to_be_classified(spark):
    lib = Library(spark, data_dir("sf0.001"))
    classified = Q.classify_loans(lib.loans, lib.members, lib.books, lib.employees)
    assert classified._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
