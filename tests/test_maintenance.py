"""Scripted edits, guarded deletes, stored reports, export and report refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendspark.plans import maintenance as MT
from lendspark.plans.circulation import run_circulation_batch
from lendspark.sources.tables import SCHEMAS, Library
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_blocked_deletes_match_sql(spark, sf):
    folder = data_dir(sf)
    assert rows_of_spark(MT.blocked_loan_deletes_job(spark, folder)) == rows_of_duck(duck(folder), MT.BLOCKED_LOAN_DELETES_SQL)


def test_script_edits_on_invented_rows(spark):
    d = dt.date(2024, 1, 1)
    books = spark.createDataFrame([("978-1-60129-456-2", "Old", "Classic", None, "no", None, None)], SCHEMAS["books"])
    members = spark.createDataFrame([("C103", "Mina Okafor", "4 Elm Row", d), ("C103", "Mina Okafor", "4 Elm Row", d),
                                     ("C104", "Piet Aas", "x", None), (None, "Nobody", "y", d)], SCHEMAS["members"])
    returns = spark.createDataFrame([("RS1", "IS112", None, d, None), ("RS2", "IS200", None, d, None),
                                     ("RS3", None, None, d, None)], SCHEMAS["return_status"])
    loans = spark.createDataFrame([("IS101", "C103", "t", d, "x", "E1"), ("IS101", "C103", "t", d, "x", "E1"),
                                   ("IS102", "C104", "t", d, "x", "E1"), (None, "C1", "t", d, "x", "E1")],
                                  SCHEMAS["issued_status"])
    tables, report = MT.apply_edits(books, members, returns, loans)
    got = {r.table_name: (r.rows_before, r.rows_after, r.rows_changed) for r in report.collect()}
    assert got == {"books": (1, 2, 1), "members": (4, 4, 2), "return_status": (3, 3, 3), "issued_status": (4, 2, 2)}
    assert tables["books"].count() == 2
    q = {r.return_id: r.book_quality for r in tables["return_status"].collect()}
    assert q == {"RS1": "Damaged", "RS2": "Good", "RS3": "Good"}
    assert {r.member_address for r in tables["members"].where("member_id = 'C103'").collect()} == {"125 Oak st"}
    assert sorted(r.issued_id or "" for r in tables["issued_status"].collect()) == ["", "IS102"]


def test_delete_respects_returns(spark):
    d = dt.date(2024, 1, 1)
    loans = spark.createDataFrame([("L1", "C1", "t", d, "x", "E1"), ("L2", "C1", "t", d, "x", "E1"),
                                   ("L3", "C1", "t", d, "x", "E2")], SCHEMAS["issued_status"])
    returns = spark.createDataFrame([("R1", "L1", None, d, None), ("R2", "L1", None, d, None)], SCHEMAS["return_status"])
    kept, blocked = MT.delete_loans(loans, returns, F.col("issued_emp_id") == "E1")
    assert sorted(r.issued_id for r in kept.collect()) == ["L1", "L3"]
    assert [(r.issued_id, r.n_refs) for r in blocked.collect()] == [("L1", 2)]


def test_export_partitions(spark, scratch):
    folder = data_dir("odd")
    loans = Library(spark, folder).loans
    got = {(r.year, r.month): r.row_count for r in MT.export_loans_by_month(loans, f"{scratch}/exp").collect()}
    want = {}
    for r in loans.select("issued_date").collect():
        k = (r.issued_date.year, r.issued_date.month)
        want[k] = want.get(k, 0) + 1
    assert got == want
    MT.export_loans_by_month(loans, f"{scratch}/exp")
    assert MT.current_export(spark, f"{scratch}/exp").count() == loans.count()
