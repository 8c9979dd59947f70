"""CSV loading and commit-once writes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from lendspark.sources import storage
from lendspark.sources.tables import SCHEMAS


def write(path, text):
    with open(path, "wb") as f:
        f.write(text.encode("utf-8"))


def test_materialize_refuses_overwrite(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    storage.materialize(df, f"{scratch}/t")
    with pytest.raises(AnalysisException):
        storage.materialize(df, f"{scratch}/t")


def test_commit_once_builds_once(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return {"a": spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")}

    first = storage.commit_once(spark, f"{scratch}/batch", build)
    again = storage.commit_once(spark, f"{scratch}/batch", build)
    assert len(calls) == 1 and first["a"].collect() == again["a"].collect()


def test_conform_reports_bad_and_long_values(spark):
    from lendspark.operators.integrity import conform
    # Invented raw member rows: a bad date, an over-long id and a clean row.
    raw = spark.createDataFrame([("C1", "A", "x", "2024-01-31"), ("C2", "B", None, "31/01/2024"),
                                 ("C" * 51, "C", "y", None)], "member_id string, member_name string, member_address string, reg_date string")
    rows, bad = conform(raw, SCHEMAS["members"])
    assert [tuple(r) for r in rows.collect()] == [("C1", "A", "x", dt.date(2024, 1, 31))]
    assert sorted((r.member_name, [tuple(x) for x in r.unfit]) for r in bad.collect()) == [
        ("B", [("reg_date", "not_convertible", "31/01/2024")]), ("C", [("member_id", "too_long", "C" * 51)])]


def test_admit_labels_incoming_rows(spark):
    from lendspark.operators.integrity import RULES, admit
    d = dt.date(2024, 1, 1)
    loans = spark.createDataFrame([("L1", "C1", "t", d, "P1", "E1")], "issued_id string, issued_member_id string, issued_book_name string, issued_date date, issued_book_isbn string, issued_emp_id string")
    members = spark.createDataFrame([("C1",)], "member_id string")
    books = spark.createDataFrame([("P1",)], "isbn string")
    emps = spark.createDataFrame([("E1",)], "emp_id string")
    # Invented incoming loans covering each rejection.
    new = spark.createDataFrame([
        (1, None, "C1", "t", d, "P1", "E1"), (2, "L" * 51, "C1", "t", d, "P1", "E1"), (3, "L1", "C1", "t", d, "P1", "E1"),
        (4, "L2", "C9", "t", d, "P1", "E1"), (5, "L3", "C1", "t", d, "P1", None), (6, "L3", "C1", "t", d, "P1", "E1"),
    ], "seq long, issued_id string, issued_member_id string, issued_book_name string, issued_date date, issued_book_isbn string, issued_emp_id string")
    got = {r.seq: r.reject_reason for r in admit(new, loans, RULES["issued_status"],
                                                  {"issued_member_id": members, "issued_book_isbn": books, "issued_emp_id": emps}, "seq").collect()}
    assert got == {1: "null_key", 2: "too_long", 3: "duplicate_key", 4: "unknown_parent", 5: None, 6: "duplicate_key"}


def test_duplicate_keys_with_nulls(spark):
    from lendspark.operators.integrity import duplicate_keys
    # Invented rows: exact copies with nulls are not a conflict; a null against a value is.
    df = spark.createDataFrame([("K1", None, 1), ("K1", None, 1), ("K2", None, 1), ("K2", "x", 1), (None, "a", 1), (None, "b", 1)],
                               "k string, a string, b int")
    assert sorted(r.k for r in duplicate_keys(df, "k").collect()) == ["K2"]
