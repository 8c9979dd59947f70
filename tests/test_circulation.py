"""Batch circulation jobs against a plain loop that applies one call at a time."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendspark.plans import circulation as C
from lendspark.sources.tables import Library, read_table
from tests.conftest import LIBRARY_TABLES, data_dir


def _read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def _len(v, n):
    return v is not None and len(v) > n


class Desk:
    """One-call-at-a-time model of the checkout and return procedures."""

    def __init__(self, folder):
        loans = _read(folder, "issued_status")
        self.loan_ids = {x for x in loans.issued_id if _none(x) is not None}
        self.loan = {}
        for r in loans.itertuples():
            self.loan.setdefault(r.issued_id, (_none(r.issued_book_isbn), _none(r.issued_book_name)))
        self.return_ids = {x for x in _read(folder, "return_status").return_id if _none(x) is not None}
        self.members = {x for x in _read(folder, "members").member_id if _none(x) is not None}
        self.emps = {x for x in _read(folder, "employees").emp_id if _none(x) is not None}
        books = _read(folder, "books")
        self.avail = {}
        for r in books.itertuples():
            self.avail[r.isbn] = self.avail.get(r.isbn, True) and _none(r.status) == "yes"
        self.seen_issue, self.seen_return = set(), set()

    def issue_rejection(self, c):
        iid = _none(c["issued_id"])
        if iid is None:
            return "rejected:null_key"
        if any(_len(_none(c[k]), 50) for k in ("issued_id", "issued_member_id", "issued_book_isbn", "issued_emp_id")) \
                or _len(_none(c["issued_book_name"]), 100):
            return "rejected:too_long"
        if iid in self.loan_ids or iid in self.seen_issue:
            return "rejected:duplicate_key"
        m, e = _none(c["issued_member_id"]), _none(c["issued_emp_id"])
        if (m is not None and m not in self.members) or (e is not None and e not in self.emps):
            return "rejected:unknown_parent"
        return None

    def return_rejection(self, c):
        rid = _none(c["return_id"])
        if rid is None:
            return "rejected:null_key"
        if _len(rid, 50) or _len(_none(c["issued_id"]), 50) or _len(_none(c["book_quality"]), 15):
            return "rejected:too_long"
        if rid in self.return_ids or rid in self.seen_return:
            return "rejected:duplicate_key"
        if _none(c["issued_id"]) is None or c["issued_id"] not in self.loan_ids:
            return "rejected:unknown_loan"
        return None

    def issue(self, c, first_valid_only=False):
        rej = self.issue_rejection(c)
        if c["issued_id"] is not None:
            self.seen_issue.add(c["issued_id"])
        if rej:
            return rej
        isbn = _none(c["issued_book_isbn"])
        if isbn is None or not self.avail.get(isbn, False):
            return "unavailable"
        self.avail[isbn] = False
        return "issued"

    def ret(self, c):
        rej = self.return_rejection(c)
        if c["return_id"] is not None:
            self.seen_return.add(c["return_id"])
        if rej:
            return rej, None
        isbn = self.loan[c["issued_id"]][0]
        if isbn in self.avail:
            self.avail[isbn] = True
        return "returned", isbn


def _calls(folder, name):
    return _read(folder, name).astype(object).where(lambda d: d.notna(), None).to_dict("records")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_issue_batch_matches_loop(spark, sf):
    folder = data_dir(sf)
    desk = Desk(folder)
    want = {c["seq"]: desk.issue(c) for c in sorted(_calls(folder, "issue_requests"), key=lambda c: c["seq"])}
    got = {r.seq: r.outcome for r in C.issue_batch_job(spark, folder).collect()}
    assert got == want
    tables = C.run_issue_batch(spark, folder)
    issued = {s for s, o in want.items() if o == "issued"}
    assert tables["issued_status"].count() == len(_read(folder, "issued_status")) + len(issued)
    lent = {r.isbn for r in tables["books"].where("status = 'no'").select("isbn").collect()}
    calls = {c["seq"]: c for c in _calls(folder, "issue_requests")}
    assert {calls[s]["issued_book_isbn"] for s in issued} <= lent


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_return_batch_matches_loop(spark, sf):
    folder = data_dir(sf)
    desk = Desk(folder)
    want = {}
    for c in sorted(_calls(folder, "return_requests"), key=lambda c: c["seq"]):
        want[c["seq"]] = desk.ret(c)
    got = {r.seq: (r.outcome, r.isbn) for r in C.return_batch_job(spark, folder).collect()}
    assert got == want
    tables = C.run_return_batch(spark, folder)
    n_returned = sum(o == "returned" for o, _ in want.values())
    assert tables["return_status"].count() == len(_read(folder, "return_status")) + n_returned
    assert "book_quality" in tables["return_status"].columns


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_circulation_batch_matches_loop(spark, sf):
    folder = data_dir(sf)
    desk = Desk(folder)
    calls = [("issue", c) for c in _calls(folder, "issue_requests")] + [("return", c) for c in _calls(folder, "return_requests")]
    want = {}
    for kind, c in sorted(calls, key=lambda kc: kc[1]["seq"]):
        if kind == "issue":
            want[c["seq"]] = ("issue", c["issued_id"], _none(c["issued_book_isbn"]), desk.issue(c))
        else:
            o, isbn = desk.ret(c)
            want[c["seq"]] = ("return", c["return_id"], isbn, o)
    got = {r.seq: (r.kind, r.request_id, r.isbn, r.outcome) for r in C.circulation_batch_job(spark, folder).collect()}
    assert got == want
    books = C.run_circulation_batch(spark, folder)["books"]
    final = {r.isbn: r.status for r in books.collect()}
    touched = {v[2] for v in want.values() if v[3] in ("issued", "returned") and v[2] in desk.avail}
    for isbn in touched:
        assert final[isbn] == ("yes" if desk.avail[isbn] else "no"), isbn


def test_rerun_applies_nothing_twice(spark):
    folder = data_dir("sf0.001")
    first = C.run_circulation_batch(spark, folder)
    again = C.run_circulation_batch(spark, folder)
    assert first["issued_status"].count() == again["issued_status"].count()
    assert sorted(first["outcomes"].collect()) == sorted(again["outcomes"].collect())


def test_outcome_messages(spark):
    tables = C.run_return_batch(spark, data_dir("sf0.001"))
    rows = tables["outcomes"].select("outcome", "title", "message").collect()
    for r in rows:
        if r.outcome == "returned":
            assert r.message == (None if r.title is None else f"Thank you for returning {r.title}")
        else:
            assert r.message.startswith("Request rejected: ")


def test_batch_is_known_by_content(spark, scratch):
    """Changed book statuses make a new batch, though no table changes its size."""
    src, folder = data_dir("sf0.001"), f"{scratch}/library"
    for name in LIBRARY_TABLES:
        read_table(spark, src, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    issued = lambda: C.run_issue_batch(spark, folder)["outcomes"].where("outcome = 'issued'").count()
    before = issued()
    assert before > 0 and issued() == before
    books = read_table(spark, src, "books").withColumn("status", F.lit("no"))
    books.coalesce(1).write.mode("overwrite").parquet(f"{folder}/books.parquet")
    spark.catalog.refreshByPath(folder)
    assert issued() == 0


def test_calls_are_looked_up_in_the_tables_once(spark):
    lib = Library(spark, data_dir("sf0.001"))
    part = C.plan_circulation_part(lib.issue_requests, lib.return_requests, lib.loans, lib.returns, lib.books, lib.members, lib.employees)
    files = part["outcomes"].inputFiles()
    assert files and all("/_staged/" in f for f in files)
