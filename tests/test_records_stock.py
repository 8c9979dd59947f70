"""Next loan and member tables, fines, transfers and the word index: against SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lendspark.operators import loans as L
from lendspark.plans import history, records, stock
from lendspark.sources.tables import SCHEMAS, Library
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (history.member_fine_history_job, history.MEMBER_FINE_HISTORY_SQL),
    (stock.branch_transfer_candidates_job, stock.BRANCH_TRANSFER_CANDIDATES_SQL),
    (records.loan_fact_table_job, records.LOAN_FACT_TABLE_SQL),
    (records.anonymise_old_loans_job, records.ANONYMISE_OLD_LOANS_SQL),
]
DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert rows_of_spark(job(spark, folder)) == rows_of_duck(duck(folder), sql)


def test_anonymising_again_changes_nothing(spark):
    lib = Library(spark, data_dir("odd"))
    once = records.anonymise_old_loans(lib.loans, lib.returns)
    assert rows_of_spark(records.anonymise_old_loans(once, lib.returns)) == rows_of_spark(once)


def test_merged_members(spark):
    # Invented people: C2 and C5 are C1 registered again, C3 has no duplicate.
    members = spark.createDataFrame([
        ("C1", "Ana Roy", None, DAY), ("C2", "ANA ROY", "5 Low St", DAY), ("C2", "ANA ROY", "5 Low St", DAY),
        ("C5", " ana roy", "5 low st", None), ("C3", "Bo Lind", "5 Low St", DAY)], SCHEMAS["members"])
    loans = spark.createDataFrame([(i, m, "t", DAY, "x", "E1") for i, m in
                                   [("L1", "C1"), ("L2", "C5"), ("L2", "C5"), ("L3", "C9"), ("L4", None)]], SCHEMAS["issued_status"])
    merge = lambda m, l: records.consolidate_members(m, l, records.member_duplicate_clusters(m))
    tables = merge(members, loans)
    assert rows_of_spark(tables["members"]) == [
        ("C1", "Ana Roy", "5 Low St", DAY, ("C2", "C5"), 2), ("C3", "Bo Lind", "5 Low St", DAY, (), 0)]
    moved = [(r.issued_id, r.issued_member_id) for r in tables["issued_status"].collect()]
    assert sorted(moved, key=str) == [("L1", "C1"), ("L2", "C1"), ("L2", "C1"), ("L3", "C9"), ("L4", None)]
    assert merge(tables["members"], tables["issued_status"])["mapping"].count() == 0


def test_repaired_isbns(spark):
    # Invented catalogue: 12-x and 12-y differ in the last character, "Two" has two ISBNs.
    books = spark.createDataFrame([(i, t, None, None, "yes", None, None) for i, t in
                                   [("11-1", "One"), ("11-1", "One"), ("12-x", "Two"), ("12-y", "two "), ("13-1", None), ("", "")]], SCHEMAS["books"])
    loans = [("L1", "11-7", "Two"), ("L2", "12-z", " ONE"), ("L3", "12-z", "Two"), ("L4", None, "one"), ("L5", "11-1", "x"),
             ("L6", "99", None), ("L7", "11-12", " "), ("L4", None, "one")]
    rows = spark.createDataFrame([(i, "C1", name, DAY, isbn, "E1") for i, isbn, name in loans], SCHEMAS["issued_status"])
    assert rows_of_spark(records.repair_loan_isbns(rows, books)) == [
        ("L1", "11-7", "11-1", "check_digit"), ("L2", "12-z", "11-1", "title"), ("L3", "12-z", None, "none"),
        ("L4", None, "11-1", "title"), ("L6", "99", None, "none"), ("L7", "11-12", None, "none")]


def test_repair_keeps_every_loan_row(spark):
    folder = data_dir("odd")
    broken = records.repair_loan_isbns_job(spark, folder)
    lib = Library(spark, folder)
    assert broken.count() == lib.loans.join(lib.books, lib.loans.issued_book_isbn == lib.books.isbn, "left_anti").select("issued_id").distinct().count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_forecast_beats_last_year(spark, sf):
    lib = Library(spark, data_dir(sf))
    rows = stock.branch_demand_forecast(lib.loans, lib.employees, lib.branch).collect()
    assert len(rows) == len({(r.branch_id, r.month) for r in rows}) == 12 * lib.branch.count()
    assert all(r.forecast_loans >= 0 and (r.actual_loans is None) == (r.month >= dt.date(2026, 6, 1)) for r in rows)
    past = [r for r in rows if r.actual_loans is not None]
    missed = lambda c: sum(abs(r[c] - r.actual_loans) for r in past)
    assert missed("forecast_loans") <= 0.8 * missed("year_before")


def test_forecast_knows_no_later_loans(spark):
    lib = Library(spark, data_dir("odd"))
    forecast = lambda loans: [r[:3] for r in sorted(stock.branch_demand_forecast(loans, lib.employees, lib.branch).where("month < '2026-06-01'").collect())]
    assert forecast(lib.loans) == forecast(lib.loans.where("issued_date < '2025-12-01'"))


def test_word_index(spark):
    books = spark.createDataFrame([(i, t, None, None, "yes", a, None) for i, t, a in [
        ("1", "The the café", "O'Neil"), ("1", "The the café", "O'Neil"), ("1", "The end", None), ("2", None, "CAFÉ 2"), ("3", " -- ", "")]], SCHEMAS["books"])
    assert rows_of_spark(stock.catalog_search_index(books)) == sorted([
        ("the", "1", 3, 0, 1), ("café", "1", 1, 0, 2), ("café", "2", 0, 1, 2), ("o", "1", 0, 1, 1), ("neil", "1", 0, 1, 1),
        ("end", "1", 1, 0, 1), ("2", "2", 0, 1, 1)], key=repr)


def test_member_documents_hold_every_row_once(spark):
    lib = Library(spark, data_dir("odd"))
    unique = lambda df: {tuple(r): r for r in df.collect()}.values()
    got = {r.member_id: r for r in records.member_data_export_job(spark, data_dir("odd")).collect()}
    loans, calls, backs, returns = (unique(df) for df in (lib.loans, lib.issue_requests, lib.return_requests, lib.returns))
    people = {r.member_id: r for r in unique(lib.members)}
    ids = set(people) | {r.issued_member_id for r in [*loans, *calls]}
    assert set(got) == ids - {None}
    dates, owned = {}, {}
    for r in returns:
        dates.setdefault(r.issued_id, []).extend([r.return_date] if r.return_date else [])
    for loan in sorted(loans, key=lambda r: (r.issued_date, r.issued_id)):
        owned.setdefault(loan.issued_member_id, []).append(loan)
    for member, row in got.items():
        mine = owned.get(member, [])
        assert [(x.issued_id, x.issued_book_name, x.return_dates) for x in row.loans] == [(x.issued_id, x.issued_book_name, sorted(dates.get(x.issued_id, []))) for x in mine]
        assert [x.seq for x in row.checkout_calls] == sorted(x.seq for x in calls if x.issued_member_id == member)
        assert [x.seq for x in row.return_calls] == sorted(x.seq for x in backs if x.issued_id in {loan.issued_id for loan in mine})
        assert row.member_address == (people[member].member_address if member in people else None)


def test_wide_loans_shuffle_loans_and_returns_once(spark, monkeypatch):
    monkeypatch.setattr(L, "ROWS_PER_TASK", 1000)
    plan = records.loan_fact_table(Library(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(issued_id") == 2


def test_documents_send_everything_to_its_member_once(spark, monkeypatch):
    monkeypatch.setattr(L, "ROWS_PER_TASK", 1000)
    plan = records.member_data_export(Library(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning(member_id") == 1
    assert plan.count("Exchange hashpartitioning(issued_id") == plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("limit, joins", [(10, 0), (0, 1)])
def test_loans_stay_where_they_are_while_few_members_are_merged(spark, monkeypatch, limit, joins):
    monkeypatch.setattr(records, "SHORT_LIST", limit)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list were longer than Spark sends by itself
    try:
        lib = Library(spark, data_dir("sf0.001"))
        clusters = spark.createDataFrame([("C2", "C1")], "member_id string, cluster_id string")
        plan = records.consolidate_members(lib.members, lib.loans, clusters)["issued_status"]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == joins
