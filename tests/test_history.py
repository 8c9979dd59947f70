"""Loan history jobs against SQL statements of the results and a day-by-day brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from lendspark.operators import loans as L
from lendspark.plans import history as H
from lendspark.plans import stock
from lendspark.sources.tables import SCHEMAS
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (H.loan_durations_job, H.LOAN_DURATIONS_SQL),
    (H.late_returns_job, H.LATE_RETURNS_SQL),
    (H.overdue_trend_job, H.OVERDUE_TREND_SQL),
    (H.member_late_rates_job, H.MEMBER_LATE_RATES_SQL),
    (H.overdue_at_checkout_job, H.OVERDUE_AT_CHECKOUT_SQL),
    (stock.copy_demand_peaks_job, stock.COPY_DEMAND_PEAKS_SQL),
    (stock.stocktake_reconcile_job, stock.STOCKTAKE_RECONCILE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert got == want


def brute_status(loans, returns, isbn, day):
    first = {}
    for r in returns:
        if r[1] is not None and r[3] is not None:
            first[r[1]] = min(first.get(r[1], r[3]), r[3])
    out = False
    for loan in {lr[0]: lr for lr in loans}.values():
        if loan[4] != isbn or loan[3] > day:
            continue
        fr = first.get(loan[0])
        if fr is None or fr > day:
            out = True
    return "no" if out else "yes"


def test_status_history_day_by_day(spark):
    d = dt.date
    # Invented loans of two copies: overlapping loans, a return before its issue,
    # a loan returned twice, an open loan and a repeated loan row.
    loans = [
        ("L1", "C1", "t", d(2024, 1, 1), "A", "E1"), ("L2", "C2", "t", d(2024, 1, 5), "A", "E1"),
        ("L3", "C3", "t", d(2024, 2, 1), "A", "E1"), ("L4", "C4", "t", d(2024, 3, 1), "A", "E1"),
        ("L5", "C5", "t", d(2024, 1, 10), "B", "E1"), ("L5", "C5", "t", d(2024, 1, 10), "B", "E1"),
        ("L6", "C6", "t", d(2024, 1, 20), "B", "E1"),
    ]
    returns = [
        ("R1", "L1", None, d(2024, 1, 10), None), ("R2", "L2", None, d(2024, 1, 20), None),
        ("R3", "L3", None, d(2024, 1, 15), None), ("R4", "L5", None, d(2024, 1, 12), None),
        ("R5", "L5", None, d(2024, 1, 11), None), ("R6", "L6", None, None, None),
    ]
    ldf = spark.createDataFrame(loans, SCHEMAS["issued_status"])
    rdf = spark.createDataFrame(returns, SCHEMAS["return_status"])
    runs = [tuple(r) for r in H.book_status_history(ldf, rdf).collect()]
    for isbn in ("A", "B"):
        mine = sorted((r for r in runs if r[0] == isbn), key=lambda r: r[2])
        start = min(lr[3] for lr in loans if lr[4] == isbn)
        for i, (_, status, frm, to) in enumerate(mine):
            assert (to is None) == (i == len(mine) - 1)
            if i:
                assert frm == mine[i - 1][3] and status != mine[i - 1][1]
        assert mine[0][2] == start
        day = start
        while day < d(2024, 4, 1):
            run = [r for r in mine if r[2] <= day and (r[3] is None or day < r[3])]
            assert len(run) == 1 and run[0][1] == brute_status(loans, returns, isbn, day), (isbn, day)
            day += dt.timedelta(days=1)
    util = {r.isbn: r.days_out for r in H.book_utilization(ldf, rdf, as_of=dt.datetime(2024, 4, 1)).collect()}
    for isbn in ("A", "B"):
        want = sum(
            brute_status(loans, returns, isbn, d(2024, 4, 1) - dt.timedelta(days=k)) == "no"
            for k in range(1, 366)
            if d(2024, 4, 1) - dt.timedelta(days=k) >= min(lr[3] for lr in loans if lr[4] == isbn)
        )
        assert util[isbn] == want


def test_tasks_grow_with_the_loans_and_tables_are_read_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(L, "ROWS_PER_TASK", 10)
    day = dt.date(2025, 1, 1)
    spark.createDataFrame([(f"L{i}", f"M{i % 7}", "t", day, "b", None) for i in range(95)], SCHEMAS["issued_status"]).write.parquet(f"{scratch}/loans")
    spark.createDataFrame([(f"R{i}", f"L{i}", None, day + dt.timedelta(days=i), None) for i in range(60)], SCHEMAS["return_status"]).write.parquet(f"{scratch}/returns")
    loans, returns = spark.read.parquet(f"{scratch}/loans"), spark.read.parquet(f"{scratch}/returns")
    durations = H.loan_durations(loans, returns)
    plan = durations._jdf.queryExecution().executedPlan().toString()
    assert durations.count() == 60 and plan.count("hashpartitioning(issued_id") == plan.count(", 10), REPARTITION_BY_NUM") == 2
    fines = H.member_fine_history(loans, returns)
    assert fines._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
    assert fines.agg({"late_returns": "sum"}).first()[0] == 29
