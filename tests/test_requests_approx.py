"""Desk-call analytics against SQL; estimates against exact answers and their error bands."""

from __future__ import annotations

import math

import pytest
from lendspark.plans import requests as Q
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (Q.desk_sessions_job, Q.DESK_SESSIONS_SQL),
    (Q.request_contention_job, Q.REQUEST_CONTENTION_SQL),
    (Q.late_requests_job, Q.LATE_REQUESTS_SQL),
    (Q.damage_rates_job, Q.DAMAGE_RATES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert rows_of_spark(job(spark, folder)) == rows_of_duck(duck(folder), sql)


def test_sessions_with_small_buckets(spark):
    from lendspark.sources.tables import Library
    lib = Library(spark, data_dir("odd"))
    import lendspark.operators.sequence as S
    old = S.previous_in_order.__defaults__, S.fill_forward.__defaults__
    S.previous_in_order.__defaults__ = ("prev", 7)
    S.fill_forward.__defaults__ = (7,)
    try:
        got = rows_of_spark(Q.desk_sessions(lib.issue_requests))
    finally:
        S.previous_in_order.__defaults__, S.fill_forward.__defaults__ = old
    assert got == rows_of_duck(duck(data_dir("odd")), Q.DESK_SESSIONS_SQL)
