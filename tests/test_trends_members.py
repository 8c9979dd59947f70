"""Trend and member analytics against SQL statements of their results."""

from __future__ import annotations

import pytest

from lendspark.plans import members as M
from lendspark.plans import trends as T
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (T.monthly_branch_circulation_job, T.MONTHLY_BRANCH_CIRCULATION_SQL),
    (T.daily_circulation_rolling_job, T.DAILY_CIRCULATION_ROLLING_SQL),
    (T.category_year_share_job, T.CATEGORY_YEAR_SHARE_SQL),
    (T.top_books_per_category_job, T.TOP_BOOKS_PER_CATEGORY_SQL),
    (T.employee_monthly_workload_job, T.EMPLOYEE_MONTHLY_WORKLOAD_SQL),
    (T.branch_staff_cost_job, T.BRANCH_STAFF_COST_SQL),
    (T.weekday_profile_job, T.WEEKDAY_PROFILE_SQL),
    (T.open_loan_aging_job, T.OPEN_LOAN_AGING_SQL),
    (T.fines_by_branch_job, T.FINES_BY_BRANCH_SQL),
    (T.monthly_rental_revenue_job, T.MONTHLY_RENTAL_REVENUE_SQL),
    (T.branch_staff_ranking_job, T.BRANCH_STAFF_RANKING_SQL),
    (T.manager_span_job, T.MANAGER_SPAN_SQL),
    (M.member_activity_job, M.MEMBER_ACTIVITY_SQL),
    (M.dormant_members_job, M.DORMANT_MEMBERS_SQL),
    (M.first_loan_delay_job, M.FIRST_LOAN_DELAY_SQL),
    (M.registration_cohort_retention_job, M.REGISTRATION_COHORT_RETENTION_SQL),
    (M.member_category_profile_job, M.MEMBER_CATEGORY_PROFILE_SQL),
    (M.member_rfm_segments_job, M.MEMBER_RFM_SEGMENTS_SQL),
    (M.overdue_notices_job, M.OVERDUE_NOTICES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert len(got) == len(want)
    assert got == want
