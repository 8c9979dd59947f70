"""Lists of keys looked up in large tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendspark.operators.lookup import likely_named
from lendspark.plans import circulation, learning
from lendspark.sources.tables import Library
from tests.conftest import data_dir


@pytest.mark.parametrize("n", [0, 1, 3000])
def test_named_rows_stay_and_most_others_go(spark, n):
    table = spark.range(50_000).select(F.concat(F.lit("L"), "id").alias("loan"), "id").unionByName(spark.createDataFrame([(None, -1)], "loan string, id long"))
    keys = spark.range(n).select(F.concat(F.lit("L"), F.col("id") * 7).alias("k")).unionByName(spark.createDataFrame([(None,), ("L7",)], "k string"))
    kept = {r.id for r in likely_named(table, "loan", keys).collect()}
    named = {7 * i for i in range(n)} | {7}
    assert named & set(range(50_000)) <= kept
    assert len(kept - named) < 50_000 / 8


@pytest.fixture
def long_lists(spark):
    """As if every list of keys were longer than Spark sends to every task by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_calls_do_not_shuffle_all_loans(spark, long_lists):
    lib = Library(spark, data_dir("sf0.001"))
    plan = plan_of(circulation.check_return_requests(lib.return_requests, lib.returns, lib.loans))
    assert plan.count("BroadcastHashJoin") == 2  # one each for the loans and the returns, before they are shuffled


def test_returns_join_loans_where_they_lie(spark, long_lists, monkeypatch):
    class Planned(Exception):
        pass

    def stop(df, name):
        raise Planned(plan_of(df))

    monkeypatch.setattr(learning.storage, "stage", stop)
    lib = Library(spark, data_dir("sf0.001"))
    with pytest.raises(Planned) as plan:
        learning.late_return_model(lib.loans, lib.returns, lib.books, lib.employees)
    assert str(plan.value).count("Exchange hashpartitioning(issued_id") == 2  # one each for the loans and the returns
