"""Members active in any span of months, from a small stored table.

A member active in a span is counted at the first month of it in which they had
a loan.  In that month the member's last active month before lies ahead of the
span.  So the number of members per (month, previous active month) is all it
takes: these counts add up for any span, exactly, and there are no more of them
than pairs of months, however many members there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.operators import loans as L
from lendspark.sources import storage
from lendspark.sources.tables import Library

GROUP = ["whole_library", "branch_id"]


def monthly_members(loans: DataFrame, members: DataFrame, employees: DataFrame) -> DataFrame:
    """``(whole_library, branch_id, month, before, members)``: members active in ``month`` and last active in month ``before``.

    Counts the whole library and each branch; loans of unknown members are left out.
    """
    known = members.select(F.col("member_id").alias("issued_member_id"))
    months = L.with_branch(loans.where("issued_date is not null").join(known, "issued_member_id", "left_semi"), employees).select(
        "issued_member_id", "branch_id", F.trunc("issued_date", "month").alias("month")).distinct()
    whole = months.select("issued_member_id", F.lit(None).cast("string").alias("branch_id"), "month").distinct()
    active = months.withColumn("whole_library", F.lit(False)).unionByName(whole.withColumn("whole_library", F.lit(True)))
    earlier = Window.partitionBy("issued_member_id", *GROUP).orderBy("month")  # one row per month
    return active.withColumn("before", F.lag("month").over(earlier)).groupBy(*GROUP, "month", "before").agg(F.count("*").alias("members"))


def active_members_by_span(monthly: DataFrame) -> DataFrame:
    """Members active from ``from_month`` to the end of ``to_month``, for every span and branch with any."""
    months = F.array(*[F.lit(r.month) for r in monthly.select("month").distinct().collect()]).cast("array<date>")
    spans = monthly.select(*GROUP).distinct().select(*GROUP, F.explode(months).alias("from_month")).select(
        *GROUP, "from_month", F.explode(months).alias("month")).where("month >= from_month")
    # Members whose last active month before ``month`` lies ahead of ``from_month``: a running sum over that month.
    next_month = F.when(F.col("before").isNull(), F.lit("0001-01-01").cast("date")).otherwise(F.date_add("before", 1))
    arrivals = monthly.select(*GROUP, "month", next_month.alias("at"), "members", F.lit(None).cast("date").alias("from_month"))
    marks = spans.select(*GROUP, "month", F.col("from_month").alias("at"), F.lit(0).cast("bigint").alias("members"), "from_month")
    ahead = Window.partitionBy(*GROUP, "month").orderBy("at")
    counted = arrivals.unionByName(marks).withColumn("n", F.sum("members").over(ahead)).where("from_month is not null")
    so_far = Window.partitionBy(*GROUP, "from_month").orderBy("month")
    return counted.select(
        *GROUP, "from_month", F.col("month").alias("to_month"), F.sum("n").over(so_far).alias("active_members")).where("active_members > 0")


def active_members_by_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly counts and read every span off them."""
    lib = Library(spark, data_dir)
    monthly = monthly_members(lib.loans, lib.members, lib.employees)
    return active_members_by_span(storage.materialize(monthly, f"{storage.new_run_dir(spark, 'active_members')}/monthly_members"))


# ------------------------------------------------ expected result as SQL (DuckDB)

ACTIVE_MEMBERS_BY_SPAN_SQL = """
WITH active AS (
  SELECT DISTINCT issued_member_id AS m, e.branch_id, CAST(date_trunc('month', issued_date) AS DATE) AS month
  FROM issued_status l LEFT JOIN employees e ON e.emp_id = l.issued_emp_id WHERE issued_member_id IN (SELECT member_id FROM members)),
months AS (SELECT DISTINCT month FROM active),
spans AS (SELECT a.month AS from_month, b.month AS to_month FROM months a JOIN months b ON b.month >= a.month)
SELECT TRUE, NULL, from_month, to_month, COUNT(DISTINCT m) FROM spans JOIN active ON month BETWEEN from_month AND to_month GROUP BY ALL
UNION ALL
SELECT FALSE, branch_id, from_month, to_month, COUNT(DISTINCT m) FROM spans JOIN active ON month BETWEEN from_month AND to_month GROUP BY ALL
"""
