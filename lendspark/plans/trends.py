"""Circulation trends per branch, employee, category and day.

All of these count *loans*, identified by ``issued_id``: exact repeated loan
rows count once.  A loan belongs to the branch of the employee who issued it
(null when the employee is unknown); null branches form a group of their own.
Results are small (one row per branch and month, per day, ...), while the
inputs grow, so every report aggregates before any window function runs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions import dates
from lendspark.operators import loans as L
from lendspark.operators.ranking import top_k_per_group
from lendspark.sources.tables import Library


def _loans_with_branch(loans: DataFrame, employees: DataFrame) -> DataFrame:
    return L.with_branch(L.distinct_loans(loans), employees)


def monthly_branch_circulation(loans: DataFrame, returns: DataFrame, employees: DataFrame) -> DataFrame:
    """Per (branch, month): loans issued, distinct borrowers and returns recorded.

    A return counts in the month of its return date, for the branch of the
    loan it closes; orphan returns and returns without a date are left out.
    The two sides are aggregated separately and combined by a union and a
    second aggregate, which keeps null branches as one group.
    """
    lb = _loans_with_branch(loans, employees)
    issued = lb.groupBy("branch_id", dates.month_start("issued_date").alias("month")).agg(
        F.count("issued_id").alias("loans"),
        F.count_distinct("issued_member_id").alias("borrowers"),
        F.lit(0).cast("bigint").alias("returns"),
    )
    rets = (
        returns.where(F.col("return_date").isNotNull() & F.col("issued_id").isNotNull())
        .select("return_id", "issued_id", "return_date")
        .join(lb.select("issued_id", "branch_id"), "issued_id", "inner")
        .groupBy("branch_id", dates.month_start("return_date").alias("month"))
        .agg(
            F.lit(0).cast("bigint").alias("loans"),
            F.lit(0).cast("bigint").alias("borrowers"),
            F.count_distinct("return_id").alias("returns"),
        )
    )
    return (
        issued.unionByName(rets)
        .groupBy("branch_id", "month")
        .agg(
            F.sum("loans").cast("bigint").alias("loans"),
            F.sum("borrowers").cast("bigint").alias("borrowers"),
            F.sum("returns").cast("bigint").alias("returns"),
        )
        .where((F.col("loans") > 0) | (F.col("returns") > 0))
    )


def daily_circulation_rolling(loans: DataFrame) -> DataFrame:
    """Loans per calendar day, with trailing 7-day totals and 28-day means.

    Days without loans are filled in from the earliest to the latest issue
    date.  The day series has one row per calendar day, a size set by the
    calendar rather than by the data, so its windows run on a tiny table.
    """
    per_day = L.distinct_loans(loans).groupBy(F.col("issued_date").alias("day")).agg(
        F.count("issued_id").alias("loans")
    )
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    series = days.join(per_day, "day", "left").select("day", F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"))
    w = Window.orderBy("day")
    return series.select(
        "day", "loans",
        F.sum("loans").over(w.rowsBetween(-6, 0)).cast("bigint").alias("loans_7d"),
        F.avg("loans").over(w.rowsBetween(-27, 0)).alias("avg_28d"),
    )


def category_year_share(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Loans per (year, category) and the category's share of the year's loans."""
    per = L.with_category(L.distinct_loans(loans), books).groupBy(
        F.year("issued_date").alias("year"), "category"
    ).agg(F.count("issued_id").alias("loans"))
    return per.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("year")))


def top_books_per_category(loans: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-lent ISBNs of every category, ties by ISBN."""
    per = (
        L.with_category(L.distinct_loans(loans), books)
        .where(F.col("category").isNotNull())
        .groupBy("category", F.col("issued_book_isbn").alias("isbn"))
        .agg(F.count("issued_id").alias("loans"))
    )
    ranked = top_k_per_group(per, ["category"], [F.desc("loans"), F.asc("isbn")], "isbn", k)
    return ranked.select("category", F.col("rank").cast("int"), "isbn", "loans")


def employee_monthly_workload(loans: DataFrame, employees: DataFrame) -> DataFrame:
    """Loans per employee and month, and the share of their branch's loans that month."""
    per = (
        _loans_with_branch(loans, employees)
        .where(F.col("issued_emp_id").isNotNull())
        .groupBy("issued_emp_id", dates.month_start("issued_date").alias("month"), "branch_id")
        .agg(F.count("issued_id").alias("loans"))
    )
    branch_total = F.sum("loans").over(Window.partitionBy("branch_id", "month"))
    return per.withColumn(
        "share_of_branch", F.when(F.col("branch_id").isNotNull(), F.col("loans") / branch_total)
    ).select("issued_emp_id", "month", "branch_id", "loans", "share_of_branch")


def branch_staff_cost(branch: DataFrame, employees: DataFrame, loans: DataFrame, as_of=None) -> DataFrame:
    """Per branch: staff, salary bill, loans of the last 365 days, salary per loan."""
    today = dates.report_date(as_of)
    recent = L.distinct_loans(
        loans.where(
            (F.col("issued_date") >= dates.date_literal(today - dt.timedelta(days=365)))
            & (F.col("issued_date") < dates.date_literal(today))
        )
    )
    staff = employees.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("staff"),
        F.sum("salary").alias("salary_total"),
    )
    busy = (
        recent.join(employees.select(F.col("emp_id").alias("issued_emp_id"), "branch_id"), "issued_emp_id", "inner")
        .groupBy("branch_id")
        .agg(F.count_distinct("issued_id").alias("loans_12m"))
    )
    out = (
        branch.select("branch_id")
        .join(staff, "branch_id", "left")
        .join(busy, "branch_id", "left")
        .select(
            "branch_id",
            F.coalesce("staff", F.lit(0)).cast("bigint").alias("staff"),
            F.coalesce("salary_total", F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("salary_total"),
            F.coalesce("loans_12m", F.lit(0)).cast("bigint").alias("loans_12m"),
        )
    )
    return out.withColumn(
        "cost_per_loan",
        F.when(F.col("loans_12m") > 0, F.col("salary_total").cast("double") / F.col("loans_12m")),
    )


def weekday_profile(loans: DataFrame, employees: DataFrame) -> DataFrame:
    """Share of each branch's loans issued on each ISO weekday (1 = Monday)."""
    per = _loans_with_branch(loans, employees).groupBy(
        "branch_id", (F.weekday("issued_date") + 1).alias("weekday")
    ).agg(F.count("issued_id").alias("loans"))
    return per.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("branch_id")))


AGE_BUCKETS = [(None, -1, "future"), (0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"),
               (91, 180, "91-180"), (181, 365, "181-365"), (366, None, "366+")]


def _age_bucket(age):
    expr = None
    for lo, hi, label in AGE_BUCKETS:
        cond = age <= hi if lo is None else (age >= lo if hi is None else age.between(lo, hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def open_loan_aging(loans: DataFrame, returns: DataFrame, employees: DataFrame, as_of=None) -> DataFrame:
    """Open loans per branch in age buckets, with the oldest issue date."""
    open_ = L.open_loans(L.distinct_loans(loans), returns)
    aged = L.with_branch(open_, employees).withColumn("bucket", _age_bucket(dates.days_since("issued_date", as_of)))
    return aged.groupBy("branch_id", "bucket").agg(
        F.count("issued_id").alias("open_loans"), F.min("issued_date").alias("oldest_issued_date")
    )


def fines_by_branch(
    loans: DataFrame, returns: DataFrame, employees: DataFrame, as_of=None, loan_days: int = 30,
    rate: Decimal | str = Decimal("0.50"), free_days: int = 0,
) -> DataFrame:
    """Outstanding overdue fines per issuing branch."""
    old = L.distinct_loans(loans.where(dates.older_than("issued_date", as_of, loan_days)))
    over = L.with_branch(L.open_loans(old, returns), employees)
    fine = (dates.days_since("issued_date", as_of) - free_days) * F.lit(Decimal(str(rate)))
    return over.groupBy("branch_id").agg(
        F.count("issued_id").alias("overdue_loans"),
        F.count_distinct("issued_member_id").alias("borrowers"),
        F.sum(fine).cast("decimal(38,2)").alias("total_fine"),
    )


def monthly_rental_revenue(loans: DataFrame, books: DataFrame, employees: DataFrame) -> DataFrame:
    """Rental revenue per branch and month from the prices of the books lent."""
    priced = L.with_price(_loans_with_branch(loans, employees), books)
    return priced.groupBy("branch_id", dates.month_start("issued_date").alias("month")).agg(
        F.count("issued_id").alias("loans"),
        F.count(F.when(F.col("issued_id").isNotNull(), F.col("rental_price"))).alias("priced_loans"),
        F.coalesce(F.sum(F.when(F.col("issued_id").isNotNull(), F.col("rental_price"))), F.lit(Decimal("0.00")))
        .cast("decimal(20,2)").alias("revenue"),
    )


def branch_staff_ranking(employees: DataFrame, loans: DataFrame) -> DataFrame:
    """Every employee ranked within their branch by loans, with their share.

    Staff lists are small and fixed per branch, so ranking them with a window
    per branch is cheap; the loans are counted per employee first.
    """
    per_emp = L.distinct_loans(loans).groupBy(F.col("issued_emp_id").alias("emp_id")).agg(
        F.count("issued_id").alias("loans")
    )
    staff = (
        employees.where(F.col("branch_id").isNotNull())
        .select("emp_id", "emp_name", "branch_id")
        .join(per_emp, "emp_id", "left")
        .withColumn("loans", F.coalesce("loans", F.lit(0)).cast("bigint"))
    )
    w = Window.partitionBy("branch_id")
    total = F.sum("loans").over(w)
    return staff.select(
        "emp_id", "emp_name", "branch_id", "loans",
        F.dense_rank().over(w.orderBy(F.desc("loans"))).cast("int").alias("branch_rank"),
        F.when(total > 0, F.col("loans") / total).alias("share"),
    )


def manager_span(branch: DataFrame, employees: DataFrame) -> DataFrame:
    """Per manager: name, branches run (sorted ids) and staff in those branches."""
    runs = branch.where(F.col("manager_id").isNotNull()).select("manager_id", "branch_id")
    staff = employees.groupBy("branch_id").agg(F.count(F.lit(1)).alias("n_staff"))
    names = employees.select(F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager_name"))
    per = (
        runs.distinct()
        .join(staff, "branch_id", "left")
        .groupBy("manager_id")
        .agg(
            F.count("branch_id").alias("branches"),
            F.array_sort(F.collect_list("branch_id")).alias("branch_ids"),
            F.coalesce(F.sum("n_staff"), F.lit(0)).cast("bigint").alias("staff"),
        )
    )
    return per.join(names, "manager_id", "left").select("manager_id", "manager_name", "branches", "branch_ids", "staff")


# ---------------------------------------------------------------- jobs


def monthly_branch_circulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return monthly_branch_circulation(lib.loans, lib.returns, lib.employees)


def daily_circulation_rolling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_circulation_rolling(Library(spark, data_dir).loans)


def category_year_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return category_year_share(lib.loans, lib.books)


def top_books_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return top_books_per_category(lib.loans, lib.books)


def employee_monthly_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return employee_monthly_workload(lib.loans, lib.employees)


def branch_staff_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return branch_staff_cost(lib.branch, lib.employees, lib.loans)


def weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return weekday_profile(lib.loans, lib.employees)


def open_loan_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return open_loan_aging(lib.loans, lib.returns, lib.employees)


def fines_by_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return fines_by_branch(lib.loans, lib.returns, lib.employees)


def monthly_rental_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return monthly_rental_revenue(lib.loans, lib.books, lib.employees)


def branch_staff_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return branch_staff_ranking(lib.employees, lib.loans)


def manager_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return manager_span(lib.branch, lib.employees)


# ------------------------------------------------ expected results as SQL (DuckDB)

_LOANS_WITH_BRANCH = """
WITH dl AS (SELECT DISTINCT * FROM issued_status),
eb AS (SELECT emp_id, MIN(branch_id) AS branch_id FROM employees GROUP BY emp_id),
lb AS (SELECT dl.*, eb.branch_id FROM dl LEFT JOIN eb ON eb.emp_id = dl.issued_emp_id),
cat AS (SELECT isbn, MIN(category) AS category, MIN(rental_price) AS rental_price FROM books GROUP BY isbn)
"""

MONTHLY_BRANCH_CIRCULATION_SQL = _LOANS_WITH_BRANCH + """,
la AS (SELECT branch_id, CAST(date_trunc('month', issued_date) AS DATE) AS month,
              COUNT(DISTINCT issued_id) AS loans, COUNT(DISTINCT issued_member_id) AS borrowers, 0 AS returns
       FROM lb GROUP BY ALL),
ra AS (SELECT lb.branch_id, CAST(date_trunc('month', r.return_date) AS DATE) AS month,
              0 AS loans, 0 AS borrowers, COUNT(DISTINCT r.return_id) AS returns
       FROM return_status r JOIN lb ON r.issued_id = lb.issued_id
       WHERE r.return_date IS NOT NULL GROUP BY ALL)
SELECT branch_id, month, SUM(loans)::BIGINT AS loans, SUM(borrowers)::BIGINT AS borrowers, SUM(returns)::BIGINT AS returns
FROM (SELECT * FROM la UNION ALL SELECT * FROM ra) GROUP BY branch_id, month
"""

DAILY_CIRCULATION_ROLLING_SQL = """
WITH per AS (SELECT issued_date AS day, COUNT(DISTINCT issued_id) AS loans FROM issued_status GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS day FROM (SELECT MIN(day) lo, MAX(day) hi FROM per),
         generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
s AS (SELECT days.day, COALESCE(per.loans, 0) AS loans FROM days LEFT JOIN per USING (day))
SELECT day, loans,
       SUM(loans) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS loans_7d,
       AVG(loans) OVER (ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_28d
FROM s
"""

CATEGORY_YEAR_SHARE_SQL = _LOANS_WITH_BRANCH + """,
per AS (SELECT CAST(year(dl.issued_date) AS INTEGER) AS year, cat.category, COUNT(DISTINCT dl.issued_id) AS loans
        FROM dl LEFT JOIN cat ON cat.isbn = dl.issued_book_isbn GROUP BY ALL)
SELECT year, category, loans, loans / SUM(loans) OVER (PARTITION BY year) AS share FROM per
"""

TOP_BOOKS_PER_CATEGORY_SQL = _LOANS_WITH_BRANCH + """,
per AS (SELECT cat.category, dl.issued_book_isbn AS isbn, COUNT(DISTINCT dl.issued_id) AS loans
        FROM dl JOIN cat ON cat.isbn = dl.issued_book_isbn WHERE cat.category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY loans DESC, isbn) AS rank FROM per)
SELECT category, CAST(rank AS INTEGER) AS rank, isbn, loans FROM r WHERE rank <= 10
"""

EMPLOYEE_MONTHLY_WORKLOAD_SQL = _LOANS_WITH_BRANCH + """,
per AS (SELECT issued_emp_id, CAST(date_trunc('month', issued_date) AS DATE) AS month, branch_id,
               COUNT(DISTINCT issued_id) AS loans
        FROM lb WHERE issued_emp_id IS NOT NULL GROUP BY ALL)
SELECT issued_emp_id, month, branch_id, loans,
       CASE WHEN branch_id IS NOT NULL THEN loans / SUM(loans) OVER (PARTITION BY branch_id, month) END AS share_of_branch
FROM per
"""

BRANCH_STAFF_COST_SQL = """
WITH st AS (SELECT branch_id, COUNT(*) AS staff, SUM(salary) AS salary_total FROM employees GROUP BY branch_id),
bz AS (SELECT e.branch_id, COUNT(DISTINCT i.issued_id) AS loans_12m
       FROM issued_status i JOIN employees e ON e.emp_id = i.issued_emp_id
       WHERE i.issued_date >= DATE '2026-06-01' - INTERVAL 365 DAY AND i.issued_date < DATE '2026-06-01'
       GROUP BY e.branch_id)
SELECT b.branch_id, COALESCE(st.staff, 0)::BIGINT AS staff,
       CAST(COALESCE(st.salary_total, 0) AS DECIMAL(20,2)) AS salary_total,
       COALESCE(bz.loans_12m, 0)::BIGINT AS loans_12m,
       CASE WHEN COALESCE(bz.loans_12m, 0) > 0 THEN CAST(COALESCE(st.salary_total, 0) AS DOUBLE) / bz.loans_12m END AS cost_per_loan
FROM branch b LEFT JOIN st USING (branch_id) LEFT JOIN bz USING (branch_id)
"""

WEEKDAY_PROFILE_SQL = _LOANS_WITH_BRANCH + """,
per AS (SELECT branch_id, CAST(isodow(issued_date) AS INTEGER) AS weekday, COUNT(DISTINCT issued_id) AS loans FROM lb GROUP BY ALL)
SELECT branch_id, weekday, loans, loans / SUM(loans) OVER (PARTITION BY branch_id) AS share FROM per
"""

OPEN_LOAN_AGING_SQL = _LOANS_WITH_BRANCH + """,
o AS (SELECT *, DATE '2026-06-01' - issued_date AS age FROM lb
      WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = lb.issued_id))
SELECT branch_id,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365'
            ELSE '366+' END AS bucket,
       COUNT(DISTINCT issued_id) AS open_loans, MIN(issued_date) AS oldest_issued_date
FROM o GROUP BY ALL
"""

FINES_BY_BRANCH_SQL = _LOANS_WITH_BRANCH + """,
o AS (SELECT *, DATE '2026-06-01' - issued_date AS age FROM lb
      WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = lb.issued_id)
        AND DATE '2026-06-01' - issued_date > 30)
SELECT branch_id, COUNT(DISTINCT issued_id) AS overdue_loans, COUNT(DISTINCT issued_member_id) AS borrowers,
       CAST(SUM(age * 0.50) AS DECIMAL(38,2)) AS total_fine
FROM o GROUP BY branch_id
"""

MONTHLY_RENTAL_REVENUE_SQL = _LOANS_WITH_BRANCH + """
SELECT lb.branch_id, CAST(date_trunc('month', lb.issued_date) AS DATE) AS month,
       COUNT(DISTINCT lb.issued_id) AS loans, COUNT(cat.rental_price) AS priced_loans,
       CAST(COALESCE(SUM(cat.rental_price), 0) AS DECIMAL(20,2)) AS revenue
FROM lb LEFT JOIN cat ON cat.isbn = lb.issued_book_isbn GROUP BY ALL
"""

BRANCH_STAFF_RANKING_SQL = """
WITH pe AS (SELECT issued_emp_id, COUNT(DISTINCT issued_id) AS loans FROM issued_status GROUP BY 1),
s AS (SELECT e.emp_id, e.emp_name, e.branch_id, COALESCE(pe.loans, 0)::BIGINT AS loans
      FROM employees e LEFT JOIN pe ON pe.issued_emp_id = e.emp_id WHERE e.branch_id IS NOT NULL)
SELECT emp_id, emp_name, branch_id, loans,
       CAST(DENSE_RANK() OVER (PARTITION BY branch_id ORDER BY loans DESC) AS INTEGER) AS branch_rank,
       CASE WHEN SUM(loans) OVER (PARTITION BY branch_id) > 0
            THEN loans / SUM(loans) OVER (PARTITION BY branch_id) END AS share
FROM s
"""

MANAGER_SPAN_SQL = """
WITH runs AS (SELECT DISTINCT manager_id, branch_id FROM branch WHERE manager_id IS NOT NULL),
st AS (SELECT branch_id, COUNT(*) AS n FROM employees GROUP BY branch_id)
SELECT r.manager_id, (SELECT MIN(emp_name) FROM employees e WHERE e.emp_id = r.manager_id) AS manager_name,
       COUNT(r.branch_id) AS branches, list_sort(list(r.branch_id)) AS branch_ids,
       COALESCE(SUM(st.n), 0)::BIGINT AS staff
FROM runs r LEFT JOIN st USING (branch_id) GROUP BY r.manager_id
"""
