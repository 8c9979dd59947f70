"""Loan history: durations, late returns, overdue trend and copy status over time.

A loan is out from its issue date until its earliest dated return.  Questions
about time ("how many loans were overdue at each month end", "on which days
was this copy out") are answered with *change events* instead of expanding
every loan into days or months: each loan adds +1 when it starts counting and
-1 when it stops, the events are summed per key and day, and a running sum
over the (calendar-bounded) event days gives the state.  Hot books and long
loans therefore cost two events each, however long they stay out.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions import dates
from lendspark.operators import loans as L
from lendspark.sources import storage
from lendspark.sources.tables import Library


def loan_durations(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Per returned loan: issue date, first return date, days out, returns recorded."""
    tasks = L.tasks_for(loans)
    dl = L.distinct_loans(loans, tasks).select("issued_id", "issued_member_id", "issued_date")
    first = L.first_returns(returns, tasks)
    return dl.join(first, "issued_id", "inner").where(F.col("first_return_date").isNotNull()).select(
        "issued_id", "issued_member_id", "issued_date", "first_return_date",
        F.datediff("first_return_date", "issued_date").alias("days_out"), "n_returns",
    )


def late_returns(loans: DataFrame, returns: DataFrame, loan_days: int = 30, rate: Decimal | str = Decimal("0.50")) -> DataFrame:
    """Loans returned after the loan period, fined for the late days only."""
    d = loan_durations(loans, returns).where(F.col("days_out") > loan_days)
    late = (F.col("days_out") - loan_days).cast("int")
    return d.select(
        "issued_id", "issued_member_id", "issued_date", "first_return_date",
        late.alias("late_days"), (late * F.lit(Decimal(str(rate)))).cast("decimal(20,2)").alias("fine"),
    )


def _loan_intervals(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct loans with the earliest non-null return date (null when never returned)."""
    first = returns.where(F.col("issued_id").isNotNull() & F.col("return_date").isNotNull()).groupBy("issued_id").agg(
        F.min("return_date").alias("first_return_date")
    )
    return L.distinct_loans(loans).select("issued_id", "issued_book_isbn", "issued_date").join(first, "issued_id", "left")


def overdue_trend(loans: DataFrame, returns: DataFrame, as_of=None, loan_days: int = 30) -> DataFrame:
    """Loans overdue and unreturned at each past month end, with their total age.

    A loan counts at month end M when ``M - issued_date > loan_days`` and it has
    no return dated on or before M.  That holds for the month ends from the
    first one on or after ``issued_date + loan_days + 1`` up to (not including)
    the first one on or after its first return, so each loan contributes a
    start and an end event, and the month series is a running sum.
    """
    today = dates.report_date(as_of)
    spans = _loan_intervals(loans, returns)
    start = F.last_day(F.date_add("issued_date", loan_days + 1))
    end = F.last_day("first_return_date")
    epoch = F.datediff("issued_date", F.lit("1970-01-01").cast("date")).cast("bigint")
    live = spans.select(start.alias("start"), end.alias("end"), epoch.alias("e")).where(
        F.col("end").isNull() | (F.col("end") > F.col("start"))
    )
    events = live.select(F.col("start").alias("m"), F.lit(1).alias("dn"), F.col("e").alias("de")).unionByName(
        live.where(F.col("end").isNotNull()).select(F.col("end").alias("m"), F.lit(-1).alias("dn"), (-F.col("e")).alias("de"))
    ).groupBy("m").agg(F.sum("dn").alias("dn"), F.sum("de").alias("de"))
    bounds = L.distinct_loans(loans).agg(F.min("issued_date").alias("lo")).where(
        F.last_day("lo") <= dates.date_literal(today.replace(day=1) - dt.timedelta(days=1))
    )
    last_end = today.replace(day=1) - dt.timedelta(days=1)
    months = bounds.select(
        F.explode(F.sequence(F.last_day("lo"), dates.date_literal(last_end), F.expr("INTERVAL 1 MONTH"))).alias("m0")
    ).select(F.last_day("m0").alias("m")).where(F.col("m") <= dates.date_literal(last_end))
    # Events that fall before the first month end in the series carry into it.
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    merged = months.withColumn("dn", F.lit(0)).withColumn("de", F.lit(0).cast("bigint")).unionByName(
        events.where(F.col("m") <= dates.date_literal(last_end))
    ).groupBy("m").agg(F.sum("dn").alias("dn"), F.sum("de").alias("de"))
    running = merged.select("m", F.sum("dn").over(w).alias("n"), F.sum("de").over(w).alias("s"))
    epoch_m = F.datediff("m", F.lit("1970-01-01").cast("date")).cast("bigint")
    return running.join(months, "m", "left_semi").select(
        F.col("m").alias("month_end"),
        F.col("n").cast("bigint").alias("overdue_loans"),
        (F.col("n") * epoch_m - F.col("s")).cast("bigint").alias("total_age_days"),
    )


def overdue_at_checkout(loans: DataFrame, returns: DataFrame, loan_days: int = 30, rate: Decimal | str = Decimal("0.50")) -> DataFrame:
    """Per loan, how many earlier loans its borrower had out and overdue that day, and the fine due on them.

    An earlier loan counts from the day after its issue, and as overdue from
    ``loan_days`` later on, to the day before its return.  These days begin and
    end with change events, so a member costs two rows per loan and kind, and the
    state on a day is a running sum.  A fine is days since issue times ``rate``.
    """
    first = L.first_returns(returns).select("issued_id", F.col("first_return_date").alias("back"))
    every = L.distinct_loans(loans).where("issued_member_id is not null").select("issued_id", "issued_member_id", "issued_date").join(first, "issued_id", "left")
    issued = F.unix_date("issued_date").cast("bigint")

    def events(from_day: Column, is_open: int) -> DataFrame:
        live = every.withColumn("day", from_day).where("back is null or back > day")
        counted = lambda day, sign: live.select(
            "issued_member_id", day.alias("day"), F.lit(sign * is_open).alias("open"), F.lit(sign * (1 - is_open)).alias("overdue"), (issued * sign * (1 - is_open)).alias("days"))
        return counted(F.col("day"), 1).unionByName(counted(F.col("back"), -1).where("day is not null"))

    marks = every.select("issued_member_id", F.col("issued_date").alias("day"), F.lit(0).alias("open"), F.lit(0).alias("overdue"), F.lit(0).cast("bigint").alias("days"))
    changes = events(F.date_add("issued_date", 1), 1).unionByName(events(F.date_add("issued_date", loan_days + 1), 0)).unionByName(marks)
    per_day = changes.groupBy("issued_member_id", "day").agg(*[F.sum(c).alias(c) for c in ("open", "overdue", "days")])
    so_far = Window.partitionBy("issued_member_id").orderBy("day")  # one row per day
    state = per_day.select("issued_member_id", F.col("day").alias("issued_date"), *[F.sum(c).over(so_far).alias(c) for c in ("open", "overdue", "days")])
    age = F.col("overdue") * issued - F.col("days")
    return every.join(state, ["issued_member_id", "issued_date"]).select(
        "issued_id", "issued_member_id", "issued_date", F.col("open").alias("open_loans"), F.col("overdue").alias("overdue_loans"),
        (age.cast("decimal(20,0)") * F.lit(Decimal(str(rate)))).cast("decimal(38,2)").alias("fine_due"))


def book_status_history(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Per lent ISBN, maximal runs of days the copy was out ('no') or on the shelf ('yes')."""
    spans = _loan_intervals(loans, returns).where(F.col("issued_book_isbn").isNotNull()).withColumnRenamed(
        "issued_book_isbn", "isbn"
    )
    live = spans.where(F.col("first_return_date").isNull() | (F.col("first_return_date") > F.col("issued_date")))
    events = (
        live.select("isbn", F.col("issued_date").alias("d"), F.lit(1).alias("delta"))
        .unionByName(live.where(F.col("first_return_date").isNotNull()).select(
            "isbn", F.col("first_return_date").alias("d"), F.lit(-1).alias("delta")))
        .unionByName(spans.groupBy("isbn").agg(F.min("issued_date").alias("d")).withColumn("delta", F.lit(0)))
        .groupBy("isbn", "d").agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy("isbn").orderBy("d")
    state = events.withColumn("out", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "status", F.when(F.col("out") > 0, "no").otherwise("yes")
    )
    flips = state.withColumn("prev", F.lag("status").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("status"))
    )
    return flips.select(
        "isbn", "status", F.col("d").alias("valid_from"), F.lead("d").over(w).alias("valid_to")
    )


def book_utilization(loans: DataFrame, returns: DataFrame, as_of=None) -> DataFrame:
    """Share of the 365 days before the report day each lent copy spent on loan."""
    today = dates.report_date(as_of)
    lo = dates.date_literal(today - dt.timedelta(days=365))
    hi = dates.date_literal(today)
    runs = book_status_history(loans, returns)
    start = F.greatest("valid_from", lo)
    stop = F.least(F.coalesce("valid_to", hi), hi)
    overlap = F.when((F.col("status") == "no") & (stop > start), F.datediff(stop, start)).otherwise(0)
    return runs.groupBy("isbn").agg(F.sum(overlap).cast("bigint").alias("days_out")).withColumn(
        "utilization", F.col("days_out") / F.lit(365.0)
    )


def member_fine_history(loans: DataFrame, returns: DataFrame, as_of=None, loan_days: int = 30,
                        rate: Decimal | str = Decimal("0.50")) -> DataFrame:
    """Fines per member and month, for months that ended before the report day.

    A late return is fined in its month for the late days.  A loan overdue at a
    month end is fined for all days since its issue, in every month until it
    comes back.  Each loan gives a start and an end event; their running sums
    per member hold from one event month to the next, so no loan is expanded
    into months and a member's months are made once.  Null members form one group.
    """
    today = dates.report_date(as_of)
    last_month = dates.date_literal((today.replace(day=1) - dt.timedelta(days=1)).replace(day=1))
    rate = F.lit(Decimal(str(rate)))
    tasks = L.tasks_for(loans)
    first = L.by_loan(returns.where(F.col("issued_id").isNotNull() & F.col("return_date").isNotNull()), tasks).groupBy("issued_id").agg(
        F.min("return_date").alias("returned"))
    spans = L.by_loan(loans.select("issued_id", "issued_member_id", "issued_date"), tasks).distinct().join(first, "issued_id", "left")
    epoch = lambda day: F.datediff(day, F.lit("1970-01-01").cast("date")).cast("bigint")
    start, end = F.trunc(F.date_add("issued_date", loan_days + 1), "month"), F.trunc("returned", "month")
    late_days = F.datediff("returned", "issued_date").cast("bigint") - loan_days
    none = F.lit(0).cast("bigint")
    # ``n`` counts overdue loans and ``day`` sums their issue days; a loan that comes back in the month it is due in never counts.
    event = lambda month, n, late, days: F.struct(
        month.alias("month"), n.cast("bigint").alias("n"), (n * epoch("issued_date")).alias("day"), late.cast("bigint").alias("late"), days.alias("late_days"))
    begun = event(F.when(end.isNull() | (end > start), start), F.lit(1), F.lit(0), none)
    ended = event(F.when(late_days > 0, end), F.when(end > start, -1).otherwise(0), F.lit(1), late_days)
    sums = ["n", "day", "late", "late_days"]
    events = spans.select("issued_member_id", F.inline(F.array(begun, ended))).where(F.col("month") <= last_month).groupBy(
        "issued_member_id", "month").agg(*[F.sum(c).alias(c) for c in sums])
    by_month = Window.partitionBy("issued_member_id").orderBy("month")
    state = events.select(
        "issued_member_id", F.col("month").alias("since"), F.sum("n").over(by_month).alias("n"), F.sum("day").over(by_month).alias("day"), "late", "late_days",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month).alias("until"),
    ).where((F.col("n") > 0) | (F.col("late") > 0))
    until = F.when(F.col("n") > 0, F.col("until")).otherwise(F.col("since"))
    months = state.withColumn("month", F.explode(F.sequence("since", until, F.expr("interval 1 month"))))
    returned_then = lambda c: F.when(F.col("month") == F.col("since"), F.col(c)).otherwise(none)
    charged = months.select(
        "issued_member_id", "month", returned_then("late").alias("late_returns"), returned_then("late_days").alias("late_days"),
        F.col("n").alias("overdue_loans"), (F.col("n") * epoch(F.last_day("month")) - F.col("day")).alias("age"))
    fine = lambda days: (days.cast("decimal(20,0)") * rate).cast("decimal(38,2)")
    return charged.select(
        "issued_member_id", "month", "late_returns", "late_days", fine(F.col("late_days")).alias("late_fine"),
        "overdue_loans", fine(F.col("age")).alias("overdue_fine"), fine(F.col("late_days") + F.col("age")).alias("total_fine"))


def member_late_rates(loans: DataFrame, returns: DataFrame, loan_days: int = 30) -> DataFrame:
    """Per member: returned loans, those returned late, their share and the late days.

    A returned loan is late when its first dated return came more than
    ``loan_days`` days after issue (as in ``late_returns``).  Members without
    a returned loan are absent; null member ids form one group.
    """
    d = loan_durations(loans, returns)
    late = F.col("days_out") > loan_days
    return d.groupBy("issued_member_id").agg(
        F.count(F.lit(1)).alias("returned_loans"),
        F.count(F.when(late, 1)).alias("late_returns"),
        F.coalesce(F.sum(F.when(late, F.col("days_out") - loan_days)), F.lit(0)).cast("bigint").alias("late_days"),
    ).withColumn("late_share", F.col("late_returns") / F.col("returned_loans"))


# ---------------------------------------------------------------- jobs


def overdue_at_checkout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return overdue_at_checkout(lib.loans, lib.returns)


def member_late_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return member_late_rates(lib.loans, lib.returns)


def member_fine_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return member_fine_history(lib.loans, lib.returns)


def loan_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return loan_durations(lib.loans, lib.returns).drop("issued_member_id")


def late_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return late_returns(lib.loans, lib.returns)


def overdue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return overdue_trend(lib.loans, lib.returns)


def book_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the status history and store it as a table."""
    lib = Library(spark, data_dir)
    path = storage.new_run_dir(spark, "book_status_history") + "/history"
    return storage.materialize(book_status_history(lib.loans, lib.returns), path)


def book_utilization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return book_utilization(lib.loans, lib.returns)


# ------------------------------------------------ expected results as SQL (DuckDB)

_SPANS = """
WITH dl AS (SELECT DISTINCT issued_id, issued_member_id, issued_book_isbn, issued_date FROM issued_status),
fr AS (SELECT issued_id, MIN(return_date) AS first_return_date, COUNT(DISTINCT return_id) AS n_returns
       FROM return_status WHERE issued_id IS NOT NULL GROUP BY 1)
"""

LOAN_DURATIONS_SQL = _SPANS + """
SELECT dl.issued_id, dl.issued_date, fr.first_return_date,
       CAST(fr.first_return_date - dl.issued_date AS INTEGER) AS days_out, fr.n_returns
FROM dl JOIN fr USING (issued_id) WHERE fr.first_return_date IS NOT NULL
"""

LATE_RETURNS_SQL = _SPANS + """
SELECT dl.issued_id, dl.issued_member_id, dl.issued_date, fr.first_return_date,
       CAST(fr.first_return_date - dl.issued_date - 30 AS INTEGER) AS late_days,
       CAST((fr.first_return_date - dl.issued_date - 30) * 0.50 AS DECIMAL(20,2)) AS fine
FROM dl JOIN fr USING (issued_id) WHERE fr.first_return_date - dl.issued_date > 30
"""

OVERDUE_TREND_SQL = _SPANS + """,
months AS (SELECT CAST(last_day(CAST(g AS DATE)) AS DATE) AS m
           FROM (SELECT MIN(issued_date) AS lo FROM dl),
                generate_series(CAST(date_trunc('month', lo) AS DATE), DATE '2026-05-01', INTERVAL 1 MONTH) t(g))
SELECT months.m AS month_end,
       COUNT(dl.issued_id) AS overdue_loans,
       COALESCE(SUM(months.m - dl.issued_date), 0)::BIGINT AS total_age_days
FROM months LEFT JOIN dl ON months.m - dl.issued_date > 30
  AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = dl.issued_id
                  AND r.return_date IS NOT NULL AND r.return_date <= months.m)
GROUP BY months.m
"""

MEMBER_FINE_HISTORY_SQL = _SPANS + """,
loans AS (SELECT dl.*, fr.first_return_date AS back FROM dl LEFT JOIN fr USING (issued_id)),
months AS (SELECT CAST(g AS DATE) AS month, last_day(CAST(g AS DATE)) AS m
           FROM generate_series(DATE '2010-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(g)),
charged AS (
  SELECT issued_member_id, month, 0 AS late, 0 AS late_days, 1 AS overdue, m - issued_date AS age
  FROM loans JOIN months ON m - issued_date > 30 AND (back IS NULL OR back > m)
  UNION ALL
  SELECT issued_member_id, month, 1, back - issued_date - 30, 0, 0
  FROM loans JOIN months ON date_trunc('month', back) = month WHERE back - issued_date > 30)
SELECT issued_member_id, month, SUM(late)::BIGINT, SUM(late_days)::BIGINT, SUM(late_days) * 0.50, SUM(overdue)::BIGINT,
       SUM(age) * 0.50, SUM(late_days + age) * 0.50
FROM charged GROUP BY issued_member_id, month
"""

MEMBER_LATE_RATES_SQL = _SPANS + """,
d AS (SELECT dl.issued_member_id, CAST(fr.first_return_date - dl.issued_date AS INTEGER) AS days_out
      FROM dl JOIN fr USING (issued_id) WHERE fr.first_return_date IS NOT NULL)
SELECT issued_member_id, COUNT(*) AS returned_loans, COUNT(*) FILTER (WHERE days_out > 30) AS late_returns,
       COALESCE(SUM(CASE WHEN days_out > 30 THEN days_out - 30 END), 0)::BIGINT AS late_days,
       COUNT(*) FILTER (WHERE days_out > 30) / COUNT(*) AS late_share
FROM d GROUP BY issued_member_id
"""

OVERDUE_AT_CHECKOUT_SQL = """
WITH l AS (SELECT issued_id, issued_member_id AS m, issued_date AS d, back FROM (SELECT DISTINCT * FROM issued_status WHERE issued_member_id IS NOT NULL)
  LEFT JOIN (SELECT issued_id, MIN(return_date) AS back FROM return_status GROUP BY 1) USING (issued_id)),
o AS (SELECT a.issued_id, COUNT(*) AS n, COUNT_IF(a.d - b.d > 30) AS late, COALESCE(SUM(a.d - b.d) FILTER (a.d - b.d > 30), 0) AS days
  FROM l a JOIN l b ON b.m = a.m AND b.d < a.d AND (b.back IS NULL OR b.back > a.d) GROUP BY 1)
SELECT issued_id, m, d, COALESCE(n, 0), COALESCE(late, 0), CAST(COALESCE(days, 0) * 0.50 AS DECIMAL(38, 2)) FROM l LEFT JOIN o USING (issued_id)
"""
