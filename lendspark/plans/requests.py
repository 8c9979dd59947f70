"""Desk-call analytics over the checkout and return logs.

Calls are ordered by ``seq`` (the order the desk made them); ``called_at`` is
the desk clock, which runs behind for desks that synced late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import loans as L
from lendspark.operators.sequence import fill_forward, previous_in_order, prior_max
from lendspark.sources.tables import Library

def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timestamp_ntz, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def desk_sessions(issue_requests: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each employee's checkout calls grouped into sessions split by idle gaps over ``gap``.

    Calls at the same instant are counted together first.  The previous call
    time and the session start are found with bucketed scans, so the busiest
    desk is not sorted by a single task.
    """
    gap_us = int(gap.total_seconds() * 1_000_000)
    instants = (
        issue_requests.where(F.col("issued_emp_id").isNotNull())
        .groupBy("issued_emp_id", "called_at").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_t", micros(F.col("called_at")))
    )
    with_prev = previous_in_order(instants, "issued_emp_id", "_t", "_t", "_prev")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_us), F.col("_t"))
    )
    sessions = fill_forward(starts, "issued_emp_id", "_t", "_start", "_session")
    return sessions.groupBy("issued_emp_id", "_session").agg(
        F.min("called_at").alias("session_start"), F.max("called_at").alias("session_end"),
        F.sum("n").cast("bigint").alias("calls"),
    ).drop("_session")


def request_contention(issue_requests: DataFrame, books: DataFrame) -> DataFrame:
    """ISBNs requested two or more times in the checkout log."""
    per = issue_requests.where(F.col("issued_book_isbn").isNotNull()).groupBy(F.col("issued_book_isbn").alias("isbn")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("issued_member_id").alias("members"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
    ).where(F.col("calls") >= 2)
    cat = books.select("isbn").distinct().withColumn("in_catalogue", F.lit(True))
    return per.join(cat, "isbn", "left").withColumn("in_catalogue", F.coalesce("in_catalogue", F.lit(False)))


def all_calls(issue_requests: DataFrame, return_requests: DataFrame) -> DataFrame:
    """Both logs as one table of calls: seq, kind, called_at, request id and member."""
    return issue_requests.select(
        "seq", F.lit("issue").alias("kind"), "called_at", F.col("issued_id").alias("request_id"), "issued_member_id"
    ).unionByName(return_requests.select(
        "seq", F.lit("return").alias("kind"), "called_at", F.col("return_id").alias("request_id"),
        F.lit(None).cast("string").alias("issued_member_id"),
    ))


def late_requests(issue_requests: DataFrame, return_requests: DataFrame,
                  lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Calls whose time lies more than ``lag`` behind a call with a smaller seq."""
    return late_calls(all_calls(issue_requests, return_requests), lag)


def late_calls(calls: DataFrame, lag: dt.timedelta) -> DataFrame:
    """The late ones among ``calls`` of both kinds (``seq``, ``kind``, ``called_at``)."""
    scanned = prior_max(calls, "seq", "called_at", "prior_max")
    lag_us = int(lag.total_seconds() * 1_000_000)
    diff = micros(F.col("prior_max")) - micros(F.col("called_at"))
    return scanned.where(diff > lag_us).select(
        "seq", "kind", "called_at", "prior_max", F.floor(diff / 1_000_000).cast("bigint").alias("lateness_seconds")
    )


def quality_class(col: str) -> Column:
    q = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(q == "good", "good").when(q == "damaged", "damaged").otherwise("other")


def damage_rates(return_requests: DataFrame, loans: DataFrame, books: DataFrame) -> DataFrame:
    """Share of return calls reporting damage, per category of the returned book."""
    loan_cat = L.with_category(
        loans.where(F.col("issued_id").isNotNull()).select("issued_id", "issued_book_isbn").dropDuplicates(["issued_id"]),
        books,
    ).select("issued_id", "category")
    calls = return_requests.join(loan_cat, "issued_id", "inner").withColumn("_q", quality_class("book_quality"))
    per = calls.groupBy("category").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("_q") == "good", 1)).alias("good"),
        F.count(F.when(F.col("_q") == "damaged", 1)).alias("damaged"),
        F.count(F.when(F.col("_q") == "other", 1)).alias("other"),
    )
    rated = F.col("good") + F.col("damaged")
    return per.withColumn("damage_rate", F.when(rated > 0, F.col("damaged") / rated))


def desk_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return desk_sessions(Library(spark, data_dir).issue_requests)


def request_contention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return request_contention(lib.issue_requests, lib.books)


def late_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return late_requests(lib.issue_requests, lib.return_requests)


def damage_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return damage_rates(lib.return_requests, lib.loans, lib.books)


# ------------------------------------------------ expected results as SQL (DuckDB)

DESK_SESSIONS_SQL = """
WITH c AS (SELECT issued_emp_id, called_at FROM issue_requests WHERE issued_emp_id IS NOT NULL),
p AS (SELECT *, LAG(called_at) OVER (PARTITION BY issued_emp_id ORDER BY called_at) AS prev FROM c),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR called_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY issued_emp_id ORDER BY called_at ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT issued_emp_id, MIN(called_at) AS session_start, MAX(called_at) AS session_end, COUNT(*) AS calls
FROM s GROUP BY issued_emp_id, sid
"""

REQUEST_CONTENTION_SQL = """
SELECT issued_book_isbn AS isbn, COUNT(*) AS calls, COUNT(DISTINCT issued_member_id) AS members,
       MIN(seq) AS first_seq, MAX(seq) AS last_seq,
       issued_book_isbn IN (SELECT isbn FROM books WHERE isbn IS NOT NULL) AS in_catalogue
FROM issue_requests WHERE issued_book_isbn IS NOT NULL GROUP BY issued_book_isbn HAVING COUNT(*) >= 2
"""

LATE_REQUESTS_SQL = """
WITH c AS (SELECT seq, 'issue' AS kind, called_at FROM issue_requests
           UNION ALL SELECT seq, 'return', called_at FROM return_requests),
p AS (SELECT *, MAX(called_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM c)
SELECT seq, kind, called_at, prior_max,
       CAST(floor(epoch_us(prior_max - called_at) / 1000000) AS BIGINT) AS lateness_seconds
FROM p WHERE prior_max - called_at > INTERVAL 1 HOUR
"""

DAMAGE_RATES_SQL = """
WITH lc AS (SELECT DISTINCT i.issued_id, c.category FROM issued_status i
            LEFT JOIN (SELECT isbn, MIN(category) AS category FROM books GROUP BY isbn) c ON c.isbn = i.issued_book_isbn),
q AS (SELECT lc.category, lower(trim(r.book_quality)) AS q FROM return_requests r JOIN lc ON lc.issued_id = r.issued_id)
SELECT category, COUNT(*) AS calls, COUNT(*) FILTER (WHERE q = 'good') AS good,
       COUNT(*) FILTER (WHERE q = 'damaged') AS damaged,
       COUNT(*) FILTER (WHERE q IS NULL OR q NOT IN ('good', 'damaged')) AS other,
       CASE WHEN COUNT(*) FILTER (WHERE q IN ('good', 'damaged')) > 0
            THEN COUNT(*) FILTER (WHERE q = 'damaged') / COUNT(*) FILTER (WHERE q IN ('good', 'damaged')) END AS damage_rate
FROM q GROUP BY category
"""
