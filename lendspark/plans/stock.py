"""Planning and finding stock: demand per branch, idle copies that another branch needs, and the catalogue's word index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions import dates
from lendspark.functions.text import composed
from lendspark.operators import loans as L
from lendspark.sources import storage
from lendspark.sources.tables import Library

#: What separates words: everything but letters, marks and numbers of any script.
NOT_A_WORD = r"[^\p{L}\p{M}\p{N}]+"


def branch_transfer_candidates(loans: DataFrame, employees: DataFrame, branch: DataFrame, copies: DataFrame,
                               as_of=None, days: int = 365, min_loans: int = 3) -> DataFrame:
    """Copies that stand idle in one branch while another branch lends most of the title.

    Looks at loans of the ``days`` days before the report day.  A book counts
    when it was lent ``min_loans`` times or more and one branch issued over half
    of that.  Its copies are idle in branches that issued none of those loans.
    """
    today = dates.report_date(as_of)
    recent = loans.where(
        (F.col("issued_date") >= dates.date_literal(today - dt.timedelta(days=days)))
        & (F.col("issued_date") < dates.date_literal(today)) & F.col("issued_book_isbn").isNotNull()
    )
    distinct = recent.select("issued_id", F.col("issued_book_isbn").alias("isbn"), "issued_emp_id").distinct()
    lent = L.with_branch(distinct, employees).groupBy("isbn", "branch_id").agg(F.count(F.lit(1)).alias("n"))
    known = branch.select("branch_id").where(F.col("branch_id").isNotNull()).distinct()
    # One row per book: its loans and the branch with most of them.
    books = lent.groupBy("isbn").agg(
        F.sum("n").alias("loans"), F.max("n").alias("to_branch_loans"), F.max_by("branch_id", "n").alias("to_branch_id")
    ).where((F.col("loans") >= min_loans) & (2 * F.col("to_branch_loans") > F.col("loans")))
    books = books.join(known.withColumnRenamed("branch_id", "to_branch_id"), "to_branch_id", "left_semi")
    shelved = copies.join(known, "branch_id", "left_semi").groupBy("isbn", "branch_id").agg(F.count(F.lit(1)).alias("idle_copies"))
    idle = shelved.join(lent, ["isbn", "branch_id"], "left_anti")
    return idle.join(books, "isbn").select(
        "isbn", F.col("branch_id").alias("from_branch_id"), "to_branch_id", "idle_copies", "loans", "to_branch_loans"
    )


def copy_demand_peaks(loans: DataFrame, returns: DataFrame, copies: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """Per book, the most loans out on one day, its first such day, and how many copies are spare then.

    Counts the ``days`` days before the report day.  A loan is out from its issue
    day to the day before its first return; it adds one where that begins and
    takes one off where it ends, so long loans cost no more than short ones.
    """
    today = dates.report_date(as_of)
    start, end = dates.date_literal(today - dt.timedelta(days=days)), dates.date_literal(today)
    first = L.first_returns(returns).select("issued_id", F.col("first_return_date").alias("back"))
    out = L.distinct_loans(loans).where(F.col("issued_book_isbn").isNotNull() & (F.col("issued_date") < end)).join(first, "issued_id", "left")
    out = out.select(F.col("issued_book_isbn").alias("isbn"), F.greatest("issued_date", start).alias("day"), "back").where("back is null or back > day")
    changes = out.select("isbn", "day", F.lit(1).alias("n")).unionByName(out.where(F.col("back") < end).select("isbn", F.col("back").alias("day"), F.lit(-1).alias("n")))
    so_far = Window.partitionBy("isbn").orderBy("day")  # one row per day
    held = changes.groupBy("isbn", "day").agg(F.sum("n").alias("n")).withColumn("n", F.sum("n").over(so_far))
    peaks = held.groupBy("isbn").agg(F.max("n").alias("peak_loans"), F.max_by("day", F.struct("n", -F.unix_date("day"))).alias("peak_day"))
    stocked = copies.where("isbn is not null").groupBy("isbn").agg(F.count("*").alias("copies"))
    zero = F.lit(0).cast("bigint")
    both = peaks.join(stocked, "isbn", "full").select("isbn", F.coalesce("peak_loans", zero).alias("peak_loans"), "peak_day", F.coalesce("copies", zero).alias("copies"))
    return both.withColumn("spare_copies", F.col("copies") - F.col("peak_loans"))


def branch_demand_forecast(loans: DataFrame, employees: DataFrame, branch: DataFrame, as_of=None) -> DataFrame:
    """Loans expected per branch in the report month and the five after it, and a backtest of the six before.

    A branch goes on from its mean of the last six months with the monthly growth
    of all branches together over the last twelve.  The backtest
    forecasts from only what was known before its first month; it also gives
    ``actual_loans`` and ``year_before``, the loans twelve months earlier.
    """
    first = dates.date_literal(dates.report_date(as_of).replace(day=1))
    dated = loans.where(F.col("issued_date") < first).select("issued_id", "issued_emp_id", "issued_date").distinct()
    # Months are numbered from the report month, so the past is negative.
    step = dates.month_boundaries(first, F.col("issued_date")).alias("step")
    counts = storage.stage(L.with_branch(dated, employees).join(branch.select("branch_id").distinct(), "branch_id", "left_semi")
                           .groupBy("branch_id", step).agg(F.count(F.lit(1)).alias("n")), "branch_months")
    known = counts.withColumn("origin", F.explode(F.array(F.lit(-6), F.lit(0)))).withColumn("age", F.col("origin") - F.col("step"))
    levels = known.where("age between 1 and 12").groupBy("origin", "branch_id").agg(
        F.sum(F.when(F.col("age") <= 6, F.col("n")).otherwise(0)).alias("recent"), F.sum(F.when(F.col("age") > 6, F.col("n")).otherwise(0)).alias("before"))
    ratio = F.coalesce(F.try_divide(F.sum("recent"), F.sum("before")), F.lit(1.0))
    growth = levels.groupBy("origin").agg(F.pow(ratio, F.lit(1 / 6)).alias("growth"))
    rows = branch.select("branch_id", F.explode(F.sequence(F.lit(-6), F.lit(5))).alias("step")).withColumn("origin", F.when(F.col("step") < 0, -6).otherwise(0))
    year_before = counts.select("branch_id", (F.col("step") + 12).alias("step"), F.col("n").alias("_earlier"))
    joined = rows.join(levels, ["origin", "branch_id"], "left").join(growth, "origin", "left").join(
        counts, ["branch_id", "step"], "left").join(year_before, ["branch_id", "step"], "left")
    # The middle of the last six months lies 3.5 months before the first one forecast.
    expected = F.col("recent") / 6 * F.pow("growth", F.col("step") - F.col("origin") + 3.5)
    past = lambda c: F.when(F.col("step") < 0, F.coalesce(c, F.lit(0).cast("bigint")))
    return joined.select("branch_id", F.add_months(first, F.col("step")).alias("month"), F.coalesce(expected, F.lit(0.0)).alias("forecast_loans"),
                         past("n").alias("actual_loans"), past("_earlier").alias("year_before"))


def stocktake_reconcile(copies: DataFrame, books: DataFrame, branch: DataFrame, loans: DataFrame, returns: DataFrame) -> DataFrame:
    """What does not add up between the stocktake, the catalogue, the branches and the open loans.

    A copy can have an unreadable label, a book that is not in the catalogue and
    an unknown branch.  A catalogued book without any copy that nobody has
    borrowed is missing.
    """
    finding = lambda rows, name: rows.select(F.lit(name).alias("finding"), "copy_id", "isbn", "branch_id")
    catalogued = books.select("isbn").where("isbn is not null").distinct()
    borrowed = L.open_loans(loans, returns).select(F.col("issued_book_isbn").alias("isbn"))
    missing = catalogued.join(copies, "isbn", "left_anti").join(borrowed, "isbn", "left_anti")
    return (
        finding(copies.where("isbn is null"), "unreadable_label")
        .unionByName(finding(copies.where("isbn is not null").join(catalogued, "isbn", "left_anti"), "not_in_catalogue"))
        .unionByName(finding(copies.where("branch_id is not null").join(branch, "branch_id", "left_anti"), "unknown_branch"))
        .unionByName(finding(missing.select("isbn", F.lit(None).cast("bigint").alias("copy_id"), F.lit(None).cast("string").alias("branch_id")), "missing"))
    )


def catalog_search_index(books: DataFrame) -> DataFrame:
    """Which ISBNs contain a word in title or author, how often, and how many ISBNs have the word.

    Words are runs of letters, marks and numbers, compared in lower case with
    accents kept.  Equal texts of an ISBN's repeated rows count once.
    """
    fields = F.array(*[F.struct(F.lit(c == "book_title").alias("in_title"), F.col(c).alias("text")) for c in ("book_title", "author")])
    texts = books.select("isbn", F.inline(fields)).where(F.col("text").isNotNull()).distinct()
    words = texts.withColumn("text", composed("text")).select(
        "isbn", "in_title", F.explode(F.split(F.lower("text"), NOT_A_WORD)).alias("term")
    ).where(F.col("term") != "")
    hits = storage.stage(words.groupBy("term", "isbn").agg(
        F.count(F.when(F.col("in_title"), 1)).alias("title_hits"), F.count(F.when(~F.col("in_title"), 1)).alias("author_hits"),
    ), "index_hits")
    return hits.join(hits.groupBy("term").agg(F.count(F.lit(1)).alias("n_isbns")), "term")


# ---------------------------------------------------------------- jobs


def branch_transfer_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return branch_transfer_candidates(lib.loans, lib.employees, lib.branch, lib.table("shelf_copies"))


def stocktake_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return stocktake_reconcile(lib.table("shelf_copies"), lib.books, lib.branch, lib.loans, lib.returns)


def copy_demand_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return copy_demand_peaks(lib.loans, lib.returns, lib.table("shelf_copies"))


def branch_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast and its backtest error beside that of repeating last year; return the forecast."""
    lib = Library(spark, data_dir)
    forecast = storage.stage(branch_demand_forecast(lib.loans, lib.employees, lib.branch), "branch_forecast")
    missed = lambda c: F.sum(F.abs(F.col(c) - F.col("actual_loans"))).cast("double")
    return storage.commit(spark, storage.new_run_dir(spark, "branch_demand_forecast"), {
        "forecast": forecast.drop("year_before"),
        "backtest": forecast.agg(missed("forecast_loans").alias("forecast_error"), missed("year_before").alias("year_before_error")),
    })["forecast"]


def catalog_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word index in term order and return it.

    Every file holds a narrow range of terms, so a filter on ``term`` skips all
    files but one or two by their stored minimum and maximum.  A word found in
    very many books spreads over several files.
    """
    index = catalog_search_index(Library(spark, data_dir).books)
    ordered = index.repartitionByRange("term", "isbn").sortWithinPartitions("term", "isbn")
    return storage.materialize(ordered, storage.new_run_dir(spark, "catalog_search_index") + "/terms")


# ------------------------------------------------ expected results as SQL (DuckDB)

BRANCH_TRANSFER_CANDIDATES_SQL = """
WITH lent AS (
  SELECT DISTINCT i.issued_id, i.issued_book_isbn AS isbn, e.branch_id
  FROM issued_status i LEFT JOIN employees e ON e.emp_id = i.issued_emp_id
  WHERE i.issued_date >= DATE '2025-06-01' AND i.issued_date < DATE '2026-06-01'),
busiest AS (
  SELECT isbn, branch_id, COUNT(*) AS n, (SELECT COUNT(*) FROM lent o WHERE o.isbn = lent.isbn) AS loans
  FROM lent WHERE branch_id IN (SELECT branch_id FROM branch) GROUP BY isbn, branch_id)
SELECT c.isbn, c.branch_id, b.branch_id, COUNT(*), b.loans, b.n
FROM shelf_copies c JOIN busiest b ON b.isbn = c.isbn AND b.loans >= 3 AND b.n * 2 > b.loans
WHERE c.branch_id IN (SELECT branch_id FROM branch)
  AND NOT EXISTS (SELECT 1 FROM lent WHERE lent.isbn = c.isbn AND lent.branch_id = c.branch_id)
GROUP BY ALL
"""

COPY_DEMAND_PEAKS_SQL = """
WITH l AS (SELECT issued_id, issued_book_isbn AS isbn, issued_date AS d, back FROM (SELECT DISTINCT * FROM issued_status)
  LEFT JOIN (SELECT issued_id, MIN(return_date) AS back FROM return_status GROUP BY 1) USING (issued_id)),
days AS (SELECT CAST(day AS DATE) AS day FROM generate_series(DATE '2026-06-01' - 365, DATE '2026-05-31', INTERVAL 1 DAY) t(day)),
held AS (SELECT isbn, day, COUNT(*) AS n FROM l JOIN days ON d <= day AND (back IS NULL OR back > day) WHERE isbn IS NOT NULL GROUP BY ALL),
peaks AS (SELECT isbn, MAX(n) AS n, arg_max(day, (n, -epoch(day))) AS day FROM held GROUP BY 1),
stock AS (SELECT isbn, COUNT(*) AS copies FROM shelf_copies WHERE isbn IS NOT NULL GROUP BY 1)
SELECT isbn, COALESCE(n, 0), day, COALESCE(copies, 0), COALESCE(copies, 0) - COALESCE(n, 0) FROM peaks FULL JOIN stock USING (isbn)
"""

STOCKTAKE_RECONCILE_SQL = """
SELECT 'unreadable_label', copy_id, isbn, branch_id FROM shelf_copies WHERE isbn IS NULL
UNION ALL SELECT 'not_in_catalogue', copy_id, isbn, branch_id FROM shelf_copies WHERE isbn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books b WHERE b.isbn = shelf_copies.isbn)
UNION ALL SELECT 'unknown_branch', copy_id, isbn, branch_id FROM shelf_copies
  WHERE branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branch b WHERE b.branch_id = shelf_copies.branch_id)
UNION ALL SELECT DISTINCT 'missing', NULL::BIGINT, isbn, NULL FROM books WHERE NOT EXISTS (SELECT 1 FROM shelf_copies c WHERE c.isbn = books.isbn)
  AND NOT EXISTS (SELECT 1 FROM issued_status l WHERE l.issued_book_isbn = books.isbn AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id))
"""
