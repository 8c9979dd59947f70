"""Building blocks shared by the loan reports.

The loan table can hold exact repeated rows (a loan synced twice).  Reports
that count *loans* identify a loan by ``issued_id``; reports that mirror the
original SQL count rows.  The helpers below make that choice explicit.

Lookups (a book's category or price, an employee's branch) are aggregated to
one row per key *before* they are joined to the loans, so a join never
multiplies loan rows and the lookup side is as small as it can be.  Spark picks
broadcast or sort-merge for these joins from the measured sizes; adaptive
execution splits skewed partitions of hot books or the self-service desk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 250_000


def tasks_for(loans: DataFrame) -> int:
    """How many tasks should share work on ``loans``, so that each has about ROWS_PER_TASK of them."""
    return loans.count() // ROWS_PER_TASK + 1


def by_loan(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows dealt out by ``issued_id``, before they are grouped by it.

    Nearly every loan has one row, so grouping within each input file first, as
    Spark does otherwise, takes the memory of a whole file and saves nothing.
    Tables dealt to the same number of ``tasks`` are joined without a further
    shuffle, and a task needs no more memory when the tables grow.
    """
    return rows.repartition(tasks, "issued_id") if tasks else rows.repartition("issued_id")


def distinct_loans(loans: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``issued_id``; exact repeated loan rows collapse to one."""
    return by_loan(loans, tasks).dropDuplicates(["issued_id"])


def returned_ids(returns: DataFrame) -> DataFrame:
    """The ``issued_id`` values that some return row names."""
    return returns.select("issued_id").where(F.col("issued_id").isNotNull())


def open_loans(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Loan rows that no return row refers to, whatever the return's date."""
    return loans.join(returned_ids(returns), "issued_id", "left_anti")


def open_loans_on(loans: DataFrame, returns: DataFrame, day) -> DataFrame:
    """Loan rows that were out on a past ``day``: issued by then, and without a return dated by then."""
    return open_loans(loans.where(F.col("issued_date") <= F.lit(day)), returns.where(F.col("return_date") <= F.lit(day)))


def isbn_category(books: DataFrame) -> DataFrame:
    """One category per ISBN: the smallest non-null one when copies disagree."""
    return books.groupBy("isbn").agg(F.min("category").alias("category"))


def isbn_price(books: DataFrame) -> DataFrame:
    """One rental price per ISBN: the smallest non-null one when copies disagree."""
    return books.groupBy("isbn").agg(F.min("rental_price").alias("rental_price"))


def with_category(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Loans with the category of their ISBN (null when the ISBN is unknown)."""
    cats = isbn_category(books).withColumnRenamed("isbn", "issued_book_isbn")
    return loans.join(cats, "issued_book_isbn", "left")


def with_price(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Loans with the rental price of their ISBN (null when unknown)."""
    prices = isbn_price(books).withColumnRenamed("isbn", "issued_book_isbn")
    return loans.join(prices, "issued_book_isbn", "left")


def employee_branch(employees: DataFrame) -> DataFrame:
    """``issued_emp_id -> branch_id``, one row per employee id."""
    return (
        employees.groupBy(F.col("emp_id").alias("issued_emp_id"))
        .agg(F.min("branch_id").alias("branch_id"))
    )


def with_branch(loans: DataFrame, employees: DataFrame) -> DataFrame:
    """Loans with the branch of the employee who issued them (null when unknown)."""
    return loans.join(employee_branch(employees), "issued_emp_id", "left")


def first_returns(returns: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per loan: earliest non-null return date and number of distinct return ids."""
    return by_loan(returns.where(F.col("issued_id").isNotNull()), tasks).groupBy("issued_id").agg(
        F.min("return_date").alias("first_return_date"),
        F.count_distinct("return_id").alias("n_returns"),
    )
