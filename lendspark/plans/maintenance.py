"""Maintenance runs: scripted edits, guarded deletes, stored reports and exports.

Every job writes its results to new locations under the work folder and never
over the tables it reads.
"""

from __future__ import annotations

import time
import uuid
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.operators import edits as E
from lendspark.operators.lookup import likely_named
from lendspark.plans import reports as R
from lendspark.plans.circulation import run_circulation_batch
from lendspark.sources import storage
from lendspark.sources.tables import LOAN_COLUMNS, SCHEMAS, Library

# The maintenance edits of the circulation database: the book added to the
# catalogue, the member whose address changes, the loans whose returns are
# recorded as damaged, and the loan deleted.
NEW_BOOK = ("978-1-60129-456-2", "To Kill a Mockingbird", "Classic", Decimal("6.00"), "yes", "Harper Lee",
            "J.B. Lippincott & Co.")
ADDRESS_CHANGE = ("C103", "125 Oak st")
DAMAGED_IDS = ("IS112", "IS117", "IS118")
DELETE_ID = "IS101"


def apply_edits(books: DataFrame, members: DataFrame, returns: DataFrame, loans: DataFrame,
                new_book=NEW_BOOK, address_change=ADDRESS_CHANGE, damaged_ids=DAMAGED_IDS,
                delete_id: str = DELETE_ID) -> tuple[dict[str, DataFrame], DataFrame]:
    """The edited tables and a per-table summary of rows before, after and changed."""
    spark = books.sparkSession
    member_id, new_address = address_change
    new_row = spark.createDataFrame([new_book], SCHEMAS["books"])
    books2 = E.insert(books, new_row)
    hit_member = F.col("member_id") == F.lit(member_id)
    members2 = E.update(members, hit_member, {"member_address": F.lit(new_address)})
    returns2 = E.add_column(returns.drop("book_quality") if "book_quality" in returns.columns else returns,
                            "book_quality", T.StringType())
    returns2 = E.backfill(returns2, "book_quality", "Good")
    returns2 = E.update(returns2, F.col("issued_id").isin(list(damaged_ids)), {"book_quality": F.lit("Damaged")})
    hit_loan = F.col("issued_id") == F.lit(delete_id)
    loans2 = E.delete(loans, hit_loan)

    def summary(name, df, before_extra, changed):
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_before"),
            (F.count(F.lit(1)) + before_extra).cast("bigint").alias("rows_after"),
            changed.cast("bigint").alias("rows_changed"),
        )

    n_deleted = F.count(F.when(F.coalesce(hit_loan, F.lit(False)), 1))
    report = (
        summary("books", books, F.lit(1), F.lit(1))
        .unionByName(summary("members", members, F.lit(0), F.count(F.when(F.coalesce(hit_member, F.lit(False)), 1))))
        .unionByName(summary("return_status", returns, F.lit(0), F.count(F.lit(1))))
        .unionByName(summary("issued_status", loans, -n_deleted, n_deleted))
    )
    return {"books": books2, "members": members2, "return_status": returns2, "issued_status": loans2}, report


def apply_script_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the maintenance edits, write the four edited tables, return the summary."""
    lib = Library(spark, data_dir)
    tables, report = apply_edits(lib.books, lib.members, lib.returns, lib.loans)
    out = storage.new_run_dir(spark, "apply_script_edits")
    tables["summary"] = report
    return storage.commit(spark, out, tables)["summary"]


def blocked_loan_deletes(loans: DataFrame, returns: DataFrame, emp_id: str = R.DEFAULT_EMP_ID) -> DataFrame:
    """Loans of one employee that a delete cannot remove because returns refer to them."""
    return E.blocked_deletes(loans, F.col("issued_emp_id") == F.lit(emp_id), returns, "issued_id", "issued_id") \
        .withColumnRenamed("n_refs", "n_returns")


def blocked_loan_deletes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return blocked_loan_deletes(lib.loans, lib.returns)


def delete_loans(loans: DataFrame, returns: DataFrame, where) -> tuple[DataFrame, DataFrame]:
    """The loan table after deleting rows matching ``where`` that no return refers to, and the blocked rows."""
    blocked = E.blocked_deletes(loans, where, returns, "issued_id", "issued_id")
    refs = returns.select("issued_id").where(F.col("issued_id").isNotNull()).distinct().withColumn("_ref", F.lit(True))
    flagged = loans.join(refs, "issued_id", "left")
    kept = flagged.where(~F.coalesce(where, F.lit(False)) | F.col("_ref").isNotNull()).select(*LOAN_COLUMNS)
    return kept, blocked


# ---------------------------------------------------------------- stored reports

REPORT_TABLES = ["summary_table", "expensive_books", "branch_performance_report", "active_members", "overdue_books_details"]


def report_tables(lib: Library, as_of=None) -> dict[str, DataFrame]:
    """The snapshot report tables of a reporting run."""
    return {
        "summary_table": R.book_issue_counts(lib.books, lib.loans),
        "expensive_books": R.expensive_books(lib.books),
        "branch_performance_report": R.branch_performance(lib.branch, lib.employees, lib.loans, lib.returns, lib.books),
        "active_members": R.active_members(lib.members, lib.loans, as_of, 7),
        "overdue_books_details": R.overdue_loans(lib.loans, lib.returns, as_of, 30),
    }


def materialize_reports(spark: SparkSession, data_dir: str, target_dir: str, as_of=None) -> DataFrame:
    """Write the report tables under ``target_dir``; never overwrite one that exists.

    Tables that already exist are left unchanged and reported in the error
    raised after the others are written.
    """
    written, refused = [], []
    for name, df in report_tables(Library(spark, data_dir), as_of).items():
        try:
            back = storage.materialize(df, f"{target_dir}/{name}")
        except AnalysisException:
            refused.append(name)
            continue
        written.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    if refused:
        raise FileExistsError(f"report tables already exist and were left unchanged: {refused}")
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def materialize_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_reports(spark, data_dir, storage.new_run_dir(spark, "reports"))


# ---------------------------------------------------------------- export


def export_loans_by_month(loans: DataFrame, target_dir: str) -> DataFrame:
    """Write loans partitioned by issue year and month; report rows per partition.

    Each run writes a fresh version folder and then records it in the
    ``_current`` marker table, so readers switch from one complete export to
    the next and never see rows of two runs mixed.
    """
    spark = loans.sparkSession
    version = f"{target_dir}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    parts = loans.select(*LOAN_COLUMNS, F.year("issued_date").alias("year"), F.month("issued_date").alias("month"))
    # Whole months per task, so that each month gets few files; a very large month is split.
    parts.hint("rebalance", "year", "month").write.mode("errorifexists").partitionBy("year", "month").parquet(version)
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{target_dir}/_current")
    schema = T.StructType(SCHEMAS["issued_status"].fields + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
    back = spark.read.schema(schema).parquet(version)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def current_export(spark: SparkSession, target_dir: str) -> DataFrame:
    """The latest complete export under ``target_dir``."""
    latest = spark.read.parquet(f"{target_dir}/_current").agg(F.max("version").alias("v")).first().v
    return spark.read.parquet(latest)


def export_loans_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loans; ``current_export`` of the same folder then reads this run's rows only."""
    return export_loans_by_month(Library(spark, data_dir).loans, f"{storage.work_dir(spark)}/loans_by_month")


# ---------------------------------------------------------------- refresh


def refresh_branch_report(stored: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame],
                          new_loans: DataFrame, new_returns: DataFrame) -> DataFrame:
    """Bring a stored branch report (with ``priced_rows``) up to date after appends.

    Only loans whose id is among the appended loans or the loans of appended
    returns can change their contribution.  Their contribution is computed
    with the tables before and after the batch, and the difference is added
    to the stored rows of their branches; other rows are kept as stored.
    """
    ids = storage.stage(new_loans.select("issued_id").unionByName(new_returns.select("issued_id")).where(
        F.col("issued_id").isNotNull()).distinct(), "changed_loans")

    def contribution(t, sign):
        loans, rets = (likely_named(t[n], "issued_id", ids).join(ids, "issued_id", "left_semi") for n in ("issued_status", "return_status"))
        c = R.branch_totals(t["branch"], t["employees"], loans, rets, t["books"])
        return c.select("branch_id", *[(F.col(x) * sign).alias(x) for x in
                                       ("number_of_books_issued", "number_of_book_returned", "total_revenue", "priced_rows")])

    delta = contribution(after, 1).unionByName(contribution(before, -1)).groupBy("branch_id").agg(
        F.sum("number_of_books_issued").alias("d_issued"), F.sum("number_of_book_returned").alias("d_returned"),
        F.sum("total_revenue").alias("d_revenue"), F.sum("priced_rows").alias("d_priced"),
    )
    zero = F.lit(0)
    merged = stored.join(delta, "branch_id", "full").select(
        "branch_id",
        (F.coalesce("number_of_books_issued", zero) + F.coalesce("d_issued", zero)).cast("bigint").alias("number_of_books_issued"),
        (F.coalesce("number_of_book_returned", zero) + F.coalesce("d_returned", zero)).cast("bigint").alias("number_of_book_returned"),
        (F.coalesce("total_revenue", F.lit(Decimal("0"))) + F.coalesce("d_revenue", F.lit(Decimal("0")))).alias("_rev"),
        (F.coalesce("priced_rows", zero) + F.coalesce("d_priced", zero)).cast("bigint").alias("priced_rows"),
    )
    return merged.select(
        "branch_id", "number_of_books_issued", "number_of_book_returned",
        F.when(F.col("priced_rows") > 0, F.col("_rev")).cast("decimal(20,2)").alias("total_revenue"), "priced_rows",
    ).where(F.col("number_of_books_issued") > 0)


def branch_performance_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the branch report, apply the circulation logs, and upsert the changed branches."""
    lib = Library(spark, data_dir)
    run = storage.new_run_dir(spark, "branch_performance_refresh")
    before = {n: lib.table(n) for n in ("branch", "employees", "issued_status", "return_status", "books")}
    stored = storage.materialize(R.branch_totals(*[before[n] for n in ("branch", "employees", "issued_status",
                                                                        "return_status", "books")]), f"{run}/v0")
    batch = run_circulation_batch(spark, data_dir)
    out = batch["outcomes"]
    after = dict(before, issued_status=batch["issued_status"], return_status=batch["return_status"])
    new_loans = out.where((F.col("kind") == "issue") & (F.col("outcome") == "issued")).select("issued_id")
    new_returns = out.where((F.col("kind") == "return") & (F.col("outcome") == "returned")).select("issued_id")
    refreshed = storage.materialize(refresh_branch_report(stored, before, after, new_loans, new_returns), f"{run}/v1")
    return refreshed.drop("priced_rows")


BLOCKED_LOAN_DELETES_SQL = """
SELECT i.*, r.n AS n_returns
FROM issued_status i JOIN (SELECT issued_id, COUNT(*) AS n FROM return_status GROUP BY issued_id) r
  ON r.issued_id = i.issued_id
WHERE i.issued_emp_id = 'E1001'
"""
