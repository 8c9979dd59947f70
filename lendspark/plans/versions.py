"""Each day's state of the circulation tables, stored as that day's changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.operators.sequence import prior_max
from lendspark.plans import circulation as C
from lendspark.sources import storage
from lendspark.sources.tables import LOAN_COLUMNS, Library
from lendspark.sources.versions import VersionedTables

EPOCH = dt.date(1970, 1, 1)
KEYS = {"books": "isbn", "issued_status": "issued_id", "return_status": "return_id"}


def with_day(calls: DataFrame) -> DataFrame:
    """Calls with ``version``, the day number they count for: the latest day of the calls up to them in call order.

    So a call that was synced late joins the day then running.
    """
    dated = calls.withColumn("_day", F.unix_date(F.to_date("called_at")))
    return prior_max(dated, "seq", "_day", "_before").withColumn("version", F.greatest("_day", "_before").cast("bigint")).drop("_day", "_before")


def status_changes(calls: DataFrame, books: DataFrame) -> DataFrame:
    """``(isbn, version, status, n_rows)``: days on which catalogue rows end with another status than they began with.

    ``calls`` are loans made and books returned, with their ``version``.
    """
    last = calls.groupBy("isbn", "version").agg(F.max_by("kind", "seq").alias("kind"))
    last = last.select("isbn", "version", F.when(F.col("kind") == "issue", "no").otherwise("yes").alias("status"))
    before = F.lag("status").over(Window.partitionBy("isbn").orderBy("version"))  # one row per book and day
    copies = books.groupBy("isbn").agg(F.count("*").alias("_rows"), *[F.count_if(F.col("status") == s).alias(f"_{s}") for s in ("yes", "no")])
    joined = last.withColumn("_before", before).join(copies, "isbn")
    same = F.when(F.col("_before").isNotNull(), F.when(F.col("_before") == F.col("status"), F.col("_rows")).otherwise(0)).when(
        F.col("status") == "yes", F.col("_yes")).otherwise(F.col("_no"))
    return joined.select("isbn", "version", "status", (F.col("_rows") - same).alias("n_rows")).where("n_rows > 0")


class CirculationVersions:
    """The loan, return and catalogue tables of ``data_dir`` after every day of its desk logs."""

    def __init__(self, spark: SparkSession, data_dir: str, path: str | None = None) -> None:
        self.spark, self.lib = spark, Library(spark, data_dir)
        self.path = path or C.batch_dir(spark, "circulation_versions", data_dir, self.lib.issue_requests, self.lib.return_requests)
        tables = {"books": self.lib.books, "issued_status": self.lib.loans.select(*LOAN_COLUMNS), "return_status": C.with_quality(self.lib.returns)}
        self.stored = VersionedTables(spark, self.path, tables, KEYS)

    def apply(self) -> None:
        """Apply all calls in call order and store each day's changes; a second time it does nothing."""
        if self.stored.is_committed(0):
            return
        lib = self.lib
        part = C.plan_circulation_part(lib.issue_requests, lib.return_requests, lib.loans, lib.returns, lib.books, lib.members, lib.employees)
        calls = storage.stage(with_day(part["outcomes"]), "dated_calls")
        done = calls.where(F.col("outcome").isin("issued", "returned"))
        issued, returned = done.where("kind = 'issue'"), done.where("kind = 'return'")
        status = storage.stage(status_changes(done.where("isbn is not null"), lib.books), "status_changes")
        self.stored.commit(0, {
            "books": {"updated": status.select("isbn", "version", "status")},
            "issued_status": {"added": C.new_loans(issued, "version")},
            "return_status": {"added": C.new_returns(returned, "version")},
        })
        days = calls.select("version").distinct()
        counts = [
            days.join(changed.groupBy("version").agg(n.alias("n")), "version", "left").select("version", F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).alias("n"))
            for name, changed, n in (("books", status, F.sum("n_rows")), ("issued_status", issued, F.count("*")), ("return_status", returned, F.count("*")))
        ]
        storage.commit_once(self.spark, f"{self.path}/days", lambda: {"counts": counts[0].unionByName(counts[1]).unionByName(counts[2])})

    def report(self) -> DataFrame:
        """Rows held, added and changed per day and table."""
        counts = storage.commit_once(self.spark, f"{self.path}/days", dict)["counts"]
        sizes = [table.agg(F.count("*").alias("_size")).select(F.lit(name).alias("table_name"), "_size") for name, table in self.stored.tables.items()]
        is_books = F.col("table_name") == "books"
        added = F.when(is_books, F.lit(0)).otherwise(F.col("n")).cast("bigint")
        so_far = Window.partitionBy("table_name").orderBy("version")  # one row per day
        return counts.join(sizes[0].unionByName(sizes[1]).unionByName(sizes[2]), "table_name").withColumn("rows_added", added).select(
            F.date_from_unix_date(F.col("version").cast("int")).alias("day"), "table_name", (F.col("_size") + F.sum("rows_added").over(so_far)).alias("n_rows"),
            "rows_added", F.when(is_books, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("rows_changed"))

    def read(self, table: str, day=None) -> DataFrame:
        """``books``, ``issued_status`` or ``return_status`` after the last call of ``day``, a date; by default after all calls."""
        return self.stored.read(table, None if day is None else (day - EPOCH).days)


def circulation_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the desk calls day by day, keep each day's tables readable, and report what each day changed."""
    versions = CirculationVersions(spark, data_dir)
    versions.apply()
    versions.stored.merge()
    return versions.report()
