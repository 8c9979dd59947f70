"""Next versions of the loan and member tables: one wide loan table, borrowers removed, records merged and repaired.

Every job writes new tables and leaves the ones it reads as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions import dates
from lendspark.functions.text import with_normal_form
from lendspark.operators import loans as L
from lendspark.plans.quality import member_duplicate_clusters
from lendspark.sources import storage
from lendspark.sources.tables import LOAN_COLUMNS, Library


# A list of merged ids up to this length, some 100 MB, is sent to every task rather than all loans to the tasks of their members.
SHORT_LIST = 2_000_000


def loan_fact_table(lib: Library) -> DataFrame:
    """One row per loan with what the other five tables know about it.

    Each lookup is brought to one row per key first, so no join adds rows.  Returns
    come first, as the loans lie by id then, and the long texts of books last.
    Where catalogue rows of an ISBN differ, each column takes its smallest value.
    """
    tasks = L.tasks_for(lib.loans)
    loans = L.by_loan(lib.loans.select("issued_id", "issued_date", "issued_member_id", "issued_book_isbn", "issued_emp_id"), tasks).distinct()
    smallest = lambda df, key, name, columns: df.groupBy(F.col(key).alias(name)).agg(*[F.min(c).alias(c) for c in columns])
    wide = (
        loans.join(L.first_returns(lib.returns, tasks), "issued_id", "left")
        .join(smallest(lib.members, "member_id", "issued_member_id", ["reg_date"]), "issued_member_id", "left")
        .join(smallest(lib.employees, "emp_id", "issued_emp_id", ["position", "branch_id"]), "issued_emp_id", "left")
        .join(smallest(lib.branch, "branch_id", "branch_id", ["branch_address"]), "branch_id", "left")
        .join(smallest(lib.books, "isbn", "issued_book_isbn", ["book_title", "category", "author", "publisher", "rental_price"]), "issued_book_isbn", "left")
    )
    return wide.select(
        "issued_id", "issued_date", "issued_member_id", "issued_book_isbn", "issued_emp_id", "reg_date", "position",
        "branch_id", "branch_address", "book_title", "category", "author", "publisher", "rental_price",
        F.coalesce("n_returns", F.lit(0).cast("bigint")).alias("n_returns"), F.col("first_return_date").alias("return_date"),
        F.datediff("first_return_date", "issued_date").alias("days_out"),
    )


def anonymise_old_loans(loans: DataFrame, returns: DataFrame, as_of=None, keep_days: int = 365) -> DataFrame:
    """All loan rows, without the member where the last return lies over ``keep_days`` days back.

    Loans without a dated return are open and keep their member.
    """
    limit = dates.date_literal(dates.report_date(as_of) - dt.timedelta(days=keep_days))
    closed = returns.where(F.col("issued_id").isNotNull()).groupBy("issued_id").agg(F.max("return_date").alias("_closed"))
    member = F.when(F.col("_closed").isNull(), F.col("issued_member_id"))
    old = closed.where(F.col("_closed") < limit)
    return loans.join(old, "issued_id", "left").withColumn("issued_member_id", member).select(LOAN_COLUMNS)


def consolidate_members(members: DataFrame, loans: DataFrame, clusters: DataFrame) -> dict[str, DataFrame]:
    """Member records of the same person merged into the one with the smallest id.

    ``clusters`` has ``member_id`` and ``cluster_id``, the smallest id of the
    group.  Returns the next ``members`` (the survivor's own values, gaps filled
    from the smallest id that has one; ``merged_ids``; distinct ``loans``), the
    next ``issued_status`` and the ``mapping`` from merged to surviving ids.
    """
    mapping = storage.stage(clusters.where(F.col("member_id") != F.col("cluster_id")).select(
        "member_id", F.col("cluster_id").alias("surviving_id")), "merged_members")
    listed = F.broadcast(mapping) if mapping.count() <= SHORT_LIST else mapping
    renamed = listed.withColumnRenamed("member_id", "issued_member_id")
    moved = loans.join(renamed, "issued_member_id", "left").withColumn(
        "issued_member_id", F.coalesce("surviving_id", "issued_member_id")).select(LOAN_COLUMNS)
    counts = moved.select("issued_id", F.col("issued_member_id").alias("member_id")).distinct().groupBy("member_id").agg(F.count(F.lit(1)).alias("loans"))
    own = F.col("member_id")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), own)).alias(c)
    people = members.join(listed, "member_id", "left").groupBy(F.coalesce("surviving_id", own).alias("_id")).agg(
        first("member_name"), first("member_address"), first("reg_date"),
        F.array_sort(F.collect_set(F.when(F.col("surviving_id").isNotNull(), own))).alias("merged_ids"),
    ).withColumnRenamed("_id", "member_id")
    merged = people.join(counts, "member_id", "left").select(
        "member_id", "member_name", "member_address", "reg_date", "merged_ids", F.coalesce("loans", F.lit(0).cast("bigint")).alias("loans"))
    return {"members": merged, "issued_status": moved, "mapping": mapping}


def repair_loan_isbns(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Loans whose ISBN is not in the catalogue, with the ISBN that was meant where only one can be.

    ``check_digit``: one catalogue ISBN differs in the last character alone;
    ``title``: one has the typed title, apart from case and spacing; else ``none``.
    """
    isbns = books.select("isbn").distinct()
    one = lambda df, key, name: df.groupBy(key).agg(F.count_distinct("isbn").alias("_n"), F.min("isbn").alias(name)).where("_n = 1").drop("_n")
    stem = lambda c: F.when(F.length(c) > 0, F.expr(f"left({c}, length({c}) - 1)"))
    titles = with_normal_form(books.select("isbn", "book_title").distinct(), "book_title", "_title").where("_title != ''")
    broken = loans.select("issued_id", "issued_book_isbn", "issued_book_name").distinct().join(
        isbns.withColumnRenamed("isbn", "issued_book_isbn"), "issued_book_isbn", "left_anti")
    typed = with_normal_form(broken, "issued_book_name", "_title").withColumn("_stem", stem("issued_book_isbn"))
    found = typed.join(one(isbns.withColumn("_stem", stem("isbn")), "_stem", "_by_digit"), "_stem", "left").join(one(titles, "_title", "_by_title"), "_title", "left")
    method = F.when(F.col("_by_digit").isNotNull(), "check_digit").when(F.col("_by_title").isNotNull(), "title").otherwise("none")
    return found.select("issued_id", "issued_book_isbn", F.coalesce("_by_digit", "_by_title").alias("repaired_isbn"), method.alias("method"))


def member_data_export(lib: Library) -> DataFrame:
    """One document per member id: their record, loans with return dates, and desk calls.

    Covers ids that only loans or checkout calls mention.  Lists are in order of
    date or call and empty where there is nothing.  Returns and return calls are
    put with their loan first; then everything goes to its member once, in order
    of member id.
    """
    tasks = L.tasks_for(lib.loans)
    known = lambda rows: L.by_loan(rows.where("issued_id is not null"), tasks)
    returned = known(lib.returns.select("return_id", "issued_id", "return_date")).distinct().groupBy("issued_id").agg(
        F.collect_list("return_date").alias("return_dates"))
    called = known(lib.return_requests).groupBy("issued_id").agg(
        F.collect_set(F.struct("seq", "called_at", "return_id", "issued_id", "book_quality")).alias("return_calls"))
    loans = L.distinct_loans(lib.loans.where("issued_member_id is not null"), tasks).join(returned, "issued_id", "left").join(called, "issued_id", "left")
    dates = F.sort_array(F.coalesce("return_dates", F.array().cast("array<date>"))).alias("return_dates")
    details = ["issued_book_isbn", "issued_book_name", "issued_emp_id"]
    parts = [
        lib.members.where("member_id is not null").select("member_id", F.struct("member_name", "member_address", "reg_date").alias("record")),
        loans.select(F.col("issued_member_id").alias("member_id"), F.struct("issued_date", "issued_id", *details, dates).alias("loan"), "return_calls"),
        lib.issue_requests.where("issued_member_id is not null").select(
            F.col("issued_member_id").alias("member_id"), F.struct("seq", "called_at", "issued_id", *details).alias("checkout")),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    people = rows.repartitionByRange("member_id").groupBy("member_id").agg(
        F.first("record", ignorenulls=True).alias("record"), F.sort_array(F.collect_list("loan")).alias("loans"),
        F.sort_array(F.collect_set("checkout")).alias("checkout_calls"), F.sort_array(F.flatten(F.collect_list("return_calls"))).alias("return_calls"))
    entry = lambda x: F.struct(*[x[c].alias(c) for c in ("issued_id", "issued_date", *details, "return_dates")])
    return people.select("member_id", "record.*", F.transform("loans", entry).alias("loans"), "checkout_calls", "return_calls")


# ---------------------------------------------------------------- jobs


def member_data_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in order of member id, so that a reader of one skips all files but its own."""
    documents = member_data_export(Library(spark, data_dir)).sortWithinPartitions("member_id")
    return storage.materialize(documents, f"{storage.new_run_dir(spark, 'member_data')}/members")


def loan_fact_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide loan table and return it."""
    return storage.materialize(loan_fact_table(Library(spark, data_dir)), storage.new_run_dir(spark, "loan_fact_table") + "/loans")


def anonymise_old_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next loan table, without the borrowers of loans closed long ago, and return it."""
    lib = Library(spark, data_dir)
    return storage.materialize(anonymise_old_loans(lib.loans, lib.returns), storage.new_run_dir(spark, "anonymise_old_loans") + "/issued_status")


def consolidate_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next member and loan tables and the id mapping; return the members."""
    lib = Library(spark, data_dir)
    tables = consolidate_members(lib.members, lib.loans, member_duplicate_clusters(lib.members))
    return storage.commit(spark, storage.new_run_dir(spark, "consolidate_members"), tables)["members"]


def repair_loan_isbns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired loan table and the loans left for manual review; return all broken loans."""
    lib = Library(spark, data_dir)
    broken = storage.stage(repair_loan_isbns(lib.loans, lib.books), "broken_loans")
    fixes = broken.where("repaired_isbn is not null").select("issued_id", "repaired_isbn")
    repaired = lib.loans.join(fixes, "issued_id", "left").withColumn("issued_book_isbn", F.coalesce("repaired_isbn", "issued_book_isbn"))
    storage.commit(spark, storage.new_run_dir(spark, "repair_loan_isbns"), {
        "issued_status": repaired.select(LOAN_COLUMNS), "unrepaired": broken.where("method = 'none'"),
    })
    return broken


# ------------------------------------------------ expected results as SQL (DuckDB)

LOAN_FACT_TABLE_SQL = """
WITH b AS (SELECT isbn, MIN(book_title) AS t, MIN(category) AS c, MIN(author) AS a, MIN(publisher) AS p, MIN(rental_price) AS r FROM books GROUP BY isbn),
rt AS (SELECT issued_id, COUNT(DISTINCT return_id) AS n, MIN(return_date) AS d FROM return_status GROUP BY issued_id)
SELECT i.issued_id, i.issued_date, i.issued_member_id, i.issued_book_isbn, i.issued_emp_id, m.reg_date, e.position, e.branch_id,
       br.branch_address, b.t, b.c, b.a, b.p, b.r, COALESCE(rt.n, 0), rt.d, CAST(rt.d - i.issued_date AS INTEGER)
FROM (SELECT DISTINCT * FROM issued_status) i
LEFT JOIN (SELECT DISTINCT member_id, reg_date FROM members) m ON m.member_id = i.issued_member_id
LEFT JOIN employees e ON e.emp_id = i.issued_emp_id
LEFT JOIN branch br ON br.branch_id = e.branch_id
LEFT JOIN b ON b.isbn = i.issued_book_isbn
LEFT JOIN rt ON rt.issued_id = i.issued_id
"""

ANONYMISE_OLD_LOANS_SQL = """
SELECT i.issued_id,
       CASE WHEN (SELECT MAX(r.return_date) FROM return_status r WHERE r.issued_id = i.issued_id) < DATE '2025-06-01' THEN NULL ELSE i.issued_member_id END,
       i.issued_book_name, i.issued_date, i.issued_book_isbn, i.issued_emp_id
FROM issued_status i
"""
