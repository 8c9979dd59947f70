"""Checkout and return processing for whole logs of desk calls.

The desk calls the checkout and return procedures one request at a time.
Here a whole log of calls is applied as one batch job with the same outcome
for every call as applying them one by one in ``seq`` order:

* **Validity** of a call (null or too-long ids, a repeated id, an unknown
  member, employee or loan) depends only on the tables as they were before
  the batch and on calls with a lower ``seq``, so it is computed with joins
  against key sets and a minimum ``seq`` per id.
* **Availability** of a copy depends on call order.  Every valid checkout
  leaves its ISBN unavailable and every valid return frees it, so a valid
  checkout succeeds exactly when the previous valid event of its ISBN is a
  return, or when there is none and the copy was available at the start.
  ``previous_in_order`` finds that previous event without sending a hot ISBN
  to a single task.

Every job writes its new tables and the outcomes as one commit (see
``lendspark.sources.storage``), under a folder named after the batch, so a
rerun after a stop returns the committed result instead of applying any call
twice, and readers switch to the new tables only once all are written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators.integrity import ID_LIMIT, QUALITY_LIMIT, TITLE_LIMIT
from lendspark.operators.lookup import likely_named
from lendspark.operators.sequence import previous_in_order
from lendspark.sources import storage
from lendspark.sources.tables import BOOK_COLUMNS, LOAN_COLUMNS, RETURN_COLUMNS, Library


def _mentioned(table: DataFrame, key: str, calls: DataFrame, col: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` occurs in ``calls[col]``.

    A batch of calls is small next to the tables it checks, so the table is
    filtered by a semi join against the batch's keys (broadcast when small)
    instead of being de-duplicated or shuffled as a whole.
    """
    wanted = calls.select(F.col(col).alias(key)).where(F.col(key).isNotNull()).distinct()
    return table.join(wanted, key, "left_semi")


def _flag_in(df: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``col`` equals some non-null ``key`` of ``keys``."""
    hit = _mentioned(keys.select(key), key, df, col).select(F.col(key).alias(col)).distinct().withColumn(flag, F.lit(True))
    return df.join(hit, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _first_seq(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``_first_seq``: the lowest seq of the calls sharing this call's id."""
    firsts = df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min("seq").alias("_first_seq"))
    return df.join(firsts, id_col, "left")


def over_length(lengths: dict[str, int]):
    cond = F.lit(False)
    for c, n in lengths.items():
        cond = cond | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    return cond


def check_issue_requests(requests: DataFrame, loans: DataFrame, members: DataFrame, employees: DataFrame) -> DataFrame:
    """Checkout calls with ``rejection`` (the first rule broken, or null when valid)."""
    loans = likely_named(loans.select("issued_id"), "issued_id", requests.select("issued_id"))
    r = _first_seq(requests, "issued_id")
    r = _flag_in(r, "issued_id", loans, "issued_id", "_known_id")
    r = _flag_in(r, "issued_member_id", members, "member_id", "_member_ok")
    r = _flag_in(r, "issued_emp_id", employees, "emp_id", "_emp_ok")
    too_long = over_length({"issued_id": ID_LIMIT, "issued_member_id": ID_LIMIT, "issued_book_isbn": ID_LIMIT,
                          "issued_emp_id": ID_LIMIT, "issued_book_name": TITLE_LIMIT})
    unknown_parent = (F.col("issued_member_id").isNotNull() & ~F.col("_member_ok")) | (
        F.col("issued_emp_id").isNotNull() & ~F.col("_emp_ok")
    )
    rejection = (
        F.when(F.col("issued_id").isNull(), "rejected:null_key")
        .when(too_long, "rejected:too_long")
        .when(F.col("_known_id") | (F.col("seq") > F.col("_first_seq")), "rejected:duplicate_key")
        .when(unknown_parent, "rejected:unknown_parent")
    )
    return r.withColumn("rejection", rejection).drop("_first_seq", "_known_id", "_member_ok", "_emp_ok")


def check_return_requests(requests: DataFrame, returns: DataFrame, loans: DataFrame) -> DataFrame:
    """Return calls with ``rejection`` and, for known loans, the loan's ISBN and title."""
    returns = likely_named(returns.select("return_id"), "return_id", requests.select("return_id"))
    loans = likely_named(loans, "issued_id", requests.select("issued_id"))
    r = _first_seq(requests, "return_id")
    r = _flag_in(r, "return_id", returns, "return_id", "_known_id")
    loan = _mentioned(loans, "issued_id", r, "issued_id").groupBy("issued_id").agg(
        F.first("issued_book_isbn").alias("_loan_isbn"), F.first("issued_book_name").alias("_loan_title"),
        F.lit(True).alias("_loan_ok"),
    )
    r = r.join(loan, "issued_id", "left").withColumn("_loan_ok", F.coalesce("_loan_ok", F.lit(False)))
    too_long = over_length({"return_id": ID_LIMIT, "issued_id": ID_LIMIT, "book_quality": QUALITY_LIMIT})
    rejection = (
        F.when(F.col("return_id").isNull(), "rejected:null_key")
        .when(too_long, "rejected:too_long")
        .when(F.col("_known_id") | (F.col("seq") > F.col("_first_seq")), "rejected:duplicate_key")
        .when(~F.col("_loan_ok"), "rejected:unknown_loan")
    )
    return r.withColumn("rejection", rejection).drop("_first_seq", "_known_id", "_loan_ok")


def isbn_availability(books: DataFrame) -> DataFrame:
    """Per catalogue ISBN: ``available`` when every row's status is exactly 'yes'."""
    return books.groupBy("isbn").agg(
        F.min(F.coalesce(F.col("status") == "yes", F.lit(False))).alias("available")
    )


def set_status(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Books with ``status`` replaced on every row of an ISBN in ``changes(isbn, new_status)``."""
    return books.join(changes, "isbn", "left").select(
        *[F.coalesce("new_status", "status").alias("status") if c == "status" else F.col(c) for c in BOOK_COLUMNS]
    )


def last_status(outcomes: DataFrame) -> DataFrame:
    """Per ISBN lent or returned by the calls: ``new_status`` after the last such call."""
    effective = outcomes.where(F.col("outcome").isin("issued", "returned") & F.col("isbn").isNotNull())
    return effective.groupBy("isbn").agg(F.max_by("kind", "seq").alias("_last")).select(
        "isbn", F.when(F.col("_last") == "issue", "no").otherwise("yes").alias("new_status")
    )


def outcome_message(outcome: str = "outcome", isbn: str = "isbn", title: str | None = None) -> Column:
    """The desk's reply to a call; null when the value it names is null."""
    msg = (
        F.when(F.col(outcome) == "issued", F.concat(F.lit("Loan recorded for ISBN "), F.col(isbn)))
        .when(F.col(outcome) == "unavailable", F.concat(F.lit("The requested book is not available: ISBN "), F.col(isbn)))
        .when(F.col(outcome).startswith("rejected:"), F.concat(F.lit("Request rejected: "), F.substring_index(F.col(outcome), ":", -1)))
    )
    if title is not None:
        msg = msg.when(F.col(outcome) == "returned", F.concat(F.lit("Thank you for returning "), F.col(title)))
    return msg


def new_loans(calls: DataFrame, *kept: str) -> DataFrame:
    """The loan rows of issued calls, and the columns ``kept`` of the calls."""
    return calls.select(
        "issued_id", "issued_member_id", "issued_book_name", F.to_date("called_at").alias("issued_date"),
        "issued_book_isbn", "issued_emp_id", *kept,
    )


def new_returns(calls: DataFrame, *kept: str) -> DataFrame:
    """The return rows of returned calls, and the columns ``kept`` of the calls."""
    return calls.select(
        "return_id", "issued_id", F.lit(None).cast("string").alias("return_book_name"),
        F.to_date("called_at").alias("return_date"), F.lit(None).cast("string").alias("return_book_isbn"),
        "book_quality", *kept,
    )


def with_quality(returns: DataFrame) -> DataFrame:
    if "book_quality" in returns.columns:
        return returns.select(*RETURN_COLUMNS, "book_quality")
    return returns.select(*RETURN_COLUMNS, F.lit(None).cast("string").alias("book_quality"))


# ---------------------------------------------------------------- issue


def plan_issue_batch(requests: DataFrame, loans: DataFrame, books: DataFrame, members: DataFrame,
                     employees: DataFrame) -> dict[str, DataFrame]:
    """Outcomes and next tables for a log of checkout calls.

    Only the first valid call per ISBN can be issued, and only when the copy
    was available before the batch; that first call is a minimum ``seq`` per
    ISBN, an aggregate that splits across tasks however hot the ISBN is.
    """
    checked = check_issue_requests(requests, loans, members, employees)
    valid = checked.where(F.col("rejection").isNull() & F.col("issued_book_isbn").isNotNull())
    firsts = valid.groupBy("issued_book_isbn").agg(F.min("seq").alias("_first_valid"))
    avail = isbn_availability(_mentioned(books, "isbn", requests, "issued_book_isbn")).withColumnRenamed("isbn", "issued_book_isbn")
    decided = checked.join(firsts, "issued_book_isbn", "left").join(avail, "issued_book_isbn", "left")
    outcome = F.coalesce(
        F.col("rejection"),
        F.when(
            F.col("issued_book_isbn").isNotNull() & F.coalesce("available", F.lit(False))
            & (F.col("seq") == F.col("_first_valid")), "issued"
        ).otherwise("unavailable"),
    )
    outcomes = decided.withColumn("outcome", outcome).select(
        "seq", "called_at", "issued_id", "issued_member_id", "issued_book_name", "issued_book_isbn",
        "issued_emp_id", "outcome", outcome_message(isbn="issued_book_isbn").alias("message"),
    ).persist()
    issued = outcomes.where(F.col("outcome") == "issued")
    lent = issued.select(F.col("issued_book_isbn").alias("isbn"), F.lit("no").alias("new_status")).distinct()
    return {
        "outcomes": outcomes,
        "issued_status": loans.select(*LOAN_COLUMNS).unionByName(new_loans(issued)),
        "books": set_status(books, lent),
    }


# ---------------------------------------------------------------- return


def plan_return_batch(requests: DataFrame, returns: DataFrame, loans: DataFrame, books: DataFrame) -> dict[str, DataFrame]:
    """Outcomes and next tables for a log of return calls."""
    checked = check_return_requests(requests, returns, loans)
    outcomes = checked.select(
        "seq", "called_at", "return_id", "issued_id", "book_quality",
        F.coalesce("rejection", F.lit("returned")).alias("outcome"),
        F.when(F.col("rejection").isNull(), F.col("_loan_isbn")).alias("isbn"),
        F.when(F.col("rejection").isNull(), F.col("_loan_title")).alias("title"),
    ).withColumn("message", outcome_message(title="title")).persist()
    returned = outcomes.where(F.col("outcome") == "returned")
    freed = returned.where(F.col("isbn").isNotNull()).select("isbn", F.lit("yes").alias("new_status")).distinct()
    return {
        "outcomes": outcomes,
        "return_status": with_quality(returns).unionByName(new_returns(returned)),
        "books": set_status(books, freed),
    }


# ---------------------------------------------------------------- mixed log


def plan_circulation_batch(issue_requests: DataFrame, return_requests: DataFrame, loans: DataFrame,
                           returns: DataFrame, books: DataFrame, members: DataFrame,
                           employees: DataFrame) -> dict[str, DataFrame]:
    """Outcomes and next tables for the merged checkout and return logs in seq order."""
    part = plan_circulation_part(issue_requests, return_requests, loans, returns, books, members, employees)
    return {
        "outcomes": part["outcomes"],
        "issued_status": loans.select(*LOAN_COLUMNS).unionByName(part["new_loans"]),
        "return_status": with_quality(returns).unionByName(part["new_returns"]),
        "books": set_status(books, part["status"]),
    }


def plan_circulation_part(issue_requests: DataFrame, return_requests: DataFrame, loans: DataFrame,
                          returns: DataFrame, books: DataFrame, members: DataFrame, employees: DataFrame) -> dict[str, DataFrame]:
    """What both logs change: ``outcomes``, ``new_loans``, ``new_returns`` and ``status`` (isbn, new_status)."""
    # Several steps below read the checked calls, which are looked up in whole tables once.
    issues = storage.stage(check_issue_requests(issue_requests, loans, members, employees), "checked_issues")
    rets = storage.stage(check_return_requests(return_requests, returns, loans), "checked_returns")
    isbns = issues.select(F.col("issued_book_isbn").alias("isbn")).unionByName(rets.select(F.col("_loan_isbn").alias("isbn")))
    start = storage.stage(isbn_availability(_mentioned(books, "isbn", isbns, "isbn")), "availability")
    catalogued = start.select("isbn")
    valid_issue_events = issues.where(F.col("rejection").isNull() & F.col("issued_book_isbn").isNotNull()).select(
        "seq", F.col("issued_book_isbn").alias("isbn"), F.lit("issue").alias("kind")
    )
    valid_return_events = rets.where(F.col("rejection").isNull() & F.col("_loan_isbn").isNotNull()).select(
        "seq", F.col("_loan_isbn").alias("isbn"), F.lit("return").alias("kind")
    ).join(catalogued, "isbn", "left_semi")
    valid = storage.stage(valid_issue_events.unionByName(valid_return_events), "valid_calls")
    events = previous_in_order(valid, "isbn", "seq", "kind", "prev_kind")
    issue_state = events.where(F.col("kind") == "issue").select("seq", "prev_kind")
    decided = issues.join(issue_state, "seq", "left").join(
        start.withColumnRenamed("isbn", "issued_book_isbn"), "issued_book_isbn", "left"
    )
    can_lend = F.col("available").isNotNull() & (
        (F.col("prev_kind") == "return") | (F.col("prev_kind").isNull() & F.col("available"))
    )
    issue_out = decided.select(
        "seq", "called_at", F.lit("issue").alias("kind"), F.col("issued_id").alias("request_id"),
        F.col("issued_book_isbn").alias("isbn"),
        F.coalesce("rejection", F.when(F.col("issued_book_isbn").isNotNull() & can_lend, "issued").otherwise("unavailable")).alias("outcome"),
        "issued_id", "issued_member_id", "issued_book_name", "issued_book_isbn", "issued_emp_id",
        F.lit(None).cast("string").alias("return_id"), F.lit(None).cast("string").alias("book_quality"),
    )
    return_out = rets.select(
        "seq", "called_at", F.lit("return").alias("kind"), F.col("return_id").alias("request_id"),
        F.when(F.col("rejection").isNull(), F.col("_loan_isbn")).alias("isbn"),
        F.coalesce("rejection", F.lit("returned")).alias("outcome"),
        "issued_id", F.lit(None).cast("string").alias("issued_member_id"),
        F.lit(None).cast("string").alias("issued_book_name"), F.lit(None).cast("string").alias("issued_book_isbn"),
        F.lit(None).cast("string").alias("issued_emp_id"), "return_id", "book_quality",
    )
    outcomes = storage.stage(issue_out.unionByName(return_out).withColumn("message", outcome_message()), "outcomes")
    issued = outcomes.where((F.col("kind") == "issue") & (F.col("outcome") == "issued"))
    returned = outcomes.where((F.col("kind") == "return") & (F.col("outcome") == "returned"))
    return {
        "outcomes": outcomes,
        "new_loans": new_loans(issued),
        "new_returns": new_returns(returned),
        "status": last_status(outcomes),
    }


# ---------------------------------------------------------------- runs


def batch_dir(spark: SparkSession, job: str, data_dir: str, *logs: DataFrame) -> str:
    """The folder of one batch: named after what the logs hold and the files of the tables they apply to.

    A rerun of the same logs against the same tables finds the committed
    result; the same logs against tables that have changed since are a new batch.
    """
    lib = Library(spark, data_dir)
    keys = [storage.batch_key(log) for log in logs]
    tables = [storage.files_key(lib.table(n)) for n in ("issued_status", "return_status", "books", "members", "employees")]
    digest = hashlib.sha1("|".join([data_dir, *keys, *tables]).encode()).hexdigest()[:16]
    return f"{storage.work_dir(spark)}/{job}/batch-{digest}"


def run_issue_batch(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply the checkout log of a data folder once and return the committed tables."""
    lib = Library(spark, data_dir)
    requests = requests if requests is not None else lib.issue_requests
    return storage.commit_once(
        spark, batch_dir(spark, "issue_batch", data_dir, requests),
        lambda: plan_issue_batch(requests, lib.loans, lib.books, lib.members, lib.employees),
    )


def run_return_batch(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply the return log of a data folder once and return the committed tables."""
    lib = Library(spark, data_dir)
    requests = requests if requests is not None else lib.return_requests
    return storage.commit_once(
        spark, batch_dir(spark, "return_batch", data_dir, requests),
        lambda: plan_return_batch(requests, lib.returns, lib.loans, lib.books),
    )


def run_circulation_batch(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Apply both logs of a data folder once, in seq order, and return the committed tables."""
    lib = Library(spark, data_dir)
    return storage.commit_once(
        spark, batch_dir(spark, "circulation_batch", data_dir, lib.issue_requests, lib.return_requests),
        lambda: plan_circulation_batch(lib.issue_requests, lib.return_requests, lib.loans, lib.returns,
                                       lib.books, lib.members, lib.employees),
    )


def issue_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_issue_batch(spark, data_dir)["outcomes"].select("seq", "issued_id", "issued_book_isbn", "outcome")


def return_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_return_batch(spark, data_dir)["outcomes"].select("seq", "return_id", "issued_id", "outcome", "isbn", "title")


def circulation_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_circulation_batch(spark, data_dir)["outcomes"].select("seq", "kind", "request_id", "isbn", "outcome")


def circulation_outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Calls per (call day, kind, outcome); late-synced calls count on their own day."""
    return outcomes.groupBy(F.to_date("called_at").alias("day"), "kind", "outcome").agg(
        F.count(F.lit(1)).alias("calls")
    )


def circulation_outcome_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return circulation_outcome_summary(run_circulation_batch(spark, data_dir)["outcomes"])

