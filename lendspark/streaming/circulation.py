"""Checkout and return calls as an unbounded stream, answered in call order.

Calls may arrive in any order.  Every micro-batch gives its calls the outcomes
they have when all calls so far are applied in order of ``seq``, and sends on
the new outcome of earlier calls that a late one changes.  What this needs of
earlier calls, the first use of each id and the valid calls of each copy, is
kept in Spark's state store under the stream's checkpoint, so neither a restart
nor a late call reads earlier calls again.

Micro-batches are committed through the batch log, so one that is run twice
counts once.  The loans, returns and catalogue before the first call are looked
up by joins in every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators.integrity import ID_LIMIT, QUALITY_LIMIT, TITLE_LIMIT
from lendspark.plans.circulation import isbn_availability, last_status, new_loans, new_returns, outcome_message, over_length, set_status
from lendspark.sources import storage
from lendspark.sources.tables import Library
from lendspark.streaming.log import BatchLog, run_available, stream_table
from lendspark.streaming.shelf import JUDGED, OUTCOMES, REPEATED_ID, FirstUse, Shelves

CALL = ("called_at date, issued_id string, issued_member_id string, issued_book_name string, issued_book_isbn string, "
        "issued_emp_id string, return_id string, book_quality string")
GROUPS = 4096  # of ids, and of copies, that share their state; fixed, as stored state is found by it
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _known(table: DataFrame, key: str, call_key: str, flag: str) -> DataFrame:
    return table.select(F.col(key).alias(call_key)).where(F.col(call_key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _call(*cols: str) -> Column:
    return F.to_json(F.struct(F.to_date("called_at").alias("called_at"), *cols)).alias("call")


def checked_calls(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both logs as one stream, each call with what the tables alone say about it.

    ``final`` is a rejection that no other call can change; ``later`` is one
    that only counts if the call's id is not a repeated one.
    """
    lib = Library(spark, data_dir)
    issues = stream_table(spark, data_dir, "issue_requests", max_files_per_trigger)
    issues = issues.join(_known(lib.loans, "issued_id", "issued_id", "used"), "issued_id", "left")
    issues = issues.join(_known(lib.members, "member_id", "issued_member_id", "member"), "issued_member_id", "left")
    issues = issues.join(_known(lib.employees, "emp_id", "issued_emp_id", "employee"), "issued_emp_id", "left")
    long_issue = over_length({"issued_id": ID_LIMIT, "issued_member_id": ID_LIMIT, "issued_book_isbn": ID_LIMIT,
                           "issued_emp_id": ID_LIMIT, "issued_book_name": TITLE_LIMIT})
    stranger = (F.col("issued_member_id").isNotNull() & F.col("member").isNull()) | (
        F.col("issued_emp_id").isNotNull() & F.col("employee").isNull())
    issues = issues.select(
        "seq", F.lit("issue").alias("kind"), F.col("issued_id").alias("request_id"), F.col("issued_book_isbn").alias("isbn"),
        _final("issued_id", long_issue), F.when(stranger, "rejected:unknown_parent").alias("later"),
        _call("issued_id", "issued_member_id", "issued_book_name", "issued_book_isbn", "issued_emp_id"))

    rets = stream_table(spark, data_dir, "return_requests", max_files_per_trigger)
    rets = rets.join(_known(lib.returns, "return_id", "return_id", "used"), "return_id", "left")
    loans = lib.loans.where(F.col("issued_id").isNotNull()).groupBy("issued_id").agg(
        F.first("issued_book_isbn").alias("isbn"), F.lit(True).alias("loan"))
    rets = rets.join(loans, "issued_id", "left")
    long_return = over_length({"return_id": ID_LIMIT, "issued_id": ID_LIMIT, "book_quality": QUALITY_LIMIT})
    rets = rets.select(
        "seq", F.lit("return").alias("kind"), F.col("return_id").alias("request_id"), "isbn",
        _final("return_id", long_return), F.when(F.col("loan").isNull(), "rejected:unknown_loan").alias("later"),
        _call("return_id", "issued_id", "book_quality"))
    return issues.unionByName(rets)


def _final(call_id: str, long: Column) -> Column:
    return (F.when(F.col(call_id).isNull(), "rejected:null_key").when(long, "rejected:too_long")
            .when(F.col("used"), REPEATED_ID).alias("final"))


def _grouped(calls: DataFrame, settled: Column, place: Column) -> DataFrame:
    """Calls with ``settled`` and their ``place``, the group of ids or copies they belong to; settled ones are spread evenly."""
    return calls.withColumn("settled", settled).withColumn("place", F.pmod(
        F.when(F.col("settled"), F.xxhash64("seq")).otherwise(F.xxhash64(place)), F.lit(GROUPS)).cast("int"))


def judged_calls(calls: DataFrame, books: DataFrame) -> DataFrame:
    """The stream of outcomes: of new calls, and of earlier ones whose outcome has changed."""
    by_id = _grouped(calls, F.col("request_id").isNull() | (F.coalesce("final", F.lit("")) == REPEATED_ID),
                     F.concat_ws(":", "kind", "request_id"))
    judged = by_id.groupBy("place").transformWithState(FirstUse(), JUDGED, "Append", "None")
    by_copy = _grouped(judged.join(isbn_availability(books), "isbn", "left"),
                       F.col("available").isNull() | (F.col("rejection").isNotNull() & ~F.col("revised")), F.col("isbn"))
    return by_copy.groupBy("place").transformWithState(Shelves(), OUTCOMES, "Append", "None")


class CirculationStream:
    """Answers desk calls as they arrive, from the tables of ``data_dir`` and the state under ``out_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.lib = Library(spark, data_dir)
        self.log = BatchLog(spark, f"{out_dir}/outcomes")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Answer everything that has arrived, then stop."""
        calls = checked_calls(self.spark, self.data_dir, max_files_per_trigger)
        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it starts with
        try:
            run_available(judged_calls(calls, self.lib.books), self._commit, f"{self.out_dir}/checkpoint")
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        self.log.commit(batch_id, {"calls": df.withColumn("batch", F.lit(batch_id).cast("bigint"))})

    def outcomes(self) -> DataFrame:
        """One row per call so far with its present outcome; ``call`` holds what was asked."""
        rows = self.log.read("calls")
        if rows is None:
            rows = self.spark.createDataFrame([], f"{OUTCOMES}, batch bigint")
        told = F.max_by(F.struct("isbn", "outcome"), F.when(F.col("outcome").isNotNull(), F.col("batch")))
        calls = rows.groupBy("seq").agg(
            F.max("kind").alias("kind"), F.max("request_id").alias("request_id"), told.alias("told"), F.max("call").alias("call"))
        return calls.select("seq", "kind", "request_id", "told.isbn", "told.outcome", F.from_json("call", CALL).alias("call")) \
            .withColumn("message", outcome_message())

    def loans(self) -> DataFrame:
        """The loans that the calls so far add."""
        return new_loans(self.outcomes().where(F.col("outcome") == "issued").select("call.*"))

    def returns(self) -> DataFrame:
        """The returns that the calls so far add."""
        return new_returns(self.outcomes().where(F.col("outcome") == "returned").select("call.*"))

    def books(self) -> DataFrame:
        """The catalogue with every copy's status after the calls so far."""
        return set_status(self.lib.books, last_status(self.outcomes()))


def circulation_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what is new in the desk logs of ``data_dir`` as a stream; return the outcomes of all calls so far."""
    stream = CirculationStream(spark, data_dir, out_dir)
    stream.run(max_files_per_trigger)
    return stream.outcomes().select("seq", "kind", "request_id", "isbn", "outcome")


def circulation_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return circulation_stream(spark, data_dir, storage.new_run_dir(spark, "circulation_stream"))
