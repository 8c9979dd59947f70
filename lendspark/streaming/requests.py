"""Streaming desk-call reports: hourly windows, request de-duplication, late calls.

Every micro-batch leaves its calls, or a partial aggregate of them, in the batch
log.  Results are made from all of these, so calls that arrive late (a desk that
synced two days behind) still land in their own hour, and the order in which
calls arrive never decides anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.plans.requests import LATE_REQUESTS_SQL, all_calls, late_calls
from lendspark.sources import storage
from lendspark.streaming.log import BatchLog, run_available, stream_table


def call_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both desk logs as one stream of calls (seq, kind, called_at, request_id, issued_member_id)."""
    return all_calls(
        stream_table(spark, data_dir, "issue_requests", max_files_per_trigger),
        stream_table(spark, data_dir, "return_requests", max_files_per_trigger),
    )


def request_windows_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly call counts per kind, and distinct callers for checkout windows."""
    log = BatchLog(spark, f"{out_dir}/batches")

    def handle(df: DataFrame, batch_id: int) -> None:
        w = df.withColumn("window_start", F.expr("called_at - make_dt_interval(0, 0, minute(called_at), extract(SECOND FROM called_at))"))
        log.commit(batch_id, {
            "calls": w.groupBy("window_start", "kind").agg(F.count(F.lit(1)).alias("calls")),
            "callers": w.where((F.col("kind") == "issue") & F.col("issued_member_id").isNotNull())
            .select("window_start", "kind", "issued_member_id").distinct(),
        })

    run_available(call_stream(spark, data_dir, max_files_per_trigger), handle, f"{out_dir}/checkpoint")
    return request_windows_result(log)


def request_windows_result(log: BatchLog) -> DataFrame:
    calls = log.read("calls").groupBy("window_start", "kind").agg(F.sum("calls").cast("bigint").alias("calls"))
    callers = log.read("callers").groupBy("window_start", "kind").agg(F.count_distinct("issued_member_id").alias("callers"))
    return calls.join(callers, ["window_start", "kind"], "left").select(
        "window_start", "kind", "calls",
        F.when(F.col("kind") == "issue", F.coalesce("callers", F.lit(0))).cast("bigint").alias("callers"),
    )


def request_dedup_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """First call per request id (lowest seq), number of calls, and the first call's time.

    Once everything available has been read, the first calls of ids not handed
    on before are committed to the ``kept`` log, for downstream consumers.  Each
    id is handed on once: should a later run bring a call with a lower ``seq``
    for it, only the returned table changes.
    """
    log, kept = BatchLog(spark, f"{out_dir}/batches"), BatchLog(spark, f"{out_dir}/kept")

    def handle(df: DataFrame, batch_id: int) -> None:
        log.commit(batch_id, {"partial": df.where(F.col("request_id").isNotNull()).groupBy("kind", "request_id").agg(
            F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_calls"),
            F.min_by("called_at", "seq").alias("first_called_at"),
        )})

    run_available(call_stream(spark, data_dir, max_files_per_trigger), handle, f"{out_dir}/checkpoint")
    first = request_dedup_result(log)
    runs = kept.committed()
    new = first.join(kept.read("calls", runs), ["kind", "request_id"], "left_anti") if runs else first
    kept.commit(runs[-1] + 1 if runs else 0, {"calls": new.select("kind", "request_id", "first_seq", "first_called_at")})
    return first


def request_dedup_result(log: BatchLog) -> DataFrame:
    return log.read("partial").groupBy("kind", "request_id").agg(
        F.min("first_seq").alias("first_seq"), F.sum("n_calls").cast("bigint").alias("n_calls"),
        F.min_by("first_called_at", "first_seq").alias("first_called_at"),
    )


def request_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_windows_stream(spark, data_dir, storage.new_run_dir(spark, "request_windows"))


def request_dedup_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_dedup_stream(spark, data_dir, storage.new_run_dir(spark, "request_dedup_stream"))


REQUEST_WINDOWS_SQL = """
WITH c AS (SELECT date_trunc('hour', called_at) AS window_start, 'issue' AS kind, issued_member_id FROM issue_requests
           UNION ALL SELECT date_trunc('hour', called_at), 'return', NULL FROM return_requests)
SELECT window_start, kind, COUNT(*) AS calls,
       CASE WHEN kind = 'issue' THEN COUNT(DISTINCT issued_member_id) END AS callers
FROM c GROUP BY window_start, kind
"""

REQUEST_DEDUP_STREAM_SQL = """
WITH c AS (SELECT 'issue' AS kind, issued_id AS request_id, seq, called_at FROM issue_requests
           UNION ALL SELECT 'return', return_id, seq, called_at FROM return_requests)
SELECT kind, request_id, MIN(seq) AS first_seq, COUNT(*) AS n_calls, arg_min(called_at, seq) AS first_called_at
FROM c WHERE request_id IS NOT NULL GROUP BY kind, request_id
"""


def late_requests_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                         lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Late-synced calls among all calls that the streams of both desk logs have brought so far.

    Whether a call is late depends on every call with a smaller ``seq``, and
    those may still arrive.  Micro-batches are therefore stored as they come and
    judged together.
    """
    log = BatchLog(spark, f"{out_dir}/batches")
    run_available(call_stream(spark, data_dir, max_files_per_trigger),
                  lambda df, batch_id: log.commit(batch_id, {"calls": df.select("seq", "kind", "called_at")}), f"{out_dir}/checkpoint")
    calls = log.read("calls")
    return late_calls(spark.createDataFrame([], "seq bigint, kind string, called_at timestamp_ntz") if calls is None else calls, lag)


def late_requests_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_requests_stream(spark, data_dir, storage.new_run_dir(spark, "late_requests"))


# The streamed job has the same final rows as the batch one.
LATE_REQUESTS_STREAM_SQL = LATE_REQUESTS_SQL
