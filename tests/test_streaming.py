"""Streaming jobs: final results equal the batch results, across stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lendspark.plans.catalog import merge_catalog_feed_job
from lendspark.plans.circulation import circulation_batch_job, run_circulation_batch
from lendspark.sources.tables import read_table
from lendspark.streaming import circulation as CS
from lendspark.streaming import feed as FS
from lendspark.streaming import requests as RS
from tests.conftest import LIBRARY_TABLES, data_dir, duck, rows_of_duck, rows_of_spark

LOGS = ("issue_requests", "return_requests")


def copy_tables(spark, src, dst, split=None, parts=3, only_first=False, leave_out=()):
    """Copy the library tables into folders; ``split`` tables are cut into ``parts`` files by order."""
    for name in LIBRARY_TABLES:
        if name in leave_out:
            continue
        df = read_table(spark, src, name)
        if name not in (split or ()):
            df.coalesce(1).write.parquet(f"{dst}/{name}.parquet")
            continue
        order = "line_id" if name == "catalog_feed" else "seq"
        cuts = sorted(r[0] for r in df.select(order).collect())
        bounds = [cuts[len(cuts) * i // parts] for i in range(parts)] + [cuts[-1] + 1]
        for i in range(parts if not only_first else 1):
            piece = df.where((F.col(order) >= bounds[i]) & (F.col(order) < bounds[i + 1]))
            piece.coalesce(1).write.mode("append").parquet(f"{dst}/{name}.parquet")


def add_remaining(spark, src, dst, name, parts=3, reverse=False):
    df = read_table(spark, src, name)
    order = "line_id" if name == "catalog_feed" else "seq"
    cuts = sorted(r[0] for r in df.select(order).collect())
    bounds = [cuts[len(cuts) * i // parts] for i in range(parts)] + [cuts[-1] + 1]
    idx = list(range(1, parts))
    for i in (reversed(idx) if reverse else idx):
        piece = df.where((F.col(order) >= bounds[i]) & (F.col(order) < bounds[i + 1]))
        piece.coalesce(1).write.mode("append").parquet(f"{dst}/{name}.parquet")


def deliver(src, dst, pieces, of=3):
    """Add ``pieces`` of both desk logs to ``dst``: a file each, cut in the order the rows are stored."""
    for name in LOGS:
        rows = pq.read_table(f"{src}/{name}.parquet")
        os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
        for i in pieces:
            start, end = rows.num_rows * i // of, rows.num_rows * (i + 1) // of
            pq.write_table(rows.slice(start, end - start), f"{dst}/{name}.parquet/piece-{i}.parquet")


def test_calls_in_any_order_give_the_batch_results(spark, scratch):
    """Files arrive in stored order, which is not call order, the last one first; then the jobs start anew."""
    src, data = data_dir("odd"), f"{scratch}/data"
    copy_tables(spark, src, data, leave_out=LOGS)
    for pieces in ([2], [0, 1]):
        deliver(src, data, pieces)
        outcomes = CS.circulation_stream(spark, data, f"{scratch}/c", max_files_per_trigger=1)
        late = RS.late_requests_stream(spark, data, f"{scratch}/l", max_files_per_trigger=1)
    batch = run_circulation_batch(spark, src)
    assert rows_of_spark(outcomes) == rows_of_spark(batch["outcomes"].select(outcomes.columns))
    stream = CS.CirculationStream(spark, data, f"{scratch}/c")
    assert rows_of_spark(stream.books()) == rows_of_spark(batch["books"])
    want = rows_of_duck(duck(src), RS.LATE_REQUESTS_STREAM_SQL)
    assert rows_of_spark(late) == want and want


def test_a_late_call_is_answered_from_state(spark, scratch):
    """After a restart, one late call changes what it must and brings no earlier call back."""
    src, data = data_dir("sf0.001"), f"{scratch}/data"
    copy_tables(spark, src, data, leave_out=LOGS)
    calls = {name: read_table(spark, src, name) for name in LOGS}
    batch = run_circulation_batch(spark, src)
    twice = batch["outcomes"].where("outcome in ('issued', 'unavailable') and kind = 'issue'").groupBy("isbn").agg(
        F.min("seq").alias("seq"), F.count("*").alias("n"), F.min_by("outcome", "seq").alias("first"))
    late = twice.where("n > 1 and first = 'issued'").orderBy("seq").first().seq  # without it, the next caller gets the book
    for piece in (F.col("seq") != late, F.col("seq") == late):
        for name, rows in calls.items():
            rows.where(piece).coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")
        got = CS.circulation_stream(spark, data, f"{scratch}/c")
    stream = CS.CirculationStream(spark, data, f"{scratch}/c")
    sent = stream.log.read("calls").where(F.col("batch") > 0)
    assert {r.outcome for r in sent.where(F.col("seq") != late).collect()} == {"unavailable"} and sent.count() <= 4
    assert rows_of_spark(got) == rows_of_spark(circulation_batch_job(spark, src))
    loans = batch["issued_status"].join(read_table(spark, src, "issued_status"), "issued_id", "left_anti")
    assert rows_of_spark(stream.loans()) == rows_of_spark(loans.select(stream.loans().columns))
    returns = batch["return_status"].join(read_table(spark, src, "return_status"), "return_id", "left_anti")
    assert rows_of_spark(stream.returns()) == rows_of_spark(returns.select(stream.returns().columns))


def test_circulation_stream_job_reads_tables(spark):
    src = data_dir("sf0.001")
    assert rows_of_spark(CS.circulation_stream_job(spark, src)) == rows_of_spark(circulation_batch_job(spark, src))


def test_request_streams_match_sql_after_restart(spark, scratch):
    src, data = data_dir("odd"), f"{scratch}/data"
    con = duck(src)
    deliver(src, data, [2, 0, 1])
    windows = RS.request_windows_stream(spark, data, f"{scratch}/w", max_files_per_trigger=1)
    assert rows_of_spark(windows) == rows_of_duck(con, RS.REQUEST_WINDOWS_SQL)
    for _ in range(2):
        dedup = RS.request_dedup_stream(spark, data, f"{scratch}/d", max_files_per_trigger=1)
        assert rows_of_spark(dedup) == rows_of_duck(con, RS.REQUEST_DEDUP_STREAM_SQL)
    kept = RS.BatchLog(spark, f"{scratch}/d/kept").read("calls")
    assert rows_of_spark(kept) == rows_of_spark(dedup.select(kept.columns))


def test_feed_stream_equals_merge(spark, scratch):
    src = data_dir("odd")
    copy_tables(spark, src, f"{scratch}/data", split=("catalog_feed",), only_first=True)
    out = f"{scratch}/feed"
    FS.feed_stream_ingest(spark, f"{scratch}/data", out, max_files_per_trigger=1)
    add_remaining(spark, src, f"{scratch}/data", "catalog_feed", reverse=True)
    got = FS.feed_stream_ingest(spark, f"{scratch}/data", out, max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(merge_catalog_feed_job(spark, src))


def test_batch_log_survives_a_half_written_batch(spark, scratch):
    log = RS.BatchLog(spark, f"{scratch}/log")
    # A stopped attempt: a table was written but the batch was never committed.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{log.path(0)}/attempts/00000000000000000000-dead/t")
    assert log.committed() == []
    log.commit(0, {"t": spark.createDataFrame([(2,)], "x int")})
    log.commit(0, {"t": spark.createDataFrame([(3,)], "x int")})
    assert log.committed() == [0]
    assert [r.x for r in log.read("t").collect()] == [2]
