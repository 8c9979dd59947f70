"""Continuous catalogue feed ingest.

Every micro-batch of feed lines is parsed as in the batch parser; rejected
lines go to the quarantine of that batch, and the accepted rows are folded
into the running "latest row per ISBN" (greatest ``line_id`` wins, whatever
the arrival order).  The current books table, the original catalogue with the
latest feed row of every feed ISBN, is written with each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.plans.catalog import accepted_rows, latest_per_isbn, merge_books, parse_feed
from lendspark.sources import storage
from lendspark.sources.tables import BOOK_COLUMNS, Library
from lendspark.streaming.log import BatchLog, run_available, stream_table


def combine_latest(parts: DataFrame) -> DataFrame:
    """Merge per-batch latest rows: greatest line_id per ISBN, line counts summed."""
    return parts.groupBy("isbn").agg(
        F.max_by(F.struct(*BOOK_COLUMNS[1:]), "line_id").alias("_row"),
        F.sum("n_feed_lines").cast("bigint").alias("n_feed_lines"),
        F.max("line_id").alias("line_id"),
    ).select("isbn", "_row.*", "n_feed_lines", "line_id")


def feed_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the feed of ``data_dir`` as a stream; return the current books table."""
    books = Library(spark, data_dir).books
    log = BatchLog(spark, f"{out_dir}/batches")

    def handle(df: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        parsed = parse_feed(df)
        part = latest_per_isbn(accepted_rows(parsed))
        earlier = log.read("latest", [b for b in log.committed() if b < batch_id][-1:])
        latest = combine_latest(part if earlier is None else earlier.unionByName(part))
        log.commit(batch_id, {
            "quarantine": parsed.where(F.col("reject_reason").isNotNull()).select("line_id", "received_at", "line", "reject_reason"),
            "latest": latest,
            "books": merge_books(books, latest),
        })

    run_available(stream_table(spark, data_dir, "catalog_feed", max_files_per_trigger), handle, f"{out_dir}/checkpoint")
    done = log.committed()
    if not done:
        return books.select(*BOOK_COLUMNS)
    return log.read("books", done[-1:])


def feed_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream_ingest(spark, data_dir, storage.new_run_dir(spark, "feed_stream_ingest"))
