"""Loans and returns stored in buckets of their shared key.

Many reports join returns to loans.  Stored in the same number of buckets of
``issued_id``, sorted within them, both tables are joined and counted where they
lie: the shuffle is paid once, when they are written, and not in every report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from lendspark.sources import storage
from lendspark.sources.tables import Library

KEYS = {"issued_status": "issued_id", "return_status": "issued_id"}
ROWS_PER_BUCKET = 2_000_000


def lay_out(spark: SparkSession, data_dir: str, buckets: int | None = None) -> Library:
    """The tables of ``data_dir``, with loans and returns written to the work folder in ``buckets``.

    By default a bucket holds about ROWS_PER_BUCKET loans.  The bucketed tables are
    registered in the session's catalogue under new names; plan functions take
    them like any others.
    """
    plain, run = Library(spark, data_dir), storage.new_run_dir(spark, "bucketed")
    buckets = buckets or plain.loans.count() // ROWS_PER_BUCKET + 1
    tables = {}
    for name, key in KEYS.items():
        stored = f"{name}_{uuid.uuid4().hex}"
        # One task a bucket, so that each is one file.
        plain.table(name).repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", f"{run}/{name}").saveAsTable(stored, format="parquet")
        tables[name] = spark.table(stored)
    return Library(spark, data_dir, tables)
