"""The previous row of the same key in a total order, without hot-key tasks.

A window ``lag`` partitioned by the key sends every row of a key to one task,
so a book requested by a third of all calls would be sorted by a single task.
``previous_in_order`` splits the order column into ranges (buckets):

1. inside each (key, bucket) a window ``lag`` finds the previous row;
2. per (key, bucket) an aggregate keeps the value of the last row;
3. over those per-bucket rows (at most one per bucket, so a bounded number
   per key) a window ``lag`` finds the last value of the previous non-empty
   bucket, which is the answer for the first row of each bucket.

The result is exact; no task sees more than one bucket of one key.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, key: str, order: str, value: str, out: str = "prev",
                      rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``out`` = ``value`` of the row with the next smaller ``order`` of the same ``key``.

    ``order`` must be unique per key and ``value`` non-null; ``out`` is null
    for the first row of a key.
    """
    b = _in_ranges(df, order, rows_per_bucket)
    inside = b.withColumn("_prev_in", F.lag(value).over(Window.partitionBy(key, "_bucket").orderBy(order)))
    last = b.groupBy(key, "_bucket").agg(F.max_by(value, order).alias("_last"))
    carried = last.withColumn(
        "_prev_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_prev_bucket")
    return (
        inside.join(carried, [key, "_bucket"], "left")
        .withColumn(out, F.coalesce("_prev_in", "_prev_bucket"))
        .drop("_bucket", "_prev_in", "_prev_bucket")
    )


def _in_ranges(df: DataFrame, order: str, rows_per_bucket: int) -> DataFrame:
    """Add ``_bucket``: which range of ``order`` a row is in.

    Ranges end at quantiles, so each holds about ``rows_per_bucket`` rows however
    uneven the values are; a few wrong clocks cannot push the others into one range.
    """
    ranges = math.ceil(df.count() / rows_per_bucket)
    shares = [i / ranges for i in range(1, ranges)]
    limits = sorted(set(df.approxQuantile(order, shares, 0.25 / ranges))) if shares else []
    if not limits:
        return df.withColumn("_bucket", F.lit(0))
    splits = [-math.inf, *limits, math.inf]
    return Bucketizer(splits=splits, inputCol=order, outputCol="_bucket", handleInvalid="keep").transform(df)


def fill_forward(df: DataFrame, key: str, order: str, value: str, out: str,
                 rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``out`` = the last non-null ``value`` at or before each row, per ``key`` in ``order``.

    ``order`` must be a unique integer per key.  Same bucketing as
    :func:`previous_in_order`: a within-bucket scan, then the last non-null
    value of earlier buckets carried in from a small per-bucket table.
    """
    b = _in_ranges(df, order, rows_per_bucket)
    w_in = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    inside = b.withColumn("_in", F.last(value, ignorenulls=True).over(w_in))
    last = b.where(F.col(value).isNotNull()).groupBy(key, "_bucket").agg(F.max_by(value, order).alias("_last"))
    # Every bucket of the key, so that buckets without a value carry the closest earlier one.
    all_b = b.select(key, "_bucket").distinct().join(last, [key, "_bucket"], "left")
    w_b = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = all_b.withColumn("_carry_all", F.last("_last", ignorenulls=True).over(w_b)).select(key, "_bucket", "_carry_all")
    return (
        inside.join(filled, [key, "_bucket"], "left")
        .withColumn(out, F.coalesce("_in", "_carry_all"))
        .drop("_bucket", "_in", "_carry_all")
    )


def prior_max(df: DataFrame, order: str, value: str, out: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among rows with a smaller ``order`` (all rows, no key).

    Rows are cut into ranges of ``order``; each range computes its running
    maximum, and the maxima of earlier ranges come from a table with one row
    per range, so no task holds more than one range.
    """
    b = _in_ranges(df, order, rows_per_bucket)
    w_in = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = b.withColumn("_in", F.max(value).over(w_in))
    per = b.groupBy("_bucket").agg(F.max(value).alias("_m"))
    carried = per.withColumn(
        "_carry", F.max("_m").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_carry")
    return (
        inside.join(F.broadcast(carried), "_bucket", "left")
        .withColumn(out, F.greatest("_in", "_carry"))
        .drop("_bucket", "_in", "_carry")
    )
