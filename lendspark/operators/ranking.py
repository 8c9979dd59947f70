"""Ranking without funnelling a large group through one task.

``top_k_per_group`` keeps the k best rows of every group in two rounds: first
within salted sub-groups (the group key plus a hash bucket of a tie-breaking
column), then among the at most ``k * buckets`` survivors of each group.  The
best k of a group are always among the best k of its sub-groups, so the result
is exact, and a hot group is sorted by many tasks instead of one.

``global_position`` numbers rows 1..N in a total order the way a sort does:
range-partition by the order, number rows inside each partition, and add the
row counts of the partitions before it.  No step needs all rows in one task.
The range-partitioned rows are written once to the work folder, so the
numbering and the partition sizes always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.sources import storage


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], tie_col: str, k: int,
    rank_col: str = "rank", buckets: int = 32,
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order)."""
    salt = F.pmod(F.xxhash64(F.col(tie_col)), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries come from sampling, and a shuffle's output order can
    # differ between evaluations, so the partition ids are written once and
    # both the local numbering and the partition sizes read that one copy.
    ranged = storage.stage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "ranged")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def position_in_group(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row within its group in ``order`` (a total order per group).

    Rows are numbered globally in (group, order) with :func:`global_position`,
    then each group's first position is subtracted, so even a group holding a
    large share of the rows is numbered by many tasks.  Group columns must not
    be null (the join back to the first positions is an equi-join).
    """
    numbered = global_position(df, [*(F.col(g).asc_nulls_first() for g in group), *order], "_gpos")
    firsts = numbered.groupBy(*group).agg(F.min("_gpos").alias("_first"))
    return (
        numbered.join(firsts, group, "inner")
        .withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("bigint"))
        .drop("_gpos", "_first")
    )
