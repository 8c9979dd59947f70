"""Mixing of sources to target weights, exact to the word where document lengths allow it.

Every source gets a number of words to contribute.  Whole passes over the source
come first; what is left is less than the source and is fitted as a subset sum:

1. Documents are counted by exact length, per source.
2. Each length gives its proportional share of documents, rounded down.  The
   small rest is closed by a bounded knapsack over the lengths still available,
   solved with one bit per reachable sum.
3. Of each length, the number of documents found is drawn in a seeded order.

The table of lengths stays small: a source of N words has at most about
sqrt(2 N) different lengths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm import spans
from lendspark.operators.ranking import position_in_group
from lendspark.sources import storage

MAX_PASSES = 3
GAP_WORDS = 100_000  # left to the knapsack, so that many sums can be made
WEIGHTS = 3  # sources in order weigh 1, 2, 3, 1, 2, 3, ...


def fill_gap(lengths: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """How many of each length to add so that the sum comes as close to ``gap`` as possible, never above.

    Bit s of ``reached`` says that sum s can be made.  Counts are split into
    powers of two, and the search ends as soon as the gap itself is reached.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached, mask, steps = 1, (1 << gap + 1) - 1, []
    for i in np.random.RandomState(0).permutation(len(lengths)).tolist():
        length, left, size = int(lengths[i]), int(min(counts[i], gap // lengths[i] if lengths[i] else 0)), 1
        while left > 0 and not reached >> gap & 1:
            size = min(size, left)
            new = reached << length * size & mask & ~reached
            steps.append((i, size, new))
            reached, left, size = reached | new, left - size, size * 2
    total = reached.bit_length() - 1
    for i, size, new in reversed(steps):
        if new >> total & 1:
            taken[i] += size
            total -= int(lengths[i]) * size
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or just below."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    share = counts * (max(0, budget - GAP_WORDS) / total)
    taken = np.minimum(np.floor(share), counts).astype(np.int64)
    # One more of the lengths that rounding cost most, as long as they fit.
    order = np.argsort(taken - share, kind="stable")
    order = order[(taken < counts)[order]]
    fits = np.cumsum(lengths[order]) <= budget - int((lengths * taken).sum()) - GAP_WORDS
    taken[order[fits]] += 1
    return taken + fill_gap(lengths, counts - taken, budget - int((lengths * taken).sum()))


def _fit(source: pd.DataFrame) -> pd.DataFrame:
    source = source.sort_values("size")
    taken = fit_budget(source["size"].to_numpy(), source["count"].to_numpy(), int(source["rest"].iloc[0]))
    return source[["code", "size", "count"]].assign(take=taken)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: words per source and what the mix takes of them.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null last,
    weigh 1, 2, 3, and so on again.  They share the size of all by weight; a
    target stops at MAX_PASSES times its source, and the others share the excess.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("weight", ((place - 1) % WEIGHTS + 1).cast("double")).withColumn("cap", F.col("source_size") * float(MAX_PASSES))
    upward = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    after = upward.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    unit = (everything - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # Sources are capped from the smallest on until a unit of weight fits under the next cap.
    units = weighed.withColumn("unit", unit).where(F.col("unit") * F.col("weight") <= F.col("cap"))
    level = units.agg(F.min_by("unit", F.struct(F.col("cap") / F.col("weight"), "weight"))).first()[0] or 0.0
    return weighed.select("source", "source_size", F.least(F.col("cap"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``key``, ``size``, ``source_size``, ``target`` and ``copies`` for every row of ``docs``.

    ``size`` is the number of words (0 for a null text), ``copies`` how often the
    mix takes the document, 0 to MAX_PASSES times.  The same rows and seed give
    the same mix.  ``docs`` has ``doc_id``, ``text`` and ``source``.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    sizes = storage.stage(docs.select("doc_id", "source", words.alias("size"), spans.row_key("doc_id", "text", "source").alias("key"), F.xxhash64(F.struct(F.col("source"), F.col("source").isNull())).alias("code")), "sizes")
    targets = source_targets(sizes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    targets = storage.stage(targets.withColumn("passes", passes).withColumn("rest", F.round("target").cast("bigint") - F.col("passes") * F.col("source_size")).withColumn("code", F.xxhash64(F.struct(F.col("source"), F.col("source").isNull()))).drop("source"), "targets")
    lengths = sizes.groupBy("code", "size").count().join(targets.select("code", "rest"), "code")
    takes = storage.stage(lengths.groupBy("code").applyInPandas(_fit, "code bigint, size bigint, count bigint, take bigint"), "takes")
    placed = sizes.join(takes, ["code", "size"])
    some = placed.where("take > 0 and take < count").withColumn("group", F.xxhash64("code", "size"))
    drawn = position_in_group(some, ["group"], [F.xxhash64(F.lit(seed), "key"), F.col("key")], "place").withColumn("extra", (F.col("place") <= F.col("take")).cast("bigint"))
    whole = placed.where("take = 0 or take = count").withColumn("extra", (F.col("take") > 0).cast("bigint"))
    columns = ["doc_id", "key", "size", "code", "extra"]
    chosen = whole.select(columns).unionByName(drawn.select(columns)).join(targets, "code")
    return chosen.select("doc_id", "key", "size", "source_size", "target", (F.col("passes") + F.col("extra")).alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`mix_sources` takes it."""
    keyed = docs.withColumn("_key", spans.row_key("doc_id", "text", "source"))
    copies = mix_sources(docs, seed).groupBy(F.col("key").alias("_key")).agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    # Rows that agree in all of this are equally good; the first ones get the copies that do not divide evenly.
    taken = keyed.join(copies.where("_copies > 0"), "_key")
    place = F.when(F.col("_rows") > 1, F.row_number().over(Window.partitionBy("_key").orderBy("_key"))).otherwise(1)
    times = F.floor(F.col("_copies") / F.col("_rows")) + (F.col("_place") <= F.col("_copies") % F.col("_rows")).cast("bigint")
    return taken.withColumn("_place", place).withColumn("_times", times).where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_times")))).select(docs.columns)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
