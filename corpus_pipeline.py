"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it left and returns
documents again.  ``run`` writes every stage to the shared work folder and reads
it back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import decontaminate, lines, mixing, neardup, rules
from lendspark.sources import storage


NEEDED = ["doc_id", "text", "lang", "source"]


def _others_apart(stage):
    """``stage`` with all columns it does not need packed into one, so that no name can clash with its own.

    They come back unchanged and in place, but for ``n_chars``, which is that of
    the text as the stage leaves it.
    """

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        packed = {name: f"c{i}" for i, name in enumerate(docs.columns) if name not in NEEDED}
        values = [F.col(f"`{name}`").alias(short) for name, short in packed.items()]
        left = stage(spark, docs.select(*NEEDED, F.struct(F.lit(0).alias("c"), *values).alias("other_columns")), sf_dir)
        columns = {name: F.col(f"other_columns.{packed[name]}") if name in packed else F.col(name) for name in docs.columns}
        if "n_chars" in columns:
            columns["n_chars"] = F.length("text").cast("bigint")
        return left.select(*[value.alias(name) for name, value in columns.items()])

    return run


@_others_apart
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@_others_apart
def common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many of them share; such a line stays in the first document that has it.

    So one copy of a much-copied text stays whole.  Documents that lose their
    last word are left out.
    """
    left = lines.drop_common_lines(docs, keep_first=True)
    return left.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))


@_others_apart
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return neardup.keep_one_of_each(docs, size=5, percent=80)


@_others_apart
def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of the benchmark."""
    return decontaminate.remove_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_others_apart
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the mix, as often as it takes them."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", quality),
    ("common_lines", common_lines),
    ("near_duplicates", near_duplicates),
    ("benchmark", benchmark),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.stage(stage(spark, docs, sf_dir), name)
    return docs
