"""Quality rules whose cutoffs carry a guarantee, in DataFrame operations only.

Each document gets counts that junk stands out in, and a few shares made from
them.  A rule rejects a document when a share lies above a cutoff.  Cutoffs are
chosen from labelled documents, per language: a cutoff may be used only if an
exact binomial test shows that it rejects at most ``max_rejection`` of the good
documents, all rules together.  The chance that any cutoff of any language
breaks this is at most ``risk``: the risk is divided among the languages and
rules, and the cutoffs of one rule are tested in a fixed order from the mildest
on, up to the first that fails, which needs no further correction.  Of the
cutoffs that pass, the one that best separates good from bad is taken.  A
language with too few labels to prove anything gets no cutoff, so nothing but
the fixed limits applies there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.sources import storage

WHITE = r"[\x20\x09-\x0D]+"
GRAM = 5
INDEX_BITS = 26
STEPS = 50
#: Shares and the value that the last of STEPS equal steps reaches.
SHARES = {"symbols_per_word": 2.0, "repeated_words": 1.0, "repeated_lines": 1.0, "capitals": 1.0}


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of GRAM words that occur twice or more in the array.

    Runs are sorted as numbers that hold part of their hash and their place, so
    equal runs become neighbours; neighbours are then compared by the full hash.
    """
    mask = (1 << INDEX_BITS) - 1
    place = lambda x: x.bitwiseAND(F.lit(mask)).cast("int")

    def covered(hashes: Column) -> Column:
        coded = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("bigint"))))

        def count(order: Column) -> Column:
            same = lambda x, other: F.coalesce(F.get(hashes, place(x)) == F.get(hashes, place(other)), F.lit(False))
            again = F.filter(order, lambda x, i: same(x, F.get(order, i - 1)) | same(x, F.get(order, i + 1)))
            places = F.sort_array(F.transform(again, place))
            start = F.struct(F.lit(0).alias("n"), F.lit(-GRAM).alias("last"))
            step = lambda s, x: F.struct((s["n"] + F.least(F.lit(GRAM), x - s["last"])).alias("n"), x.alias("last"))
            return F.aggregate(places, start, step, lambda s: s["n"].cast("bigint"))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(_bind(coded, count))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - GRAM + 1), lambda i: F.xxhash64(F.slice(words, i, GRAM)))
    return F.when(F.size(words) < GRAM, F.lit(0).cast("bigint")).otherwise(_bind(runs, covered))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and shares that the rules look at.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and the columns of SHARES.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    size = lambda x: F.size(x).cast("bigint")
    length = lambda x: F.length(x).cast("bigint")
    split = docs.withColumn("_words", F.array_remove(F.split(text, WHITE), ""))
    split = split.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    counted = split.withColumns({
        "n_words": size("_words"),
        "word_chars": length(F.array_join("_words", "")),
        "n_symbols": length(text) - length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
        "n_dup_lines": size("_lines") - size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "_capitals": length(text) - length(F.regexp_replace(text, r"[A-Z]+", "")),
        "_n_lines": size("_lines"),
    })
    share = lambda x, of: F.when(F.col(of) > 0, F.col(x) / F.col(of)).otherwise(0.0)
    return counted.withColumns({
        "symbols_per_word": share("n_symbols", "n_words"), "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "_n_lines"), "capitals": share("_capitals", "word_chars"),
    }).drop("_words", "_lines", "_capitals", "_n_lines")


def binomial_tail(rejected: Column, n: Column, limit: Column) -> Column:
    """The chance of at most ``rejected`` in ``n`` trials if each is rejected with chance ``limit``.

    Terms are added as logarithms, so large ``n`` do not underflow.  From the
    expected count on, 1 is returned: no test could pass there.
    """
    first = n * F.log1p(-limit)

    def add(s: Column, j: Column) -> Column:
        term = s["term"] + F.log((n - j + 1) / j) + F.log(limit) - F.log1p(-limit)
        high = F.greatest(s["total"], term)
        return F.struct(term.alias("term"), (high + F.log(F.exp(s["total"] - high) + F.exp(term - high))).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda s: F.exp(s["total"]))
    return F.when(rejected >= n * limit, 1.0).otherwise(total)


def certified_cutoffs(measured: DataFrame, labels: DataFrame, max_rejection: float = 0.02, risk: float = 0.05) -> DataFrame:
    """``lang`` and, per share, the cutoff to use there (null: none is proven safe).

    ``measured`` has ``doc_id``, ``lang`` and the shares; ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad; others are left out).  A document with
    several labels counts with the lowest.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"))
    rows = measured.select("doc_id", "lang", *SHARES).join(known, "doc_id")
    # A share in step k lies above the cutoffs 0..k-1; the cutoff of step k is k / STEPS of the scale.
    steps = [F.struct(F.lit(name).alias("rule"), F.least(F.lit(STEPS + 1), F.ceil(F.col(name) / scale * STEPS)).cast("int").alias("step")) for name, scale in SHARES.items()]
    counts = rows.select("lang", "good", F.explode(F.array(*steps)).alias("r")).groupBy("lang", "r.rule", "r.step").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    by_rule = counts.groupBy("lang", "rule").agg(F.sum("good").alias("n"), F.collect_list(F.struct("step", "good", "bad")).alias("steps"))
    above = lambda field: F.aggregate("steps", F.lit(0).cast("bigint"), lambda s, x: s + F.when(x["step"] > F.col("cutoff"), x[field]).otherwise(0))
    tried = by_rule.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(STEPS)))).select("lang", "rule", "n", "cutoff", above("good").alias("good"), above("bad").alias("bad"))
    tests = F.count(F.lit(1)).over(Window.partitionBy("cutoff"))  # languages times rules
    chance = binomial_tail(F.col("good"), F.col("n"), F.lit(max_rejection / len(SHARES)))
    tested = tried.withColumn("passes", chance <= risk / tests)
    milder = Window.partitionBy("lang", "rule").orderBy(F.desc("cutoff"))
    passed = tested.withColumn("passes", F.min("passes").over(milder)).where("passes and bad > 0")
    best = passed.groupBy("lang", "rule").agg(F.max_by("cutoff", F.struct(F.col("bad") - 20 * F.col("good"), "cutoff")).alias("cutoff"))
    return best.groupBy("lang").pivot("rule", list(SHARES)).agg(F.first("cutoff")).select("lang", *[(F.col(name) * scale / STEPS).alias(f"max_{name}") for name, scale in SHARES.items()])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` (the fixed limits) and ``kept`` (neither those nor a cutoff reject it)."""
    cutoffs = cutoffs.withColumnRenamed("lang", "_lang")
    joined = measured.join(cutoffs, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    over = reduce(lambda a, b: a | b, [F.coalesce(F.col(name) > F.col(f"max_{name}"), F.lit(False)) for name in SHARES])
    return joined.withColumns({"base_failed": failed, "kept": ~failed & ~over}).drop("_lang", *[f"max_{name}" for name in SHARES])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with the columns that ``docs`` has."""
    measured = storage.stage(measure(docs), "measured")
    return judge(measured, certified_cutoffs(measured, labels)).where("kept").select(docs.columns)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    measured = storage.stage(measure(docs).drop("text"), "measured")
    judged = judge(measured, certified_cutoffs(measured, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
