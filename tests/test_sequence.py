"""Scans in call order over many small ranges, with values far outside the others."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lendspark.operators.sequence import _in_ranges, fill_forward, previous_in_order, prior_max


def rows(n=600):
    rng = random.Random(5)
    ats = [-(10**15), *rng.sample(range(10_000), n - 2), 4 * 10**15]  # two wrong clocks
    return [(at, rng.choice("aaab"), rng.randrange(1000), rng.choice([None, None, i])) for i, at in enumerate(ats)]


def test_wrong_clocks_leave_the_ranges_even(spark):
    df = spark.createDataFrame(rows(), "at bigint, k string, v int, w int")
    sizes = [r["count"] for r in _in_ranges(df, "at", 50).groupBy("_bucket").count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 100


def test_scans_equal_a_plain_loop(spark):
    df = spark.createDataFrame(rows(), "at bigint, k string, v int, w int").repartition(4)
    before, filled, highest, top = {}, {}, {}, None
    last, known = {}, {}
    for at, k, v, w in sorted(rows()):
        before[at], highest[at] = last.get(k), top
        last[k], top = v, v if top is None else max(top, v)
        known[k] = known.get(k) if w is None else w
        filled[at] = known[k]
    for size in (7, 50, 10_000):
        assert {r["at"]: r["o"] for r in previous_in_order(df, "k", "at", "v", "o", size).collect()} == before
        assert {r["at"]: r["o"] for r in fill_forward(df, "k", "at", "w", "o", size).collect()} == filled
        assert {r["at"]: r["o"] for r in prior_max(df, "at", "v", "o", size).collect()} == highest
    none = df.where(F.lit(False))
    assert previous_in_order(none, "k", "at", "v", "o").count() == prior_max(none, "at", "v", "o").count() == 0
