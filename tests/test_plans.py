"""Physical plans: filters reach the scan, anti and semi joins, no row-at-a-time Python, no cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from lendspark.plans import members
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_global_position_is_a_permutation(spark):
    from pyspark.sql import functions as F

    from lendspark.operators.ranking import global_position, position_in_group
    # Invented keys with heavy ties in the first order column.
    df = spark.range(5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    pos = global_position(df, [F.asc("g"), F.asc("v")], "p", partitions=13).collect()
    assert sorted(r.p for r in pos) == list(range(1, 5001))
    assert [r.p for r in sorted(pos, key=lambda r: (r.g, r.v))] == list(range(1, 5001))
    grp = position_in_group(df, ["g"], [F.desc("v")], "rank").collect()
    by = {}
    for r in grp:
        by.setdefault(r.g, []).append((r.rank, -r.v))
    for rows in by.values():
        rows.sort()
        assert [x[0] for x in rows] == list(range(1, len(rows) + 1))
        assert [x[1] for x in rows] == sorted(x[1] for x in rows)
