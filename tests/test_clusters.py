"""Duplicate-member clusters against a plain union-find over the same rows."""

from __future__ import annotations

import datetime as dt

from lendspark.functions.text import normal_form_text
from lendspark.operators.components import connected_components
from lendspark.plans import quality as Q
from lendspark.sources.tables import SCHEMAS
from tests.conftest import data_dir


def brute_force(rows):
    ids = sorted({r[0] for r in rows})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    norm = [(r[0], normal_form_text(r[1]), normal_form_text(r[2]), r[3]) for r in set(rows)]
    for i, a in enumerate(norm):
        for b in norm[i + 1:]:
            if a[0] == b[0] or a[1] is None or a[1] != b[1]:
                continue
            if (a[2] is not None and a[2] == b[2]) or (a[3] is not None and a[3] == b[3]):
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return sorted((m, min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g)


def test_small_chain(spark):
    d = dt.date(2024, 1, 1)
    # Invented member rows: a chain A-B (same address) and B-C (same date), plus noise.
    rows = [
        ("C1", "Ana Lima", "1 Main St", d), ("C2", " ANA  LIMA", "1 main st", dt.date(2024, 2, 2)),
        ("C3", "ana lima", "9 Other Rd", dt.date(2024, 2, 2)), ("C4", "Ana Lima", None, None),
        ("C5", None, "1 Main St", d), ("C6", "Bo Chen", "2 Elm", d), ("C6", "Bo Chen", "2 Elm", d),
        ("C7", "Straße Ünal", "x", d), ("C8", "STRASSE ÜNAL", "X", None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["members"])
    got = sorted(tuple(r) for r in Q.member_duplicate_clusters(df).collect())
    assert got == brute_force(rows)
    assert ("C8", "C7", 2) in got


def test_odd_table_matches_brute_force(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/members.parquet")
    rows = [tuple(r) for r in df.select("member_id", "member_name", "member_address", "reg_date").collect()]
    got = sorted(tuple(r) for r in Q.member_duplicate_clusters(df).collect())
    assert got == brute_force(rows)
    assert len(got) > 0


def test_long_chain_is_one_component(spark):
    # Smallest ids at both ends.
    order = [0, *range(2, 1000), 1]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(edges).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}
