"""Learned jobs: output rules on small tables, quality bars on the 0.01 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendspark.plans import learning as LR
from lendspark.sources.tables import Library
from tests.conftest import data_dir


def test_recommendation_rules(spark):
    lib = Library(spark, data_dir("odd"))
    recs = LR.book_recommendations(lib.loans, lib.books, lib.members).collect()
    hist = {}
    for r in lib.loans.select("issued_member_id", "issued_book_isbn").collect():
        hist.setdefault(r.issued_member_id, set()).add(r.issued_book_isbn)
    members = {r.member_id for r in lib.members.select("member_id").collect()}
    eligible = {m for m, h in hist.items() if m in members and len(h - {None}) >= 3}
    catalogue = {r.isbn for r in lib.books.select("isbn").collect()}
    by_member = {}
    for r in recs:
        by_member.setdefault(r.member_id, []).append(r)
    assert set(by_member) == eligible
    for m, rows in by_member.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11))
        assert len({r.isbn for r in rows}) == 10
        assert all(r.isbn in catalogue and r.isbn not in hist[m] for r in rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_recommendations_beat_popularity(spark):
    lib = Library(spark, data_dir("sf0.01"))
    q = {r.metric: r.value for r in LR.recommendation_quality(lib.loans, lib.books, lib.members).collect()}
    assert q["hit_rate"] >= q["popularity_hit_rate"]


def test_late_return_risk(spark):
    lib = Library(spark, data_dir("sf0.01"))
    out = LR.late_return_model(lib.loans, lib.returns, lib.books, lib.employees)
    metrics = {r.metric: r.value for r in out["metrics"].collect()}
    assert metrics["test_auc"] >= 0.65
    scores = out["scores"]
    open_ids = (
        lib.loans.where(F.col("issued_date") <= F.lit(dt.date(2026, 6, 1)))
        .join(lib.returns.select("issued_id"), "issued_id", "left_anti").select("issued_id").distinct()
    )
    assert scores.count() == open_ids.count() == scores.select("issued_id").distinct().count()
    assert scores.where((F.col("p_late") < 0) | (F.col("p_late") > 1) | F.col("p_late").isNull()).count() == 0


def test_category_classifier(spark):
    lib = Library(spark, data_dir("sf0.01"))
    out = LR.category_model(lib.books)
    acc = out["quality"].first().value
    assert acc >= 0.30
    total = lib.books.count()
    standard = {r.category for r in lib.books.groupBy("category").count().collect()
                if r.category is not None and r["count"] >= 0.005 * total}
    preds = out["predictions"].collect()
    to_fill = lib.books.where(F.col("category").isNull() | ~F.col("category").isin(list(standard))).count()
    assert len(preds) == to_fill
    assert all(p.predicted_category in standard for p in preds)
    assert out["books"].count() == total


def test_a_loans_own_return_does_not_change_its_features(spark):
    schema = "issued_id string, issued_date date, issued_member_id string, issued_book_isbn string, category string, branch_id string, part string, label double"
    day = dt.date(2025, 3, 1)

    def features(label):
        rows = [("a", day, "m", "b", None, "x", "train", label), ("c", day, "m", "d", "k", "x", "train", 1.0), ("e", day, "m", "d", "k", "x", "open", None)]
        found = LR.late_features(spark.createDataFrame(rows, schema)).select("issued_id", *LR.RATE_FEATURES).collect()
        return {r.issued_id: r for r in found}

    on_time, late = features(0.0), features(1.0)
    assert on_time["a"] == late["a"]
    assert on_time["e"].member_rate < late["e"].member_rate


def test_only_the_first_unseen_ranks_are_candidates(spark):
    seen = [[], [1, 2, 3], [2, 900, 4], [5, 1, 3, 2, 4, 7]]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seen)], "i int, seen array<bigint>")
    for k in (1, 3):
        got = {r.i: r.ranks for r in df.select("i", LR.first_unseen(LR.passed_over("seen", k), k).alias("ranks")).collect()}
        assert got == {i: [r for r in range(1, 20) if r not in s][:k] for i, s in enumerate(seen)}
