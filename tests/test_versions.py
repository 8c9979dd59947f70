"""Stored versions: changes put on top of a table give the same rows as full copies."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendspark.operators import edits
from lendspark.plans import circulation, versions
from lendspark.sources.versions import VersionedTables
from tests.conftest import data_dir, rows_of_spark


def test_changes_equal_edits(spark, scratch):
    # Made-up rows: repeated keys, a null key and nulls to be set.
    books = spark.createDataFrame([("a", "yes", 1), ("a", None, 2), ("b", "no", 3), (None, "yes", 4)], "isbn string, status string, n int")
    stored = VersionedTables(spark, scratch, {"books": books}, {"books": "isbn"})
    assert rows_of_spark(stored.read("books")) == rows_of_spark(books)
    new = spark.createDataFrame([("c", "yes", 5), ("b", "yes", 6)], books.schema)
    one = edits.insert(books, new, by_name=True)
    two = edits.update(one, F.col("isbn").isin("a", "c"), {"status": F.lit(None).cast("string")})
    three = edits.delete(two, F.col("isbn") == "b")
    four = edits.insert(three, new, by_name=True)
    change = lambda rows, schema: spark.createDataFrame(rows, schema)
    stored.commit(0, {"books": {"added": new.withColumn("version", F.lit(1))}})
    stored.commit(1, {"books": {"updated": change([("a", None, 2), ("c", None, 2)], "isbn string, status string, version int"), "deleted": change([("b", 3)], "isbn string, version int")}})
    stored.commit(1, {"books": {"added": new.withColumn("version", F.lit(9))}})  # committed already
    for _ in range(2):
        for version, want in ((0, books), (1, one), (2, two), (3, three), (None, three)):
            assert rows_of_spark(stored.read("books", version)) == rows_of_spark(want), version
        stored.merge()
    stored.commit(2, {"books": {"added": new.withColumn("version", F.lit(4))}})
    assert rows_of_spark(stored.read("books")) == rows_of_spark(four)
    assert rows_of_spark(stored.read("books", 3)) == rows_of_spark(three)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_days_of_circulation(spark, sf):
    folder = data_dir(sf)
    report = rows_of_spark(versions.circulation_versions_job(spark, folder))
    kept = versions.CirculationVersions(spark, folder)
    batch = circulation.run_circulation_batch(spark, folder)
    for name in versions.KEYS:
        assert rows_of_spark(kept.read(name)) == rows_of_spark(batch[name])
    # A plain pass over the calls: which day runs, and which loans it adds.
    added, today = Counter(), dt.date.min
    for call in sorted(batch["outcomes"].select("seq", F.to_date("called_at").alias("day"), "outcome").collect()):
        today = max(today, call.day)
        added[today] += call.outcome == "issued"
    assert {day: n for day, table, _, n, _ in report if table == "issued_status"} == added
    days = sorted(added)
    assert len(report) == 3 * len(days)
    for before, day in list(zip([dt.date(2000, 1, 1), *days], days))[:: max(1, len(days) - 1)]:
        held = {name: kept.read(name, day) for name in versions.KEYS}
        old, new = (Counter(map(tuple, kept.read("books", d).collect())) for d in (before, day))
        changed = sum((new - old).values())
        assert {r[1:] for r in report if r[0] == day} >= {("books", held["books"].count(), 0, changed)}
        assert {(t, n) for d, t, n, _, _ in report if d == day} == {(t, df.count()) for t, df in held.items()}
