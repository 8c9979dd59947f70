"""Monthly loads against a full audit of everything loaded so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendspark.operators.integrity import LOAD_ORDER
from lendspark.plans import monthly, quality
from lendspark.sources.tables import Library
from tests.conftest import data_dir, rows_of_spark


def audit(tables):
    classified = quality.classify_rows(tables)
    found = quality.violation_report(classified).groupBy("table_name", "rule", "column_name").agg(F.sum("n_rows").alias("n_rows"))
    return sorted(rows_of_spark(found)), classified


def test_loads_report_what_a_full_audit_does(spark, scratch):
    lib = Library(spark, data_dir("odd"))
    tables = {name: lib.table(name) for name in LOAD_ORDER}
    # Made-up rows that repeat a member and a loan under another month, with other values.
    tables["members"] = tables["members"].unionByName(tables["members"].where("member_id is not null").limit(5).withColumn("reg_date", F.lit(dt.date(2025, 3, 9))))
    tables["issued_status"] = tables["issued_status"].unionByName(tables["issued_status"].where("issued_id is not null").limit(5).withColumn("issued_date", F.lit(dt.date(2025, 8, 9))))
    tables = {name: df.cache() for name, df in tables.items()}
    loads = monthly.MonthlyLoads(spark, scratch)
    loads.load(tables, dt.date(2025, 4, 1))
    middle = rows_of_spark(loads.report())
    loads.load(tables)
    loads.load(tables)
    report = rows_of_spark(loads.report())
    months = sorted({r[0] for r in report})
    assert len(loads.loads.committed()) == 2
    assert [r for r in report if r[0] <= dt.date(2025, 4, 1)] == middle
    full, classified = audit(tables)
    assert sorted(r[1:] for r in report if r[0] == months[-1]) == full
    for name, clean in quality.clean_tables(classified).items():
        assert rows_of_spark(loads.clean.read(name)) == rows_of_spark(clean), name
    # Rows known by the end of April 2025 are judged as if they were all.
    dates = monthly.ARRIVAL
    known = {name: df.where(F.coalesce(F.col(dates[name]) < dt.date(2025, 5, 1), F.lit(True))) if name in dates else df for name, df in tables.items()}
    assert sorted(r[1:] for r in report if r[0] == dt.date(2025, 4, 1)) == audit(known)[0]
    quarantined = loads.quarantined("members").distinct()
    assert rows_of_spark(quarantined) == rows_of_spark(quality.quarantine(classified)["members"].drop("columns").distinct())
