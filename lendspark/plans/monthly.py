"""Loading the circulation tables month by month.

Each load is checked against everything loaded before without reading those rows
again.  What is kept of them is one short record per key, row content and month:
a hash of the row, the keys it refers to, and how many copies came.  These
records tell when a key got two different rows and when a missing parent came
in, so every row breaks a rule from one month to another, and the report of a
month is a running sum of such beginnings and ends.

The clean tables are versioned: a load adds its rows, and drops the rows of keys
that turned out to be duplicates.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.operators import integrity as I
from lendspark.sources import storage
from lendspark.sources.tables import SCHEMAS, Library
from lendspark.sources.versions import VersionedTables
from lendspark.streaming.log import BatchLog

ARRIVAL = {"members": "reg_date", "issued_status": "issued_date", "return_status": "return_date"}
REPORT = "load_month date, table_name string, rule string, column_name string, n_rows bigint"


def month_number(month: Column | dt.date) -> Column | int:
    if isinstance(month, dt.date):
        return month.year * 12 + month.month - 1
    return F.year(month) * 12 + F.month(month) - 1


def _records(name: str, rows: DataFrame) -> DataFrame:
    """What later loads need to know of ``rows``: per key, content and month the number of copies, long columns and references."""
    rules = I.RULES[name]
    columns = SCHEMAS[name].names
    content = F.struct(*[F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns]) for seed in (1, 2)])
    keys = [F.col(c).alias(f"fk_{c}") for c in rules.parents]
    return rows.groupBy(F.col(rules.key).alias("key"), content.alias("content"), "load_month", I.too_long_columns(rules.lengths).alias("long"), *keys).agg(F.count("*").alias("n"))


def duplicate_since(records: DataFrame) -> DataFrame:
    """``(key, since)``: keys with different rows, and the month in which the second one came."""
    first = records.where("key is not null").groupBy("key", "content").agg(F.min("load_month").alias("month"))
    one = first.groupBy("key").agg(F.min(F.struct("month", "content")).alias("one"))
    return first.join(one, "key").where(F.struct("month", "content") != F.col("one")).groupBy("key").agg(F.min("month").alias("since"))


def rule_changes(records: dict[str, DataFrame], duplicates: dict[str, DataFrame]) -> DataFrame:
    """``(load_month, table_name, rule, column_name, n)``: rows that begin (or, below zero, cease) to break a rule."""
    parts = []

    def add(name: str, rule: str, rows: DataFrame, month, column, n) -> None:
        parts.append(rows.select(F.expr(month).alias("load_month"), F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), column.alias("column_name"), n.alias("n")))

    for name, kept in records.items():
        rules, n = I.RULES[name], F.col("n")
        add(name, "null_key", kept.where("key is null"), "load_month", F.lit(rules.key), n)
        add(name, "too_long", kept.where("key is not null"), "load_month", F.explode("long"), n)
        fit = kept.where("key is not null and size(long) = 0").join(duplicates[name], "key", "left")
        add(name, "duplicate_key", fit.where("since is not null"), "greatest(load_month, since)", F.lit(rules.key), n)
        for fk, parent in rules.parents.items():
            came = records[parent].where("key is not null").groupBy(F.col("key").alias(f"fk_{fk}")).agg(F.min("load_month").alias("came"))
            waiting = fit.where(F.col(f"fk_{fk}").isNotNull()).join(came, f"fk_{fk}", "left").withColumn("until", F.least("came", "since"))
            waiting = waiting.where("until is null or until > load_month")
            add(name, "orphan", waiting, "load_month", F.lit(fk), n)
            add(name, "orphan", waiting.where("until is not null"), "until", F.lit(fk), -n)
    return reduce(DataFrame.unionByName, parts).groupBy("load_month", "table_name", "rule", "column_name").agg(F.sum("n").alias("n"))


class MonthlyLoads:
    """The clean tables, quarantined rows and reports of all months loaded into ``path`` so far."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in I.LOAD_ORDER}
        self.clean = VersionedTables(spark, f"{path}/clean", empty, {name: I.RULES[name].key for name in I.LOAD_ORDER})
        self.loads = BatchLog(spark, f"{path}/loads")

    def load(self, tables: dict[str, DataFrame], until: dt.date | None = None) -> None:
        """Load the months of ``tables`` that are not loaded yet, up to that of ``until``.

        Members, loans and returns come in the month of their date; rows without
        one, and all other tables, come with the first month.
        """
        months = reduce(DataFrame.unionByName, [tables[name].select(F.trunc(date, "month").alias("m")) for name, date in ARRIVAL.items()])
        found = sorted(r.m for r in months.where("m is not null").distinct().collect())  # one row per month
        loaded = self.loads.committed()
        new = [m for m in found if (not loaded or month_number(m) > loaded[-1]) and (until is None or m <= until)]
        if not new:
            return
        load = month_number(new[-1])
        rows, records = {}, {}
        for name in I.LOAD_ORDER:
            month = F.trunc(ARRIVAL[name], "month") if name in ARRIVAL else F.lit(None).cast("date")
            dated = tables[name].select(*SCHEMAS[name].names, F.coalesce(month, F.lit(found[0])).alias("load_month"))
            rows[name] = dated.where(F.col("load_month").between(new[0], new[-1]))
            own = storage.stage(_records(name, rows[name]), f"records_{name}")
            before = self.loads.read(f"records_{name}")
            records[name] = (own, own if before is None else before.unionByName(own))
        known = {name: every for name, (_, every) in records.items()}
        duplicates = {name: storage.stage(duplicate_since(every), f"duplicates_{name}") for name, every in known.items()}
        stored = {f"records_{name}": own for name, (own, _) in records.items()}
        stored["changes"] = rule_changes(known, duplicates)
        clean = {}
        for name, table in rows.items():
            rules = I.RULES[name]
            judged = table.join(duplicates[name].withColumnRenamed("key", rules.key), rules.key, "left").withColumn("long", I.too_long_columns(rules.lengths))
            rule = F.when(F.col(rules.key).isNull(), "null_key").when(F.size("long") > 0, "too_long").when(F.col("since") <= F.col("load_month"), "duplicate_key")
            judged = judged.withColumn("rule", rule).drop("since", "long")
            stored[f"quarantine_{name}"] = judged.where("rule is not null")
            gone = duplicates[name].where(F.col("since").between(new[0], new[-1]))
            clean[name] = {
                "added": judged.where("rule is null").drop("rule").distinct().withColumn("version", month_number(F.col("load_month"))).drop("load_month"),
                "deleted": gone.select(F.col("key").alias(rules.key), month_number(F.col("since")).alias("version")),
            }
        self.clean.commit(load, clean)
        stored["months"] = self.spark.createDataFrame([(m,) for m in new], "load_month date")
        self.loads.commit(load, stored)

    def report(self) -> DataFrame:
        """Per month loaded, how many of the rows loaded until then break which rule."""
        loads = self.loads.committed()
        if not loads:
            return self.spark.createDataFrame([], REPORT)
        # The latest load knows all changes; there are few rows per month.
        changes, months = self.loads.read("changes", loads[-1:]), [F.lit(r.load_month) for r in self.loads.read("months").collect()]
        kinds = ["table_name", "rule", "column_name"]
        grid = changes.select(*kinds).distinct().select(*kinds, F.explode(F.array(*months)).alias("load_month"))
        so_far = Window.partitionBy(*kinds).orderBy("load_month")
        return grid.join(changes, ["load_month", *kinds], "left").select(
            "load_month", *kinds, F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("n_rows")).where("n_rows > 0")

    def quarantined(self, name: str) -> DataFrame:
        """Rows of a table that are not in its clean one, with their rule; those found out later have been clean before."""
        key = I.RULES[name].key
        late = self.clean.changes(name, "deleted").groupBy(key).agg(F.max("version").alias("_gone"))
        once_clean = self.clean.changes(name, "added").join(late, key).where("version < _gone").select(*SCHEMAS[name].names, F.lit("duplicate_key").alias("rule"))
        return self.loads.read(f"quarantine_{name}").drop("load_month").unionByName(once_clean)


def load_library_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months of a data folder that are not loaded yet, and report every month's rule violations."""
    lib = Library(spark, data_dir)
    files = "".join(storage.files_key(lib.table(name)) for name in I.LOAD_ORDER)
    loads = MonthlyLoads(spark, f"{storage.work_dir(spark)}/load_library_monthly/{files}")
    loads.load({name: lib.table(name) for name in I.LOAD_ORDER})
    return loads.report()
