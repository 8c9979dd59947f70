"""Every value of the tables, desk calls and catalogue feed against its declared type and length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import integrity
from lendspark.plans import catalog
from lendspark.sources import storage
from lendspark.sources.tables import BOOK_COLUMNS, SCHEMAS, Library

TABLES = ["branch", "employees", "members", "books", "issued_status", "return_status", "issue_requests", "return_requests"]


def unfit_report(name: str, key: str, rows: DataFrame) -> DataFrame:
    """One row per unfit value of the rows that :func:`integrity.conform` set apart."""
    return rows.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.inline("unfit"))


def conform_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that are too long or do not convert.

    The run folder holds the rows that fit as typed tables (``fit_*``; those of
    the feed are catalogue rows) and the others as they came (``unfit_*``).
    """
    lib = Library(spark, data_dir)
    sources = {name: (lib.table(name), SCHEMAS[name]) for name in TABLES}
    feed = catalog.feed_values(lib.catalog_feed).where((F.col("n_fields") == len(BOOK_COLUMNS)) & ~F.col("header"))
    sources["catalog_feed"] = (feed.select("line_id", *BOOK_COLUMNS), SCHEMAS["books"])
    tables, run = {}, storage.new_run_dir(spark, "conform_values")
    for name, (rows, schema) in sources.items():
        tables[f"fit_{name}"], tables[f"unfit_{name}"] = integrity.conform(rows, schema)
    written = storage.commit(spark, run, tables)
    return reduce(DataFrame.unionByName, [unfit_report(n, rows.columns[0], written[f"unfit_{n}"]) for n, (rows, _) in sources.items()])


# ------------------------------------------------ expected result as SQL (DuckDB), without the feed

_LONG = [(t, f.name, integrity.text_limit(f.name)) for t in TABLES for f in SCHEMAS[t].fields if f.dataType.typeName() == "string" and integrity.text_limit(f.name)]
CONFORM_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}', CAST({SCHEMAS[t].names[0]} AS VARCHAR), '{c}', 'too_long', {c} FROM {t} WHERE length({c}) > {n}" for t, c, n in _LONG
)
