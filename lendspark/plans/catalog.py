"""The publisher catalogue feed: parse raw CSV lines, diff and merge into books.

Feed lines are parsed with built-in string functions on the JVM, so parsing
runs inside whole-stage code generation and scales with the number of lines:

* one trailing carriage return is dropped;
* the line is split at commas outside double quotes (a comma is outside when
  an even number of quotes precedes it), in time linear in the line length;
* a field wrapped in quotes loses them and ``""`` becomes ``"``; any other
  field is taken as is, and a bare ``NULL`` is null.

Merging keeps, per ISBN, the accepted feed row with the greatest ``line_id``
(the latest to arrive) and replaces every catalogue row of that ISBN with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators.integrity import ID_LIMIT, TITLE_LIMIT
from lendspark.sources import storage
from lendspark.sources.tables import BOOK_COLUMNS, Library

# The feed's header line names the catalogue columns in order.
HEADER = BOOK_COLUMNS
# Field separator mark used while splitting, and its escape for marks in the data.
_MARK = "\u0001"
_ESCAPE = "\u0002"
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{0,2})?\z"


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, split at commas outside double quotes.

    Splitting the line at its quotes gives segments that alternate between
    outside (even positions) and inside (odd positions) a quoted section, the
    same as toggling a flag at every quote from the left.  Commas of outside
    segments are marked, the segments are joined back, and the line is split
    at the marks; the work is linear in the line length.  The mark is a
    control character; any occurrence of it in the data is escaped first.
    """
    escaped = F.replace(line, F.lit(_MARK), F.lit(_MARK + _ESCAPE))
    segments = F.split(escaped, '"', -1)
    marked = F.transform(segments, lambda seg, i: F.when(i % 2 == 0, F.replace(seg, F.lit(","), F.lit(_MARK))).otherwise(seg))
    fields = F.split(F.array_join(marked, '"'), f"{_MARK}(?!{_ESCAPE})", -1)
    return F.transform(fields, lambda f: F.replace(f, F.lit(_MARK + _ESCAPE), F.lit(_MARK)))


def feed_values(feed: DataFrame) -> DataFrame:
    """Feed lines with ``n_fields``, their fields as text under the catalogue's column names, and whether they are a ``header``."""
    parts = feed.select("*", split_fields(F.regexp_replace(F.col("line"), r"\r\z", "")).alias("_p"))
    values = parts.select(*feed.columns, F.size("_p").alias("n_fields"), *[F.get("_p", i).alias(f"_raw{i}") for i in range(len(BOOK_COLUMNS))])
    values = values.select(*feed.columns, "n_fields", *[_unquote_col(f"_raw{i}").alias(name) for i, name in enumerate(BOOK_COLUMNS)])
    header = F.col("n_fields") == len(HEADER)
    for name in HEADER:
        header = header & F.col(name).eqNullSafe(F.lit(name))
    return values.withColumn("header", header)


def parse_feed(feed: DataFrame) -> DataFrame:
    """One row per feed line: typed book values, or a ``reject_reason`` and nulls.

    Reasons, first that applies: ``header``, ``field_count`` (not 7 fields),
    ``null_isbn``, ``too_long`` (isbn over 50 or title over 100 characters),
    ``bad_price`` (a price that is not digits with an optional point and at
    most two decimals, or does not fit the price column).
    """
    values = feed_values(feed.select("line_id", "received_at", "line"))
    reason = (
        F.when(F.col("header"), "header")
        .when(F.col("n_fields") != len(BOOK_COLUMNS), "field_count")
        .when(F.col("isbn").isNull(), "null_isbn")
        .when((F.char_length("isbn") > ID_LIMIT) | F.coalesce(F.char_length("book_title") > TITLE_LIMIT, F.lit(False)), "too_long")
        .when(F.col("rental_price").isNotNull() & ~(F.col("rental_price").rlike(PRICE_PATTERN) & F.col("rental_price").try_cast("decimal(10,2)").isNotNull()), "bad_price")
    )
    typed = values.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    cols = [
        F.when(ok, F.col(c).try_cast("decimal(10,2)") if c == "rental_price" else F.col(c)).alias(c)
        for c in BOOK_COLUMNS
    ]
    return typed.select("line_id", "received_at", "line", *cols, "reject_reason")


def _unquote_col(name: str) -> Column:
    field = F.col(name)
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.expr(f"substring({name}, 2, length({name}) - 2)"), F.lit('""'), F.lit('"'))
    return F.when(field == "NULL", F.lit(None).cast("string")).when(quoted, inner).otherwise(field)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select("line_id", "received_at", *BOOK_COLUMNS)


def latest_per_isbn(accepted: DataFrame) -> DataFrame:
    """Per ISBN the accepted row with the greatest line_id, and the number of accepted lines."""
    return accepted.groupBy("isbn").agg(
        F.max_by(F.struct(*BOOK_COLUMNS[1:]), "line_id").alias("_row"),
        F.count(F.lit(1)).alias("n_feed_lines"),
        F.max("line_id").alias("line_id"),
    ).select("isbn", "_row.*", "n_feed_lines", "line_id")


def merge_books(books: DataFrame, latest: DataFrame) -> DataFrame:
    """Next catalogue: rows of ISBNs without feed rows unchanged, plus one row per feed ISBN."""
    kept = books.join(latest.select("isbn"), "isbn", "left_anti")
    return kept.select(*BOOK_COLUMNS).unionByName(latest.select(*BOOK_COLUMNS))


def catalog_changes(books: DataFrame, latest: DataFrame) -> DataFrame:
    """Per feed ISBN: insert, update or unchanged, and which columns change.

    A column changes when the feed value differs (null-safe) from at least one
    catalogue row of the ISBN; the catalogue rows of an ISBN are few, so the
    comparison is a join on the ISBN and one aggregate.
    """
    attrs = BOOK_COLUMNS[1:]
    rows = books.select("isbn", *attrs).withColumn("_in_books", F.lit(True))
    cmp = latest.select("isbn", "n_feed_lines", *[F.col(c).alias(f"_f_{c}") for c in attrs]).join(rows, "isbn", "left")
    agg = cmp.groupBy("isbn", "n_feed_lines").agg(
        F.max(F.coalesce("_in_books", F.lit(False))).alias("_in_books"),
        *[F.max(F.col("_in_books") & ~F.col(f"_f_{c}").eqNullSafe(F.col(c))).alias(f"_d_{c}") for c in attrs],
    )
    differs = [F.when(F.coalesce(F.col(f"_d_{c}"), F.lit(False)), F.lit(c)) for c in attrs]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = F.when(~F.col("_in_books"), "insert").when(F.size(changed) == 0, "unchanged").otherwise("update")
    return agg.select(
        "isbn", change.alias("change"),
        F.when(~F.col("_in_books"), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
        "n_feed_lines",
    )


def parse_catalog_feed_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the feed of a data folder; write accepted rows and the quarantine."""
    parsed = storage.stage(parse_feed(Library(spark, data_dir).catalog_feed), "parsed_feed")
    out_dir = out_dir or storage.new_run_dir(spark, "parse_catalog_feed")
    written = storage.commit(spark, out_dir, {
        "parsed": parsed.drop("received_at", "line"),
        "accepted": accepted_rows(parsed),
        "quarantine": parsed.where(F.col("reject_reason").isNotNull()).select("line_id", "received_at", "line", "reject_reason"),
    })
    return written["parsed"]


def merge_catalog_feed_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the feed into books; write the merged table and a change log to a new location."""
    lib = Library(spark, data_dir)
    latest = storage.stage(latest_per_isbn(accepted_rows(parse_feed(lib.catalog_feed))), "latest_feed_rows")
    changes = catalog_changes(lib.books, latest)
    out_dir = out_dir or storage.new_run_dir(spark, "merge_catalog_feed")
    written = storage.commit(spark, out_dir, {
        "books": merge_books(lib.books, latest),
        "change_log": changes.where(F.col("change") != "unchanged").select("isbn", "change", "changed_columns"),
    })
    return written["books"]


def parse_catalog_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalog_feed_run(spark, data_dir)


def merge_catalog_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_catalog_feed_run(spark, data_dir)


def catalog_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return catalog_changes(lib.books, latest_per_isbn(accepted_rows(parse_feed(lib.catalog_feed))))

