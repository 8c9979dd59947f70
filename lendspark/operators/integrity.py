"""Key rules for the circulation tables, applied as data-quality jobs.

Parquet tables do not enforce primary or foreign keys, so the rules are
checks that return the rows breaking them.  Every rule is a filter, an
aggregate on the key, or an anti join against the parent's key set; none
needs more than one shuffle of the checked table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.sources import storage


@dataclass(frozen=True)
class TableRules:
    """The declared rules of one table.

    ``key`` is the primary key (the first column).  ``lengths`` maps columns to
    their maximum length in characters.  ``parents`` maps foreign-key columns
    to the parent table they refer to.
    """

    name: str
    key: str
    lengths: dict[str, int] = field(default_factory=dict)
    parents: dict[str, str] = field(default_factory=dict)


ID_LIMIT = 50
TITLE_LIMIT = 100
QUALITY_LIMIT = 15
MONEY = r"^[0-9]+(\.[0-9]{1,2})?\z"

RULES: dict[str, TableRules] = {
    "branch": TableRules("branch", "branch_id", {"branch_id": ID_LIMIT}),
    "employees": TableRules(
        "employees", "emp_id", {"emp_id": ID_LIMIT, "branch_id": ID_LIMIT}, {"branch_id": "branch"}
    ),
    "members": TableRules("members", "member_id", {"member_id": ID_LIMIT}),
    "books": TableRules("books", "isbn", {"isbn": ID_LIMIT, "book_title": TITLE_LIMIT}),
    "issued_status": TableRules(
        "issued_status", "issued_id",
        {"issued_id": ID_LIMIT, "issued_member_id": ID_LIMIT, "issued_book_name": TITLE_LIMIT,
         "issued_book_isbn": ID_LIMIT, "issued_emp_id": ID_LIMIT},
        {"issued_member_id": "members", "issued_emp_id": "employees", "issued_book_isbn": "books"},
    ),
    "return_status": TableRules(
        "return_status", "return_id",
        {"return_id": ID_LIMIT, "issued_id": ID_LIMIT, "return_book_name": ID_LIMIT},
        {"issued_id": "issued_status"},
    ),
}

# Tables in an order where every parent comes before its children.
LOAD_ORDER = ["branch", "employees", "members", "books", "issued_status", "return_status"]


def null_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def too_long_columns(lengths: dict[str, int]) -> Column:
    """Array of the column names whose value is longer than its limit."""
    flags = [F.when(F.char_length(F.col(c)) > n, F.lit(c)) for c, n in lengths.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows that are not exact copies."""
    return repeated_keys(df, key).where("_differs").select(key)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values of two or more rows, with ``_differs``: whether these are other than exact copies.

    Rows of a key are compared by a 64-bit hash, so only keys and hashes are
    shuffled, and not whole rows.
    """
    # A hash skips nulls, so it also takes in where they are.
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    hashed = df.where(F.col(key).isNotNull()).select(key, row.alias("_row")).repartition(key)
    return hashed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), (F.min("_row") != F.max("_row")).alias("_differs")).where("_n > 1").drop("_n")


def orphans(child: DataFrame, fk: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-null foreign key has no parent; null keys pass."""
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(fk)).distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def flag_missing_parent(child: DataFrame, fk: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-null ``fk`` matches no parent key.

    The keys without a parent are found first.  They are few as a rule, so that
    the rows themselves are joined to them where they lie.
    """
    missing = storage.stage(orphans(child.select(fk).distinct(), fk, parent_keys), "missing_parents")
    return child.join(missing.withColumn(flag, F.lit(True)), fk, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def text_limit(column: str) -> int | None:
    """How many characters a text column may hold; None when any number."""
    if column == "book_quality":
        return QUALITY_LIMIT
    if column in ("book_title", "issued_book_name"):
        return TITLE_LIMIT
    return ID_LIMIT if column.endswith(("_id", "isbn")) or column == "return_book_name" else None


def unfit_values(df: DataFrame, schema: T.StructType) -> Column:
    """The values of a row that do not fit ``schema``, as an array of (column_name, problem, value).

    A text longer than its limit is ``too_long``; a text that is to become
    another type and does not convert is ``not_convertible``.  An amount of money
    is digits with at most two decimals.  Nulls fit.
    """
    found = []
    for f in schema.fields:
        value = F.col(f.name)
        if f.dataType == T.StringType():
            limit = text_limit(f.name)
            problem = F.when(F.char_length(value) > limit, "too_long") if limit else None
        elif df.schema[f.name].dataType == f.dataType:
            problem = None
        else:
            converts = value.try_cast(f.dataType).isNotNull()
            if isinstance(f.dataType, T.DecimalType):
                converts &= value.rlike(MONEY)
            problem = F.when(value.isNotNull() & ~converts, "not_convertible")
        if problem is not None:
            found.append(F.when(problem.isNotNull(), F.struct(F.lit(f.name).alias("column_name"), problem.alias("problem"), value.alias("value"))))
    none = F.array().cast("array<struct<column_name:string,problem:string,value:string>>")
    return F.filter(F.array(*found), lambda x: x.isNotNull()) if found else none


def conform(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows that fit ``schema``, with its types, and the other rows unchanged, with what is ``unfit`` in them."""
    checked = df.withColumn("unfit", unfit_values(df, schema))
    fit = checked.where(F.size("unfit") == 0)
    return fit.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]), checked.where(F.size("unfit") > 0)


def admit(rows: DataFrame, table: DataFrame, rules: TableRules, parents: dict[str, DataFrame], order: str) -> DataFrame:
    """Label incoming rows with ``reject_reason`` (null when they may be inserted).

    Checks, first that applies: ``null_key``, ``too_long``, ``duplicate_key``
    (the key exists in ``table`` or an earlier incoming row, by ``order``, has
    it), ``unknown_parent`` (a non-null foreign key with no row in its parent).
    Only the keys the incoming rows mention are looked up in the tables.
    """
    key = rules.key
    firsts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_first"))
    mentioned = rows.select(key).where(F.col(key).isNotNull()).distinct()
    existing = table.select(key).join(mentioned, key, "left_semi").distinct().withColumn("_exists", F.lit(True))
    out = rows.join(firsts, key, "left").join(existing, key, "left")
    missing = F.lit(False)
    for fk, parent in parents.items():
        pkey = parent.columns[0]
        wanted = rows.select(F.col(fk).alias(pkey)).where(F.col(pkey).isNotNull()).distinct()
        found = parent.select(pkey).join(wanted, pkey, "left_semi").distinct().select(
            F.col(pkey).alias(fk), F.lit(True).alias(f"_has_{fk}"))
        out = out.join(found, fk, "left")
        missing = missing | (F.col(fk).isNotNull() & F.col(f"_has_{fk}").isNull())
    too_long = F.size(too_long_columns(rules.lengths)) > 0
    reason = (
        F.when(F.col(key).isNull(), "null_key")
        .when(too_long, "too_long")
        .when(F.col("_exists").isNotNull() | (F.col(order) > F.col("_first")), "duplicate_key")
        .when(missing, "unknown_parent")
    )
    return out.withColumn("reject_reason", reason).select(*rows.columns, "reject_reason")
