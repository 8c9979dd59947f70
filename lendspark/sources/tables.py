"""Typed access to the circulation tables.

Each table has a fixed Spark schema.  Tables are read with that schema instead
of inferring one, so a price stays ``decimal(10,2)``, a phone number stays a
string and dates stay dates.  The schema also lets Spark prune columns and push
filters down to the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
L = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "branch": _schema(("branch_id", S), ("manager_id", S), ("branch_address", S), ("contact_no", S)),
    "employees": _schema(("emp_id", S), ("emp_name", S), ("position", S), ("salary", MONEY), ("branch_id", S)),
    "members": _schema(("member_id", S), ("member_name", S), ("member_address", S), ("reg_date", D)),
    "books": _schema(
        ("isbn", S), ("book_title", S), ("category", S), ("rental_price", MONEY),
        ("status", S), ("author", S), ("publisher", S),
    ),
    "issued_status": _schema(
        ("issued_id", S), ("issued_member_id", S), ("issued_book_name", S), ("issued_date", D),
        ("issued_book_isbn", S), ("issued_emp_id", S),
    ),
    "return_status": _schema(
        ("return_id", S), ("issued_id", S), ("return_book_name", S), ("return_date", D), ("return_book_isbn", S),
    ),
    "issue_requests": _schema(
        ("seq", L), ("called_at", TS), ("issued_id", S), ("issued_member_id", S), ("issued_book_name", S),
        ("issued_book_isbn", S), ("issued_emp_id", S),
    ),
    "return_requests": _schema(
        ("seq", L), ("called_at", TS), ("return_id", S), ("issued_id", S), ("book_quality", S),
    ),
    "catalog_feed": _schema(("line_id", L), ("received_at", TS), ("line", S)),
    "shelf_copies": _schema(("copy_id", L), ("isbn", S), ("branch_id", S)),
}

# Column order of the catalogue, used by the feed parser and the merge.
BOOK_COLUMNS = [f.name for f in SCHEMAS["books"].fields]
LOAN_COLUMNS = [f.name for f in SCHEMAS["issued_status"].fields]
RETURN_COLUMNS = [f.name for f in SCHEMAS["return_status"].fields]

# return_status gains this column in the maintenance edits and in return processing.
BOOK_QUALITY = T.StructField("book_quality", S, True)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row and column of one table, read with its declared schema.

    A table that already carries ``book_quality`` (returns written by the
    maintenance edits or by return processing) keeps it.
    """
    schema = SCHEMAS.get(name)
    path = table_path(data_dir, name)
    if schema is None:
        return spark.read.parquet(path)
    if name == "return_status":
        found = spark.read.parquet(path).schema
        if "book_quality" in found.fieldNames():
            schema = T.StructType(schema.fields + [BOOK_QUALITY])
    return spark.read.schema(schema).parquet(path)


@dataclass
class Library:
    """Lazy bundle of the circulation tables of one data folder.

    Each attribute is read on first use; nothing is cached in memory, so Spark
    plans every query from the files and prunes what it does not need.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def branch(self) -> DataFrame:
        return self.table("branch")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def books(self) -> DataFrame:
        return self.table("books")

    @property
    def loans(self) -> DataFrame:
        return self.table("issued_status")

    @property
    def returns(self) -> DataFrame:
        return self.table("return_status")

    @property
    def issue_requests(self) -> DataFrame:
        return self.table("issue_requests")

    @property
    def return_requests(self) -> DataFrame:
        return self.table("return_requests")

    @property
    def catalog_feed(self) -> DataFrame:
        return self.table("catalog_feed")
