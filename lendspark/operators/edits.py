"""Set-based table edits: each returns the table's next state as a DataFrame.

Parquet tables cannot be updated in place, so an edit is a projection, a
filter or a union over the current table, and the caller writes the result to
a new location.  A condition that evaluates to null leaves a row as it was,
as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def insert(table: DataFrame, rows: DataFrame, by_name: bool = False) -> DataFrame:
    """Append rows: by position (all columns) or by name (omitted columns are null).

    By name, a column the table does not have is an error instead of
    silently widening the table.
    """
    if by_name:
        unknown = set(rows.columns) - set(table.columns)
        if unknown:
            raise ValueError(f"unknown columns: {sorted(unknown)}")
        filled = rows.select(*[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema.fields
        ])
        return table.unionByName(filled)
    if len(rows.columns) != len(table.columns):
        raise ValueError("positional insert needs a value for every column")
    cast = rows.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(rows.columns, table.schema.fields)])
    return table.union(cast)


def update(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``where`` is true."""
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def backfill(df: DataFrame, col: str, value) -> DataFrame:
    """Replace nulls in ``col`` with ``value``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def add_column(df: DataFrame, name: str, dtype: T.DataType) -> DataFrame:
    """Add a nullable column; existing rows get null."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def update_matching(df: DataFrame, keys: DataFrame, on: str, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows whose ``on`` value occurs in ``keys`` (one column)."""
    k = keys.select(F.col(keys.columns[0]).alias(on)).where(F.col(on).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(k, on, "left")
    return update(joined, F.col("_hit"), assignments).drop("_hit").select(*df.columns)


def delete(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; no match is not an error."""
    return df.where(~F.coalesce(where, F.lit(False)))


def blocked_deletes(df: DataFrame, where: Column, child: DataFrame, fk: str, key: str) -> DataFrame:
    """Rows a delete would remove that a child row still refers to, with the number of referring rows."""
    refs = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias(key)).agg(F.count(F.lit(1)).alias("n_refs"))
    return df.where(F.coalesce(where, F.lit(False))).join(refs, key, "inner").select(*df.columns, "n_refs")
