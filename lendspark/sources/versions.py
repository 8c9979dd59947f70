"""Tables that keep every version and store only what each version changed.

A table stays where it is.  Beside it, batches of changes are stored: rows that
were added, values that were updated by key, and keys that were deleted, each
with the number of the version that made it.  Reading a version puts the changes
up to it on top of the table (merge on read), so a day's work writes a day's rows
however large the table is.

All tables of a batch are committed together and at most once.  ``merge`` joins
the files of many small batches into one and leaves every version as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.streaming.log import BatchLog

KINDS = ("added", "updated", "deleted")


class VersionedTables:
    """``tables`` (name -> the rows before any change) and ``keys`` (name -> key column), with changes under ``path``."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, DataFrame], keys: dict[str, str]) -> None:
        self.tables, self.keys = tables, keys
        self.batches = BatchLog(spark, f"{path}/batches")
        self.merged = BatchLog(spark, f"{path}/merged")

    def commit(self, batch: int, changes: dict[str, dict[str, DataFrame]]) -> None:
        """Store ``changes``: per table name, frames of what was ``added``, ``updated`` and ``deleted``.

        Each frame has ``version`` (0 or higher).  Added rows have all columns,
        updates have the key and the columns to set, deletes have the key.
        Updates and deletes touch the rows that were there before their version.
        Batches are numbered upwards; one that is committed already is left alone.
        """
        if self.is_committed(batch):
            return
        stored = {}
        for name, table in self.tables.items():
            for kind in KINDS:
                frame = changes.get(name, {}).get(kind)
                values = [F.lit(None).cast(f.dataType).alias(f.name) if frame is None or f.name not in frame.columns else F.col(f.name) for f in table.schema]
                known = table.limit(0).withColumn("version", F.lit(0)) if frame is None else frame
                named = F.array(*[F.lit(c) for c in known.columns if c not in ("version", self.keys[name])]).cast("array<string>")
                stored[f"{name}_{kind}"] = known.select(*values, F.col("version").cast("bigint").alias("version"), named.alias("set"))
        self.batches.commit(batch, stored)

    def is_committed(self, batch: int) -> bool:
        return batch in self.batches.committed() or batch <= max(self.merged.committed(), default=-1)

    def merge(self) -> None:
        """Join the files of all batches so far; readers see the same versions as before."""
        batches = self.batches.committed()
        if batches and batches[-1] > max(self.merged.committed(), default=-1):
            self.merged.commit(batches[-1], {f"{n}_{k}": self.changes(n, k).repartitionByRange("version") for n in self.tables for k in KINDS})

    def changes(self, name: str, kind: str) -> DataFrame | None:
        """Everything ``added``, ``updated`` or ``deleted`` so far, with its ``version``; None before the first batch."""
        merged = self.merged.committed()[-1:]
        newer = [b for b in self.batches.committed() if not merged or b > merged[0]]
        parts = [log.read(f"{name}_{kind}", ids) for log, ids in ((self.merged, merged), (self.batches, newer)) if ids]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table after ``version`` (by default the latest); a version below all others gives the table itself."""
        table, key = self.tables[name], self.keys[name]
        added, updated, deleted = (self.changes(name, kind) for kind in KINDS)
        if added is None:
            return table
        if version is not None:
            added, updated, deleted = (x.where(F.col("version") <= version) for x in (added, updated, deleted))
        rows = table.withColumn("_since", F.lit(-1).cast("bigint")).unionByName(added.select(*table.columns, F.col("version").alias("_since")))
        settable = [c for c in table.columns if c != key]
        latest = updated.groupBy(key).agg(*[F.max(F.when(F.array_contains("set", c), F.struct("version", F.col(c).alias("value")))).alias(f"_new_{c}") for c in settable])
        gone = deleted.groupBy(key).agg(F.max("version").alias("_gone"))
        rows = rows.join(latest, key, "left").join(gone, key, "left").where(F.coalesce(F.col("_gone") <= F.col("_since"), F.lit(True)))
        return rows.select(*[
            F.col(c) if c == key else F.when(F.col(f"_new_{c}.version") > F.col("_since"), F.col(f"_new_{c}.value")).otherwise(F.col(c)).alias(c) for c in table.columns
        ])
