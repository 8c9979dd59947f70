"""Stream plumbing: reading tables as streams and an exactly-once batch log.

Structured Streaming's checkpoint records which input files each micro-batch
read; ``foreachBatch`` may still run a batch twice after a failure.  The
``BatchLog`` makes the sink idempotent: every micro-batch writes its tables
under ``batch-<id>`` and commits them with a marker, and a batch that is
already committed is skipped.  Readers only see committed batches, so a stop
at any point neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.sources import storage
from lendspark.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A library table read as a stream of its files.

    The table may be one Parquet file or a folder of files; a glob on the
    table's name covers both, since the file source needs a pattern or folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.{{parquet}}")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(df, batch_id)``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class BatchLog:
    """Committed per-batch tables under one folder.

    Each batch is written as an attempt under ``batch-<id>/attempts`` and
    counts once its marker exists; a batch interrupted half way is written
    again as a new attempt, and readers use the earliest committed attempt.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch-{batch_id:012d}"

    def _attempts(self) -> dict[int, str]:
        """Committed batch id -> its earliest committed attempt."""
        try:
            files = self.spark.read.parquet(
                f"{self.root}/batch-*/attempts/*/{storage.COMMIT_MARKER}"
            ).select(F.input_file_name().alias("f")).collect()
        except AnalysisException:
            return {}
        out: dict[int, str] = {}
        for r in files:
            batch = int(r.f.split("/batch-")[-1].split("/")[0])
            attempt = r.f.split("/attempts/")[1].split("/")[0]
            out[batch] = min(out.get(batch, attempt), attempt)
        return out

    def committed(self) -> list[int]:
        return sorted(self._attempts())

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self._attempts()

    def commit(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        if not self.is_committed(batch_id):
            storage.commit_once(self.spark, self.path(batch_id), lambda: tables)

    def read(self, table: str, batches: list[int] | None = None) -> DataFrame | None:
        attempts = self._attempts()
        ids = sorted(attempts) if batches is None else batches
        if not ids:
            return None
        return self.spark.read.parquet(*[f"{self.path(i)}/attempts/{attempts[i]}/{table}" for i in ids])
