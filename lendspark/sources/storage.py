"""Where jobs write, and how they write safely.

Jobs never write over the folder they read from: an edited table always goes
to a new location.  Output lands under a *work folder*, the shared folder the
cluster names in ``spark.checkpoint.dir`` (or ``lendspark.work.dir`` when set).
Only a local session without either setting gets a fresh folder of its own.

Multi-table results are written as a *commit*: every table goes into one run
folder, then a marker table is written last.  Readers only trust run folders
with a marker, so a job stopped half way leaves nothing visible, and a rerun of
a committed run returns what was committed instead of applying it again.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "lendspark.work.dir"
COMMIT_MARKER = "_commit"


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write to.

    Taken from ``lendspark.work.dir``, else from ``spark.checkpoint.dir`` or
    the folder set with ``setCheckpointDir``.  When neither is set and Spark runs in local mode, a fresh local
    folder is made and registered as the checkpoint folder; on a cluster that
    is an error, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="lendspark-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared output folder: set spark.checkpoint.dir or lendspark.work.dir"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new Parquet table and return the table read back.

    Fails if something already exists at ``path`` and leaves it unchanged;
    there is deliberately no overwrite mode (overwriting a path a plan reads
    from deletes its input before the plan has run).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def commit(spark: SparkSession, run_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables into ``run_dir`` and then mark the run committed.

    Returns the written tables read back.  The marker records the table names,
    so a reader can check that a run is complete before using any of them.
    """
    written = {name: materialize(df, f"{run_dir}/{name}") for name, df in tables.items()}
    marker = spark.createDataFrame([(n,) for n in tables], "table_name string")
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{COMMIT_MARKER}")
    return written


def committed(spark: SparkSession, run_dir: str) -> dict[str, DataFrame] | None:
    """The tables of a committed run, or None when the run has no marker."""
    marker = f"{run_dir}/{COMMIT_MARKER}"
    if not exists(spark, marker):
        return None
    names = [r.table_name for r in spark.read.parquet(marker).collect()]
    return {n: spark.read.parquet(f"{run_dir}/{n}") for n in names}


def commit_once(spark: SparkSession, batch_dir: str, build) -> dict[str, DataFrame]:
    """Apply a batch at most once.

    ``batch_dir`` identifies the batch.  If an attempt under it has committed,
    the tables of the earliest committed attempt are returned and ``build`` is
    not called.  Otherwise ``build()`` returns the tables to write, and they are
    committed under a fresh attempt folder, so a half-written earlier attempt is
    never mixed in.
    """
    attempts = f"{batch_dir}/attempts"
    done = committed_attempts(spark, attempts)
    if done:
        return committed(spark, f"{attempts}/{done[0]}")
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    commit(spark, f"{attempts}/{attempt}", build())
    # Should another attempt have committed meanwhile, the earliest one wins.
    return committed(spark, f"{attempts}/{committed_attempts(spark, attempts)[0]}")


def committed_attempts(spark: SparkSession, attempts: str) -> list[str]:
    """Names of the attempt folders under ``attempts`` that carry a marker, oldest first."""
    try:
        files = spark.read.parquet(f"{attempts}/*/{COMMIT_MARKER}").select(
            F.input_file_name().alias("f")
        )
        names = {r.f.split(f"/{COMMIT_MARKER}/")[0].rsplit("/", 1)[-1] for r in files.collect()}
    except AnalysisException:
        return []
    return sorted(names)


def batch_key(df: DataFrame) -> str:
    """A name for what ``df`` holds: its number of rows and a hash of them in any order."""
    return _summed(df, F.xxhash64(*df.columns))


def files_key(table: DataFrame) -> str:
    """A name for the state of a stored table: it changes when a file is added, removed or written again."""
    file = [F.col(f"_metadata.{x}") for x in ("file_path", "file_size", "file_modification_time")]
    return _summed(table, F.xxhash64(*file))


def _summed(df: DataFrame, row_hash) -> str:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("hash")).first()
    return f"n{row.n}-h{row.hash}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate result once to the shared work folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the start of the plan), avoids computing a reused branch several
    times, and gives the planner exact sizes for its join choices.  Unlike an
    RDD checkpoint it computes the input only once.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/_staged/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
