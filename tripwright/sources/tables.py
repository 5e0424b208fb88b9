"""Warehouse tables on plain Parquet paths: read, replace, append and partition-wise rewrite.

There is no transactional table format, so each write is shaped to be safe to repeat:

* ``replace_table`` overwrites a whole (small) table.
* ``append_partitioned`` appends files under ``source_month=...`` folders.
* ``overwrite_partitions`` rewrites only the months present in the data (dynamic partition
  overwrite). The data is first written to scratch space, so the write never reads the folders it
  replaces.

Scratch space comes from the cluster's ``spark.checkpoint.dir``, which must be a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

PARTITION_COLUMN = "source_month"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor can reach. In local
    mode, where driver and executors share one machine, an unset folder defaults to a new local
    temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints and scratch tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripwright-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` when only the setting is given."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now into the shared checkpoint folder, for plans that read it several times.

    It is kept as Parquet, which takes a fraction of a checkpoint's space and is read by column. The order of its
    rows isn't kept.
    """
    path = new_workspace(df.sparkSession, "computed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for the tables of one run."""
    return f"{checkpoint_root(spark)}/tripwright/{name}-{uuid.uuid4().hex[:12]}"


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with ``schema``, or an empty DataFrame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_column: str = PARTITION_COLUMN) -> None:
    """Append rows under per-month folders."""
    df.write.mode("append").partitionBy(partition_column).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_column: str = PARTITION_COLUMN, layout: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """Rewrite only the partitions present in ``df``, arranged by ``layout``; other months are left untouched.

    ``df`` is computed first, which cuts its lineage to the target so the rewrite is safe even
    when ``df`` was computed from the partitions it replaces, and a retried task re-reads the
    computed rows rather than half-replaced folders.
    """
    _replace_partitions(layout(computed_once(df)), path, partition_column)


def _replace_partitions(frozen: DataFrame, path: str, partition_column: str) -> None:
    (
        frozen.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def remove_rows(
    table: DataFrame, gone: DataFrame, path: str, key: str, layout: Callable[[DataFrame], DataFrame], partition_column: str = PARTITION_COLUMN
) -> None:
    """Take the rows whose ``key`` is in ``gone`` out of the table at ``path``, rewriting only their partitions.

    ``gone`` names each row's partition. Running this again with the same rows changes nothing.
    """
    parts = [r[0] for r in gone.select(partition_column).distinct().collect()]
    if not parts:
        return
    left = computed_once(table.where(F.col(partition_column).isin(parts)).join(gone.select(key), key, "left_anti"))
    _replace_partitions(layout(left), path, partition_column)
    # A dynamic overwrite leaves alone the partitions for which it gets no rows.
    held = {r[0] for r in left.select(partition_column).distinct().collect()}
    for part in sorted(set(parts) - held):
        left.where("false").drop(partition_column).write.mode("overwrite").parquet(f"{path}/{partition_column}={part}")


def clustered(df: DataFrame, by: list[str], within: list[str]) -> DataFrame:
    """Range-partition rows so each output file holds a contiguous slice of ``by``.

    Range bounds are sampled, so a heavy month or day is split over several tasks rather than
    landing in one; ``within`` orders rows inside each file so Parquet statistics stay tight.
    """
    return df.repartitionByRange(*by).sortWithinPartitions(*within)


def folder_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the folders directly in ``path`` that start with ``prefix``; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return sorted(f.getPath().getName() for f in found if f.isDirectory() and f.getPath().getName().startswith(prefix))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; fails rather than replace one that exists."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(target).getParent())
    if fs.exists(path(target)) or not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")
