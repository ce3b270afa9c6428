"""Run context: the batch label and the shared folder jobs write into."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Batch:
    """Label stamped on the fact, the summary and the relationship quarantines.

    ``batch_date`` must be a ``YYYY-MM-DD`` string or a date; it is a label
    only and never filters data.
    """

    batch_id: str
    batch_date: dt.date

    @classmethod
    def of(cls, batch_id: str, batch_date: str | dt.date) -> "Batch":
        if not batch_id:
            raise ValueError("batch_id is required")
        if isinstance(batch_date, dt.datetime):
            batch_date = batch_date.date()
        if isinstance(batch_date, str):
            try:
                batch_date = dt.datetime.strptime(batch_date, "%Y-%m-%d").date()
            except ValueError as exc:
                raise ValueError(f"batch_date must be YYYY-MM-DD, got {batch_date!r}") from exc
        if not isinstance(batch_date, dt.date):
            raise ValueError("batch_date is required")
        return cls(batch_id, batch_date)


DEFAULT_BATCH = Batch("daily_2024-12-31", dt.date(2024, 12, 31))


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Where it is unset (a local session),
    a fresh local folder is created and set as the checkpoint folder; on a
    cluster, where each machine would write to its own disk, that is an error.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if spark.sparkContext.master != "local" and not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        folder = tempfile.mkdtemp(prefix="tillroll-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each query as soon as it has ended.

    Otherwise they stay until the driver's memory is cleaned, so a job of many
    written steps holds the shuffles of all of them on disk."""
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


class StepTables:
    """Intermediate tables of one run, in a folder of their own.

    Those that no later step reads can be removed; tables that this object
    didn't write can't be."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self.folder, self._written = spark, new_run_folder(spark, name), set()

    def write(self, rows: DataFrame, table: str) -> DataFrame:
        """``rows`` as read back from the written table."""
        path = f"{self.folder}/{table}"
        rows.write.option("compression", "zstd").parquet(path)
        self._written.add(table)
        return self._spark.read.parquet(path)

    def remove(self, *tables: str) -> None:
        for table in tables:
            self._written.remove(table)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{table}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


_MB = 1024 * 1024


def cluster_conf(shuffle_bytes: int, cores: int, target_partition_bytes: int = 256 * _MB) -> dict[str, str]:
    """Session settings for jobs whose largest shuffle, after filters and column
    pruning, moves ``shuffle_bytes`` over ``cores`` executor cores.

    The initial shuffle partition count is sized so each partition holds
    about ``target_partition_bytes`` (and at least two per core); adaptive execution then coalesces small partitions, turns joins
    whose measured side is small into broadcasts, and splits skewed partitions
    of hot keys. Timestamps are read as stored (no zone shift) and ANSI mode
    keeps casts and arithmetic strict."""
    partitions = max(2 * cores, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * _MB),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * _MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
