"""Store intermediate results in a shared scratch directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from curbledger.storage.files import resolve_hadoop_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Set as a Spark local property, so a run's threads inherit it and other runs do not see it.
WORKING_DIR_KEY = "curbledger.workingFolder"

_scratch_dir_lock = threading.Lock()
_cleanup_config_lock = threading.Lock()
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            is_local_mode = sc.master.partition("[")[0] == "local"
            if not configured_dir and not is_local_mode:
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="curbledger-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch space as Parquet and read them back. Row order is not preserved.

    Unlike a checkpoint, the result is compressed, has accurate size statistics for join planning
    and supports column pruning. Inside a ``working_space``, it is deleted when that block exits.
    """
    spark = rows.sparkSession
    base_dir = spark.sparkContext.getLocalProperty(WORKING_DIR_KEY) or get_scratch_dir(
        spark
    )
    return _written(rows, f"{base_dir}/rows-{uuid.uuid4().hex}")


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows and delete them on exit, so long-running jobs do not leak files."""
    batch_dir = new_scratch_path(rows.sparkSession, "batch")
    file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, batch_dir)
    try:
        yield _written(rows, batch_dir)
    finally:
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the scratch directory, preserving partitioning and order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each job's shuffle files when it ends instead of at the next garbage collection.

    A loop that materializes every iteration then only needs shuffle space for the largest one.
    Blocks may overlap across threads; the last to exit restores the session's original setting.
    """
    with _cleanup_config_lock:
        saved_values = _saved_cleanup_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(SHUFFLE_CLEANUP_KEY))
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_config_lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, saved_values.pop())


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up intermediate data for a block that writes all of its results to tables.

    Shuffle files are removed after each job. Data materialized in the block goes to a dedicated
    directory, which is deleted on exit, including on failure.
    """
    sc = spark.sparkContext
    run_dir = new_scratch_path(spark, "run")
    file_system, hadoop_path = resolve_hadoop_path(spark, run_dir)
    previous_dir = sc.getLocalProperty(WORKING_DIR_KEY)
    sc.setLocalProperty(WORKING_DIR_KEY, run_dir)
    try:
        with releasing_shuffles(spark):
            yield
    finally:
        sc.setLocalProperty(WORKING_DIR_KEY, previous_dir)
        file_system.delete(hadoop_path, True)
