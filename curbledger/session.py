"""Spark session creation and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only improve performance or reduce clutter; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lookup joins rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are far larger in memory than in Parquet, which affects broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run has hundreds of stages, so reduce planning overhead and reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # With the default of up to 64 MB, short tasks spend most of their time zeroing unused memory.
    "spark.buffer.pageSize": "4m",
    # Streaming state never expires, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("curbledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is sized to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def job_threads(
    spark: SparkSession, threads: int
) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits a job to a thread pool. A job may wait on any earlier job.

    Jobs inherit the calling thread's job group and tags, so cancellation still works. Exiting the
    context blocks until all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        yield lambda job: pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Overlapping the jobs keeps the cluster busy while one of them finishes its last tasks.
    """
    with job_threads(spark, max(len(jobs), 1)) as submit:
        futures = [submit(job) for job in jobs]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small report DataFrame through Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))
