"""Atomic table replacement using double buffering.

A table's directory holds two copies. A write overwrites the standby copy and, once complete,
commits it by writing a generation marker. Readers therefore see the old rows during a write and
after a failed one, and the next write needs no manual cleanup. This avoids renames, which are not
atomic on object stores, and never keeps more than two copies. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from curbledger.storage.files import read_text, write_text

COPY_DIRS = ("copy-a", "copy-b")
GENERATION_MARKER = "_GENERATION"


def _list_copies_by_generation(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """List (generation, directory) pairs, newest first. An uncommitted copy has generation 0."""
    copy_dirs = [f"{path}/{name}" for name in COPY_DIRS]
    generations = (
        int(read_text(spark, f"{copy_dir}/{GENERATION_MARKER}") or 0)
        for copy_dir in copy_dirs
    )
    return sorted(zip(generations, copy_dirs), reverse=True)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether any write to the path has been committed."""
    return _list_copies_by_generation(spark, path)[0][0] > 0


def get_current_copy_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the last committed write. The next write does not modify it."""
    generation, copy_dir = _list_copies_by_generation(spark, path)[0]
    if not generation:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return copy_dir


def publish(spark: SparkSession, path: str, overwrite_fn: Callable[[str], None]) -> str:
    """Call ``overwrite_fn`` on the standby directory, commit it as current and return its path."""
    (generation, _), (_, standby_dir) = _list_copies_by_generation(spark, path)
    overwrite_fn(standby_dir)
    write_text(spark, f"{standby_dir}/{GENERATION_MARKER}", str(generation + 1))
    return standby_dir


def publish_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Atomically replace a small metadata record, such as a job's progress."""
    publish(
        spark,
        path,
        lambda copy_dir: write_text(
            spark, f"{copy_dir}/note.json", json.dumps(metadata)
        ),
    )


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Return the latest metadata published at the path, or an empty dict if there is none."""
    if not is_published(spark, path):
        return {}
    return json.loads(
        read_text(spark, f"{get_current_copy_path(spark, path)}/note.json")
    )
