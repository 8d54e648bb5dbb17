"""A materialised table served from its last complete write.

Each build writes a new version folder; Spark's commit protocol creates ``_SUCCESS`` only
after every task has committed, so a folder without it is a partial write from a stopped
run and is never served. Readers take the newest complete version, so a refresh replaces
the served copy atomically and a rerun after a stop simply builds again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from estateflow.session import COMPRESSION, release_stages, stage_mark


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders under ``root`` that hold a committed write, oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        if not name.startswith("v-"):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(name)
    return [f"{root}/{n}" for n in sorted(out)]


def latest_complete(spark: SparkSession, root: str) -> str | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def materialise(
    spark: SparkSession,
    root: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    reader: Callable[[str], DataFrame] | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Serve the newest complete copy under ``root``; build and save one when asked or missing.

    The returned DataFrame is always read back from the saved copy, so callers see
    exactly what was committed.
    """
    read = reader or (lambda path: spark.read.parquet(path))
    current = None if refresh else latest_complete(spark, root)
    if current is None:
        current = f"{root}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        mark = stage_mark()
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(current, compression=COMPRESSION)
        release_stages(spark, mark)
    return read(current)


def _state_root(root: str, version: str) -> str:
    return f"{root}_state/{version.rstrip('/').rsplit('/', 1)[-1]}"


def save_state(spark: SparkSession, root: str, version: str, text: str) -> None:
    """Save a fitted state (JSON text) for one saved-copy version, as a committed write."""
    spark.createDataFrame([(text,)], "state string").coalesce(1).write.mode("overwrite").json(
        _state_root(root, version) + "/v-0"
    )


def has_state(spark: SparkSession, root: str, version: str) -> bool:
    return latest_complete(spark, _state_root(root, version)) is not None


def read_state(spark: SparkSession, root: str, version: str) -> str | None:
    """The state saved for ``version``, or None when none was committed."""
    path = latest_complete(spark, _state_root(root, version))
    return None if path is None else spark.read.json(path).first()["state"]


def fitted_copy(
    spark: SparkSession,
    root: str,
    build: Callable[[], tuple[DataFrame, str]],
    partition_by: list[str] | None = None,
) -> tuple[DataFrame, str]:
    """A saved table and the fitted state (JSON text) that belongs to it.

    ``build`` returns both. A copy is only served once its state has been saved too, so a
    table is never paired with another fit.
    """
    current = latest_complete(spark, root)
    if current is None or not has_state(spark, root, current):
        mark = stage_mark()
        table, state = build()
        current = f"{root}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        writer = table.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(current, compression=COMPRESSION)
        save_state(spark, root, current, state)
        release_stages(spark, mark)
    return spark.read.parquet(current), read_state(spark, root, current)
