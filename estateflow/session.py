"""Session-level helpers: the shared work folder, lineage cuts and checked broadcasts."""

from __future__ import annotations

import hashlib
import threading
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast after its size was counted.
BROADCAST_ROW_LIMIT = 1_000_000
# Compression of stored tables; smaller than the default at little more work.
COMPRESSION = "zstd"


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the cluster's checkpoint directory.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``). The
    library never invents a machine-local folder; callers that run without a cluster
    setting, such as tests, set one first.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return root.rstrip("/")


_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """Hash of this library's source, so saved results never outlive the code that made them."""
    if not _FINGERPRINT:
        h = hashlib.sha1()
        root = Path(__file__).resolve().parent
        for f in sorted(root.rglob("*.py")):
            h.update(f.relative_to(root).as_posix().encode())
            h.update(f.read_bytes())
        _FINGERPRINT.append(h.hexdigest()[:12])
    return _FINGERPRINT[0]


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for one job, keyed to its input folder and the library version."""
    path = f"{work_root(spark)}/estateflow/{job}"
    if source is not None:
        key = f"{source.rstrip('/')}|{code_fingerprint()}"
        path += "/" + hashlib.sha1(key.encode()).hexdigest()[:16]
    return path


def cut_lineage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` as a parquet table in the shared work folder and read it back.

    The written table survives executor loss (unlike a local checkpoint or a cache), is
    columnar so later passes read only the columns they need, and drops the lineage so
    iterative plans (sequential fences, bracket narrowing, k-means rounds) stay small.

    A job that saves its result removes its stage tables right away; all others go when the
    session's JVM ends.
    """
    spark = spark or df.sparkSession
    path = f"{work_root(spark)}/estateflow/stages/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    fs, p = _file_system(spark, path)
    fs.deleteOnExit(p)
    _stages().append(path)
    return spark.read.parquet(path)


# Stage tables by thread, so that a job never removes those of a job in another thread.
_LOCAL = threading.local()


def _stages() -> list[str]:
    if not hasattr(_LOCAL, "stages"):
        _LOCAL.stages = []
    return _LOCAL.stages


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stage_mark() -> int:
    """Position in the list of stage tables written by this thread so far."""
    return len(_stages())


def release_stages(spark: SparkSession, since: int) -> None:
    """Delete the stage tables this thread wrote after ``since``.

    Only called once a result built from them has been committed and is read back from
    its own files, so nothing still depends on them.
    """
    while len(_stages()) > since:
        fs, p = _file_system(spark, _stages().pop())
        fs.delete(p, True)
        fs.cancelDeleteOnExit(p)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a parquet folder and return the table read back from it."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{work_root(spark)}/estateflow/{job}/run-{uuid.uuid4().hex[:12]}"


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """Broadcast ``small`` only when its counted size is within ``limit`` rows.

    Returns the (possibly hinted) DataFrame and its row count. Beyond the limit the side
    is returned unhinted so the planner uses a shuffle join, with adaptive skew handling.
    """
    n = small.count()
    return (F.broadcast(small) if n <= limit else small), n


def checked_broadcasts(
    sides: dict[str, DataFrame], limit: int = BROADCAST_ROW_LIMIT
) -> dict[str, tuple[DataFrame, int]]:
    """:func:`checked_broadcast` for several sides, counting all of them in one job."""
    if not sides:
        return {}
    names = list(sides)
    counts = None
    for i, name in enumerate(names):
        c = sides[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = c if counts is None else counts.unionByName(c)
    sizes = {names[r["i"]]: r["n"] for r in counts.collect()}
    return {
        name: ((F.broadcast(df) if sizes[name] <= limit else df), sizes[name])
        for name, df in sides.items()
    }
