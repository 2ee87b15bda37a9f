"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A single-machine session without one gets a temporary folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_root(spark).rstrip('/')}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write `df` to a new directory under `parent_dir` (default: the shared directory) and read it back.

    Unlike a cache, the copy survives executor loss, allows column pruning per reader, and gives the
    planner an actual size for choosing join strategies. It is deleted when the application ends, or
    when the enclosing `scratch_scope` exits.
    """
    spark = df.sparkSession
    path = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_folder(spark, "scratch")
    )
    df.write.parquet(path)
    scoped_paths = _scoped_folders.get()
    if scoped_paths is None:
        HadoopFileSystem(spark).remove_at_exit(path)
    else:
        scoped_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so long-running jobs do not accumulate them."""
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            HadoopFileSystem(spark).remove(path)
