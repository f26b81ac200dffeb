"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.files import resolve_hadoop_path

# Parquet codec for full copies of a feed or table, which account for most of the data a load writes.
BULK_CODEC = "zstd"

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory and register it with the active scope, if any."""
    path = f"{get_checkpoint_dir(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"
    scoped_paths = _folders_in_scope.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch path and read them back with ``reader``, which defaults to their own session."""
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that ``new_scratch_path`` returned inside the block.

    DataFrames backed by those paths can't be used afterwards, so only wrap work that saves its results.
    """
    scoped_paths: list[str] = []
    token = _folders_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scoped_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
