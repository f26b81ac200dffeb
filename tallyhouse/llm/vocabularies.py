"""Locate tokenizer files and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tallyhouse.runtime import files

MAX_VOCABULARY_BYTES = 1 << 27


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the local directory set in ``TOKENIZER_DIR``."""
    return (
        f"{folder}/{name}"
        if folder
        else f"file://{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"
    )


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).getLen() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file.")
    return files.read_bytes(spark, path)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so executors do not need a local copy."""
    return spark.sparkContext.broadcast(read_vocabulary(spark, path))
