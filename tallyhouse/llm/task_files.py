"""Direct binary file I/O from Spark tasks, on shared disks, HDFS or object stores."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tallyhouse.runtime.files import resolve_hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark would, returning a fully qualified URI that is consistent across nodes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI. Raise ``FileExistsError`` if it is not empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return resolve_uri(spark, path)


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    file_system, path = FileSystem.from_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, inferring compression from its extension."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_stream(path)


def read_range(uri: str, offset: int, size: int) -> bytes:
    """Read ``size`` bytes from a file, starting at ``offset``."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        return file.read_at(size, offset)
