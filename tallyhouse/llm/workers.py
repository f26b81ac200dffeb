"""Helpers for running Python functions on executors over size-limited Arrow batches."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import tallyhouse
from tallyhouse.runtime import files
from tallyhouse.runtime.scratch import get_checkpoint_dir

BATCH_BYTES = 1 << 22
# A full memoization cache takes about 100 MB. Keys over the size limit rarely repeat, so they are not cached.
MEMO_ENTRIES, MEMO_KEY_BYTES = 690_000, 32

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_app_ids: set[str] = set()
_model_cache: dict[tuple, object] = {}


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., Iterable], result: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes Arrow arrays and returns one value per row."""
    _prepare_session(spark)
    spark_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = pa.array(list(function(*columns)), arrow_type)
        # Workers are reused across tasks, and Arrow would otherwise hold the largest batch's memory indefinitely.
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(process_batch, spark_type)


def row_function(
    spark: SparkSession, function: Callable, result: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a row-wise function. Integer arrays are passed to it as NumPy arrays."""
    return make_arrow_udf(
        spark,
        lambda *columns: map(function, *map(_convert_arrow_array, columns)),
        result,
    )


def map_partitions(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], result: str
) -> DataFrame:
    """Stream the rows of each partition through a function that consumes and yields tuples."""
    _prepare_session(df.sparkSession)
    schema = DataType.fromDDL(result)
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = function(
            row
            for batch in batches
            for row in zip(*map(_convert_arrow_array, batch.columns))
        )
        for output_batch in batch_by_weight(
            output_rows, _estimate_row_bytes, BATCH_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(output_batch, row_type))

    return df.mapInArrow(process_partition, schema)


def batch_by_weight[Item](
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each batch once its total weight reaches or exceeds ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def get_or_build_model[Model](factory: Callable[..., Model], *args: Hashable) -> Model:
    """Cache a model and its memoized results across a worker's tasks. Only the latest is kept, to bound memory."""
    key = (factory, *args)
    if key not in _model_cache:
        _model_cache.clear()
        # A model and its method caches form a reference cycle, so eviction alone does not free it.
        gc.collect()
        _model_cache[key] = factory(*args)
    return _model_cache[key]


class MemoCache(dict):
    """Memoization cache for an expensive function of short text segments.

    When full, it evicts the newest half of its entries, since frequent words tend to be cached early.
    """

    def __init__(self, compute: Callable[[bytes], bytes], capacity: int = MEMO_ENTRIES):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: bytes) -> bytes:
        value = self._compute(key)
        if len(key) <= MEMO_KEY_BYTES:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[key] = value
        return value

    def join(self, keys: Iterable[bytes]) -> bytes:
        """Concatenate the results for all keys."""
        return b"".join(map(self.__getitem__, keys))

    def join_cut(
        self, texts: Sequence[bytes], find_split_offsets: Callable[[bytes], np.ndarray]
    ) -> list[bytes]:
        """Split each text at ascending offsets and concatenate the results for its segments.

        Only distinct segments are converted to Python objects.
        """
        starts = accumulate(map(len, texts), initial=0)
        ends = [
            np.append(find_split_offsets(text), len(text)) + start
            for text, start in zip(texts, starts)
        ]
        offsets = np.concatenate(([0], *ends), dtype=np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(
            list(map(self.__getitem__, distinct_segments)), pa.large_binary()
        ).take(segments.indices)
        results_per_text = pa.LargeListArray.from_arrays(
            list(accumulate(map(len, ends), initial=0)), results
        )
        return pc.binary_join(
            results_per_text, pa.scalar(b"", results.type)
        ).to_pylist()


def _convert_arrow_array(column: pa.Array) -> Iterable:
    is_integer_list = pa.types.is_list(column.type) and pa.types.is_integer(
        column.type.value_type
    )
    return (
        column.to_numpy(zero_copy_only=False) if is_integer_list else column.to_pylist()
    )


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        len(value) if isinstance(value, (bytes, str)) else getattr(value, "nbytes", 64)
        for value in row
    )


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship this package to the executors once per application."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _initialized_app_ids:
        return
    archive = io.BytesIO()
    package_path = Path(tallyhouse.__file__).parent
    # If the package is not a directory, it was imported from an archive that the executors already have.
    if package_path.is_dir():
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source in package_path.rglob("*.py"):
                zip_file.write(source, source.relative_to(package_path.parent))
        path = f"{get_checkpoint_dir(spark)}/tallyhouse/library-{uuid.uuid4().hex}.zip"
        files.create_bytes(spark, path, archive.getvalue())
        sc.addPyFile(path)
    _initialized_app_ids.add(sc.applicationId)
