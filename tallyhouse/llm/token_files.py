"""Read and write a tokenized corpus as entropy-coded binary files.

Directory layout:

- ``frequencies.bin``: the corpus-wide frequency table shared by all blocks;
- ``tokens-<position>.rans``: data files whose names and contents are in document order. Each is a series of
  independent blocks: a CRC-32 of the rest of the block, ``_HEADER``, one ``_DOCUMENT_DTYPE`` entry per document,
  and the encoded token ids;
- ``index``: a Parquet table with one row per block. It is written last, so a directory without it is incomplete.

Texts are shuffled once, to range-partition them by id, and tokenized once. Encoding and decoding do not shuffle
the token ids.
"""

import math
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, groupby

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import rans, task_files
from tallyhouse.llm.byte_bpe import Encoder
from tallyhouse.llm.documents import document_key, materialize_intermediate, encode_utf8
from tallyhouse.llm.vocabularies import broadcast_vocabulary
from tallyhouse.llm.workers import (
    BATCH_BYTES,
    batch_by_weight,
    map_partitions,
    get_or_build_model,
)
from tallyhouse.runtime import files

TOKENS_PER_READER = 1 << 26

_MAGIC = b"RAN1"
# Magic bytes, frequency table CRC-32, first token position, document count, token count and encoded size in bytes.
_HEADER = struct.Struct("<4sIQIQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_SCHEMA = "file string, offset bigint, size bigint, start bigint, n_tokens bigint, n_docs bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenize all documents into a new directory at ``path``, in ascending ``doc_id`` order, and return its index.

    ``end_id`` is appended to each document, so a null or empty text produces only that token. All rows are written,
    including duplicates; null ids sort last, and ties are broken by a hash of the text. A block is flushed at the
    first document boundary at or after ``block_tokens``, so documents are never split. Other columns are ignored,
    and empty input produces a valid directory with no blocks.
    """
    spark = docs.sparkSession
    vocabulary_broadcast = broadcast_vocabulary(spark, tokenizer_path)
    encoder = Encoder(vocabulary_broadcast.value)
    vocabulary_size = encoder.vocabulary_size
    typecode = encoder.typecode
    if not 0 <= end_id < vocabulary_size:
        raise ValueError(f"The end id {end_id} is not in the vocabulary.")
    folder = task_files.create_output_dir(spark, path)

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        end_bytes = array(typecode, [end_id]).tobytes()
        encode = get_or_build_model(Encoder, vocabulary_broadcast.value).encode
        batches = (
            zip(*batch)
            for batch in batch_by_weight(
                rows, lambda row: len(row[1]) + 64, BATCH_BYTES
            )
        )
        encoded = chain.from_iterable(
            zip(doc_ids, encode(texts)) for doc_ids, texts in batches
        )
        for row_no, (doc_id, ids) in enumerate(encoded):
            ids += end_bytes
            yield partition_id, row_no, offset, doc_id, len(ids) // len(end_bytes), ids
            offset += len(ids) // len(end_bytes)

    texts = docs.select(
        document_key(),
        F.col("doc_id").cast("bigint"),
        encode_utf8(F.col("text")).alias("text"),
    )
    sorted_texts = (
        texts.repartitionByRange("doc").sortWithinPartitions("doc").drop("doc")
    )
    schema = "part int, row_no bigint, offset bigint, doc_id bigint, n_tokens bigint, ids binary"
    tokens = materialize_intermediate(
        map_partitions(sorted_texts, tokenize_partition, schema)
    )

    table = _build_frequency_table(tokens, typecode, vocabulary_size)
    files.create_bytes(spark, f"{path}/frequencies.bin", table.stored)
    _write_blocks(tokens, folder, table, typecode, block_tokens).write.parquet(
        f"{path}/index"
    )
    return _read_index(spark, path)


def read_token_files(
    spark: SparkSession,
    path: str,
    positions: range | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Decode a directory into ``doc_id``, ``start`` (the document's token offset), ``n_tokens`` and ``ids``.

    If ``positions`` is set, only documents overlapping that range of the token stream are returned, and only their
    blocks are read. ``as_bytes`` returns the ids as packed little-endian 32-bit integers instead of an array. A
    corrupt block raises an error.
    """
    folder = task_files.resolve_uri(spark, path)
    index = _read_index(spark, path)
    serialized_table = files.read_bytes(spark, f"{path}/frequencies.bin")
    range_filter = F.lit(True)
    if positions is not None:
        range_filter = (F.col("start") < positions.stop) & (
            F.col("start") + F.col("n_tokens") > positions.start
        )

    def decode_partition(blocks: Iterator[tuple]) -> Iterator[tuple]:
        table = rans.FrequencyTable(serialized_table)
        for file, offset, size in blocks:
            for doc_id, start, ids in _decode_block(
                task_files.read_range(f"{folder}/{file}", offset, size), table, file
            ):
                yield doc_id, start, len(ids), (
                    ids.astype("<u4").tobytes() if as_bytes else ids
                )

    total_tokens = index.filter(range_filter).agg(F.sum("n_tokens")).first()[0] or 0
    n_partitions = max(
        math.ceil(total_tokens / TOKENS_PER_READER),
        2 * spark.sparkContext.defaultParallelism,
    )
    blocks = (
        index.filter(range_filter)
        .repartition(n_partitions, "start")
        .select("file", "offset", "size")
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return map_partitions(blocks, decode_partition, schema).filter(range_filter)


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/index")


def _build_frequency_table(
    tokens: DataFrame, typecode: str, vocabulary_size: int
) -> rans.FrequencyTable:
    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batch_by_weight((ids for (ids,) in rows), len, 1 << 21):
            counts += np.bincount(
                np.frombuffer(b"".join(batch), typecode), minlength=vocabulary_size
            )
        yield (counts,)

    partition_counts = map_partitions(
        tokens.select("ids"), count_tokens, "counts array<bigint>"
    )
    nonzero_counts = partition_counts.select(
        F.posexplode("counts").alias("id", "n")
    ).filter("n > 0")
    totals = nonzero_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return rans.FrequencyTable.from_counts(counts)


def _write_blocks(
    tokens: DataFrame,
    folder: str,
    table: rans.FrequencyTable,
    typecode: str,
    block_tokens: int,
) -> DataFrame:
    # Collects only one count per shuffle partition, regardless of corpus size.
    partition_sizes = dict(
        sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    base_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        # A task may receive several ranges of the corpus. Write one file per contiguous range.
        keyed_rows = (
            ((partition_id, row_no - i), rest)
            for i, (partition_id, row_no, *rest) in enumerate(rows)
        )
        for (partition_id, _), group in groupby(keyed_rows, lambda row: row[0]):
            documents = (
                (
                    base_offsets[partition_id] + offset,
                    doc_id,
                    np.frombuffer(ids, typecode),
                )
                for _, (offset, doc_id, ids) in group
            )
            yield from _write_file(folder, documents, table, block_tokens)

    return map_partitions(tokens.drop("n_tokens"), write_partition, _INDEX_SCHEMA)


def _write_file(
    folder: str,
    documents: Iterator[tuple],
    table: rans.FrequencyTable,
    block_tokens: int,
) -> list[tuple]:
    first_doc = next(documents)
    file_name = f"tokens-{first_doc[0]:020d}.rans"
    offset = 0
    index = []
    with task_files.publish(f"{folder}/{file_name}") as file:
        for batch in batch_by_weight(
            chain([first_doc], documents),
            lambda document: len(document[2]),
            block_tokens,
        ):
            starts, doc_ids, ids = zip(*batch)
            size = file.write(_encode_block(starts[0], doc_ids, ids, table))
            index.append(
                (file_name, offset, size, starts[0], sum(map(len, ids)), len(batch))
            )
            offset += size
    return index


def _encode_block(
    start: int, doc_ids: tuple, ids: tuple, table: rans.FrequencyTable
) -> bytes:
    entries = np.array(
        [
            (doc_id or 0, doc_id is not None, len(tokens))
            for doc_id, tokens in zip(doc_ids, ids)
        ],
        _DOCUMENT_DTYPE,
    )
    symbols = np.concatenate(ids)
    encoded = rans.encode(symbols, table)
    header = _HEADER.pack(
        _MAGIC,
        zlib.crc32(table.stored),
        start,
        len(entries),
        len(symbols),
        len(encoded),
    )
    body = header + entries.tobytes() + encoded
    return zlib.crc32(body).to_bytes(4, "little") + body


def _decode_block(
    block: bytes, table: rans.FrequencyTable, file_name: str
) -> Iterator[tuple]:
    body = block[4:]
    if zlib.crc32(body) != int.from_bytes(block[:4], "little") or not body.startswith(
        _MAGIC
    ):
        raise ValueError(f"A block of {file_name} fails its checksum.")
    _, table_checksum, start, n_docs, n_tokens, _ = _HEADER.unpack_from(body)
    if table_checksum != zlib.crc32(table.stored):
        raise ValueError(f"{file_name} was coded with another frequency table.")
    entries = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs, _HEADER.size)
    symbols = rans.decode(body[_HEADER.size + entries.nbytes :], n_tokens, table)
    offset = 0
    for doc_id, has_id, length in entries.tolist():
        yield doc_id if has_id else None, start + offset, symbols[
            offset : offset + length
        ]
        offset += length
