"""SentencePiece encoding and decoding, with large documents parallelized across tasks by a max-plus scan.

A document that fits in one chunk is encoded in a single lattice pass, without a shuffle. Larger ones take three steps:

1. Each chunk is independently reduced to a transfer matrix: the best score from each candidate piece on its
   start boundary to each candidate piece on its end boundary.
2. A document's matrices are multiplied as a balanced tree, and a top-down traversal resolves the state at every
   boundary. Only these small matrices are collected into one task.
3. Each chunk is independently backtraced between its entry and exit states.

Chunk boundaries can fall anywhere, even inside a word. The ids match those from encoding the unchunked document.
"""

import json
from base64 import b64encode
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tallyhouse.llm.documents import (
    prefixed_name,
    document_key,
    expand_struct,
    let,
    prefix_columns,
    materialize_intermediate,
    restore_columns,
    encode_utf8,
)
from tallyhouse.llm.piece_lattice import PieceLattice
from tallyhouse.llm.vocabularies import broadcast_vocabulary, read_vocabulary
from tallyhouse.llm.workers import make_arrow_udf, get_or_build_model, row_function

_SPACE_MARKER = "▁"


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = 1 << 14
) -> DataFrame:
    """Tokenize ``text`` with a unigram or BPE model, replacing it with ``ids`` and the token count ``n_tokens``.

    No BOS or EOS id is added. Empty text yields no ids, and null text yields null in both columns. All rows are
    preserved, and duplicate rows get identical results. Unigram ties are broken arbitrarily but deterministically.
    """
    spark = docs.sparkSession
    model = broadcast_vocabulary(spark, model_path)

    def encode_batch(column: pa.Array) -> list[tuple]:
        lattice = _get_cached_lattice(model)
        texts = column.to_pylist()
        encoded = lattice.encode(
            [
                lattice.normalize((text or b"").decode(errors="replace"))
                for text in texts
            ]
        )
        return [
            (None if text is None else np.frombuffer(ids, np.int32),)
            for text, ids in zip(texts, encoded)
        ]

    keyed_docs = prefix_columns(docs, document_key(), "text").drop(
        prefixed_name("text")
    )
    is_large = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    encode_udf = make_arrow_udf(spark, encode_batch, "struct<ids: array<int>>")
    encoded_small = keyed_docs.filter(~is_large).select(
        "*", expand_struct(encode_udf(F.col("text").cast("binary")))
    )
    large_docs = keyed_docs.filter(is_large)
    encoded_large = large_docs.join(_scan(large_docs, model, chunk_chars), "doc")
    return restore_columns(
        encoded_small.unionByName(encoded_large),
        ids=F.col("ids"),
        n_tokens=F.array_size("ids").cast("bigint"),
    )


def decode_pieces(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode arrays of token ids to text. Nulls propagate, control ids are dropped, and out-of-range ids raise.

    Invalid UTF-8 bytes become U+FFFD. U+2581 in the original text decodes to a space, as it does in SentencePiece.
    """
    model = ModelProto.FromString(read_vocabulary(spark, model_path))
    # A byte piece may not be valid UTF-8 on its own, so pass the lookup table of surface forms to Spark as binary.
    surfaces_json = json.dumps(
        [b64encode(_piece_to_bytes(piece, model)).decode() for piece in model.pieces]
    )
    surface_table = F.from_json(F.lit(surfaces_json), "array<binary>").cast(
        "array<string>"
    )
    control_ids = [
        i for i, piece in enumerate(model.pieces) if piece.type == piece.CONTROL
    ]
    unprefixed_ids = [
        i
        for i, piece in enumerate(model.pieces)
        if piece.type in (piece.BYTE, piece.UNKNOWN)
    ]

    def decode(token_ids: Column, surfaces: Column) -> Column:
        pieces = F.transform(
            token_ids,
            lambda x: F.coalesce(
                F.get(surfaces, x), F.raise_error("No such piece id.")
            ),
        )
        trimmed_ids = F.when(
            F.get(token_ids, 0).isin(control_ids),
            F.filter(token_ids, lambda x: ~x.isin(control_ids)),
        ).otherwise(token_ids)
        is_prefixed = ~F.get(trimmed_ids, 0).isin(unprefixed_ids) & F.lit(
            model.normalizer_spec.add_dummy_prefix
        )
        decoded = F.make_valid_utf8(F.array_join(pieces, ""))
        return let(
            decoded,
            lambda text: F.substr(
                text, F.when(is_prefixed & text.startswith(" "), 2).otherwise(1)
            ),
        )

    return let(
        surface_table,
        lambda surfaces: let(ids, lambda token_ids: decode(token_ids, surfaces)),
    )


def boundary_states(matrices: list[list[list[float]]]) -> list[tuple[int, int]]:
    """Return each chunk's entry and exit states on the highest-scoring path through all chunks."""

    def build_product_tree(low: int, high: int) -> tuple:
        if high - low == 1:
            return (np.array(matrices[low]),)
        left = build_product_tree(low, (low + high) // 2)
        right = build_product_tree((low + high) // 2, high)
        return (left[0][:, :, None] + right[0][None, :, :]).max(axis=1), left, right

    def resolve_states(
        tree: tuple, entry_state: int, exit_state: int
    ) -> list[tuple[int, int]]:
        if len(tree) == 1:
            return [(entry_state, exit_state)]
        _, left, right = tree
        mid_state = int((left[0][entry_state] + right[0][:, exit_state]).argmax())
        return resolve_states(left, entry_state, mid_state) + resolve_states(
            right, mid_state, exit_state
        )

    root = build_product_tree(0, len(matrices))
    return resolve_states(root, 0, int(root[0][0].argmax()))


def _scan(large_docs: DataFrame, model: Broadcast, chunk_chars: int) -> DataFrame:
    """Encode each ``doc`` to ``ids`` in chunks. The data collected per document is no larger than its output row."""
    make_udf = partial(row_function, large_docs.sparkSession)

    def split_into_chunks(text: bytes) -> list[tuple[str, int, int]]:
        lattice = _get_cached_lattice(model)
        normalized = lattice.normalize(text.decode(errors="replace"))
        chunks = []
        for begin in range(0, max(len(normalized), 1), chunk_chars):
            # A piece can span a boundary, so each chunk includes some overlap with its neighbours.
            offset = max(begin - lattice.longest, 0)
            stop = min(begin + chunk_chars, len(normalized))
            chunks.append(
                (
                    normalized[offset : stop + lattice.longest],
                    begin - offset,
                    stop - offset,
                )
            )
        return chunks

    split_udf = make_udf(
        split_into_chunks, "array<struct<text: string, begin: int, stop: int>>"
    )
    transfer_udf = make_udf(
        lambda *chunk: _get_cached_lattice(model).transfer_matrix(*chunk),
        "array<array<double>>",
    )
    states_udf = make_udf(boundary_states, "array<struct<entry: int, exit: int>>")
    backtrace_udf = make_udf(
        lambda *chunk: np.frombuffer(
            _get_cached_lattice(model).backtrace(*chunk), np.int32
        ),
        "array<int>",
    )

    key_cols = ["doc", "chunk_no"]
    chunk_cols = ["chunk.text", "chunk.begin", "chunk.stop"]
    exploded = large_docs.select(
        "doc",
        F.posexplode(split_udf(encode_utf8(F.col("text")))).alias("chunk_no", "chunk"),
    )
    chunks = materialize_intermediate(
        exploded.dropDuplicates(key_cols).withColumn(
            "matrix", transfer_udf(*chunk_cols)
        )
    )
    doc_matrices = chunks.groupBy("doc").agg(
        _collect_in_chunk_order("matrix").alias("matrices")
    )
    states = doc_matrices.select(
        "doc", F.posexplode(states_udf("matrices")).alias("chunk_no", "state")
    )
    encoded_chunks = chunks.join(states, key_cols).select(
        *key_cols, backtrace_udf(*chunk_cols, "state.entry", "state.exit").alias("ids")
    )
    return encoded_chunks.groupBy("doc").agg(
        F.flatten(_collect_in_chunk_order("ids")).alias("ids")
    )


def _collect_in_chunk_order(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("chunk_no", column)))[column]


def _get_cached_lattice(model: Broadcast) -> PieceLattice:
    return get_or_build_model(PieceLattice, model.value)


def _piece_to_bytes(piece: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_surfaces = {
        piece.CONTROL: "",
        piece.UNKNOWN: model.trainer_spec.unk_surface,
    }
    return special_surfaces.get(
        piece.type, piece.piece.replace(_SPACE_MARKER, " ")
    ).encode()
