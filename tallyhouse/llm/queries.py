"""Corpus operators with their production settings, exposed as ``query(spark, data_dir)`` functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import sharding, token_files, warc
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.documents import (
    expand_struct,
    let,
    materialize_intermediate,
    split_words,
)
from tallyhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tallyhouse.llm.personal_data import replace_personal_data
from tallyhouse.llm.pieces import decode_pieces, encode_pieces
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.repeated_spans import remove_repeated_spans
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tallyhouse.operators.joins import sparse_left_join, split_by_keys
from tallyhouse.runtime.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARD_BYTES = 1 << 24
SECRET_CONF_KEY = "spark.tallyhouse.surrogate.secret"
# This default is public, so use it only for trial runs.
TRIAL_SECRET = "trial"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret configured under ``SECRET_CONF_KEY``, which Spark redacts from its logs."""
    return spark.conf.get(SECRET_CONF_KEY, TRIAL_SECRET)


def coded_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token files, read them back, and return each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        resolve_vocabulary_path(BYTE_TOKENIZER),
    )
    decoded = token_files.read_token_files(spark, output_dir, as_bytes=True)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 16 MiB of text, read them back, and return each document's shard."""
    output_dir = new_scratch_path(spark, "shards")
    sharding.write_shards(
        sharding.assign_shards(read_corpus_table(spark, data_dir), SHARD_BYTES),
        output_dir,
    )
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return sharding.read_shards(spark, output_dir).rows.select(
        "doc_id", "shard", "bucket", "depth", n_bytes
    )


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word and repetition counts, and evaluate it against its language's histograms."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 20 words, and return a digest of each document's remaining words."""
    cleaned = remove_repeated_spans(_read_texts(spark, data_dir), min_words=20)
    summary = let(
        split_words(F.col("text")),
        lambda words: F.struct(
            F.size(words).alias("n_kept"),
            F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"),
        ),
    )
    with_digest = cleaned.select(
        "doc_id", "n_removed", "removed_spans", expand_struct(summary)
    )
    n_words = (F.col("n_kept") + F.col("n_removed")).alias("n_words")
    return with_digest.select(
        "doc_id",
        n_words,
        "n_removed",
        "kept_sha256",
        F.size("removed_spans").alias("n_spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, either verbatim or with substituted values."""
    return flag_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data (PII) replaced by surrogate values."""
    return replace_personal_data(
        _read_texts(spark, data_dir), get_surrogate_secret(spark)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(percent=85)
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = resolve_vocabulary_path(PIECE_MODEL)
    docs = _read_texts(spark, data_dir).withColumn("checksum", F.md5("text"))
    checksum_matches = F.md5(decode_pieces(spark, F.col("ids"), model_path)).eqNullSafe(
        F.col("checksum")
    )
    return encode_pieces(docs, model_path).select(
        "doc_id", "n_tokens", "ids", checksum_matches.alias("round_trip")
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, assemble captures from them, and return each page's record metadata."""
    output_dir = new_scratch_path(spark, "archives")
    # The pages table has no fetch timestamp.
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), output_dir, fetched_at=F.lit(None)
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, output_dir, payloads=False)
    ).captures
    pages = materialize_intermediate(
        captures.select(
            warc.get_field_value(F.col("metadata"), "page-id")
            .cast("bigint")
            .alias("page_id"),
            "original.payload_bytes",
            "original.payload_digest",
            "response.record_type",
            F.col("response.refers_to").alias("target"),
            "capture_id",
            "response.target_uri",
            F.get("requests", 0)["start_line"].alias("request_line"),
        )
    )
    responses = pages.select(
        F.col("capture_id").alias("target"), F.col("page_id").alias("refers_to")
    )
    originals = materialize_intermediate(
        split_by_keys(responses, pages, ["target"])[0].distinct()
    )
    return sparse_left_join(
        pages, originals, ["target"], spread_by="capture_id"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "target_uri",
        "request_line",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
