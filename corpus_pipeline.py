"""From raw documents to token ids for training: filter, deduplicate, decontaminate, anonymize and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also contains the benchmark.
All stages except the last preserve the input schema. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.documents import materialize_intermediate
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.personal_data import anonymize
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import (
    PIECE_MODEL,
    SECRET_CONF_KEY,
    TRIAL_SECRET,
    read_corpus_table,
    get_surrogate_secret,
)
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tallyhouse.runtime.scratch import scratch_scope
from tallyhouse.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive or outliers for their language."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document of each cluster at 80% similarity. Blank texts are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and rows without PII are unchanged."""
    return anonymize(docs, get_surrogate_secret(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ``ids`` and ``n_tokens``, both null if the text is null."""
    return encode_pieces(docs, resolve_vocabulary_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_intermediate(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline under ``spark-submit`` and clean up its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    if get_surrogate_secret(spark) == TRIAL_SECRET:
        parser.error(f"set {SECRET_CONF_KEY} to a private value")
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
