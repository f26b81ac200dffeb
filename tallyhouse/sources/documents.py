"""Read and write nested product documents as JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.runtime import files
from tallyhouse.schemas import PRODUCT_CATALOG, REVIEW_COLUMNS, ddl
from tallyhouse.sources.file_order import number_in_file_order

# Aliases for review fields used in document database exports.
REVIEW_ALIASES = {"reviewer": "user", "comment_text": "comment", "review_ts": "date"}

_RAW_REVIEW_COLUMNS = {
    **REVIEW_COLUMNS,
    **{alias: REVIEW_COLUMNS[name] for name, alias in REVIEW_ALIASES.items()},
}
_RAW_DOCUMENT_COLUMNS = {
    **PRODUCT_CATALOG.columns,
    "reviews": f"array<struct<{ddl(_RAW_REVIEW_COLUMNS)}>>",
}


def read_catalog(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Read files that each contain one JSON array of documents or, with ``json_lines``, one document per line.

    Malformed JSON and trailing content after the array or a line's document raise an error to prevent silent data
    loss. Documents without a ``doc_no`` are assigned one in file order, starting after the input's maximum.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The catalog {path} is absent.")
    raw_json = spark.read.text(path, wholetext=not json_lines).select(
        "value", "_metadata"
    )
    parsed = raw_json.select(
        F.inline(_parse_documents(F.col("value"), json_lines)), "_metadata"
    )
    documents = number_in_file_order(parsed, "_index")
    max_doc_no = documents.agg(F.max("doc_no")).first()[0] or 0
    normalized_columns = {
        "doc_no": F.coalesce("doc_no", F.col("_index") + max_doc_no + 1),
        "reviews": F.transform("reviews", _normalize_review),
    }
    return PRODUCT_CATALOG.conform(documents.withColumns(normalized_columns))


def write_catalog(
    documents: DataFrame, path: str, documents_per_file: int = 1000
) -> None:
    """Write documents to a new directory as JSON arrays sorted by ``doc_no``. Round-trips with ``read_catalog``."""
    document_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    sorted_json = F.sort_array(
        F.collect_list(F.struct("doc_no", document_json.alias("text")))
    )["text"]
    json_array = F.concat(F.lit("[\n"), F.array_join(sorted_json, ",\n"), F.lit("\n]"))
    batches = documents.groupBy(F.floor(F.col("doc_no") / documents_per_file)).agg(
        json_array.alias("value")
    )
    batches.select("value").write.option("maxRecordsPerFile", 1).text(path)


def _parse_documents(text: Column, json_lines: bool) -> Column:
    # The parser stops after one value. Wrap the text in an object with a final sentinel field to verify a full parse.
    prefix, suffix = (
        ('{"documents": [', '], "end": 1}')
        if json_lines
        else ('{"documents": ', ', "end": 1}')
    )
    wrapped = F.concat(F.lit(prefix), F.ltrim(text, F.lit("\ufeff")), F.lit(suffix))
    schema = f"documents array<struct<{ddl(_RAW_DOCUMENT_COLUMNS)}>>, end int"
    error_message = F.concat(
        "_metadata.file_path", F.lit(" is malformed: it holds more than documents.")
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        is_complete = parsed["end"].isNotNull() & F.forall(
            parsed["documents"], lambda document: document.isNotNull()
        )
        return F.when(is_complete, parsed["documents"]).otherwise(
            F.raise_error(error_message)
        )

    return F.transform(
        F.array(F.from_json(wrapped, schema, {"mode": "FAILFAST"})), validate_and_unwrap
    )[0]


def _normalize_review(review: Column) -> Column:
    fields = (
        F.coalesce(review[name], review[REVIEW_ALIASES.get(name, name)]).alias(name)
        for name in REVIEW_COLUMNS
    )
    return F.when(review.isNotNull(), F.struct(*fields))
