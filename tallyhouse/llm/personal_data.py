"""Replace PII with realistic surrogates, consistently across a corpus.

Each entity maps to one surrogate, derived from a secret, regardless of location or formatting (coreference).
Surrogates are checked against each other and against all real entities in the corpus, and are regenerated on
collision (distinctness). Entities are aggregated before the shuffle, so an address that appears in a third of all
documents becomes one row. Only documents with a mention are shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    prefixed_name,
    document_key,
    expand_struct,
    prefix_columns,
    materialize_intermediate,
    restore_columns,
    join_document_results,
)
from tallyhouse.llm.entities import find_mentions
from tallyhouse.llm.surrogates import generate_surrogate, format_surrogate
from tallyhouse.llm.workers import make_arrow_udf, row_function
from tallyhouse.operators.joins import lookup_join

ATTEMPTS_PER_PASS = 4

_ENTITY_KEYS = ["kind", "identity"]
_SPAN_SCHEMA = "start: int, end: int, kind: string"


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_replaced`` and ``replacements`` (spans in the new text).

    Emails, phone numbers, cards, bank accounts, national ids, IP addresses, secrets and names are replaced.
    Surrogates preserve format, script, checksum validity and the gender of given names. The output is deterministic
    for a given ``secret`` and corpus, regardless of partitioning. Anyone with the secret can test guesses at the
    original values, so keep it private.

    All rows are returned, and duplicate rows get the same result. Texts without PII, including null and empty ones,
    are unchanged. Texts are searched without truncation.
    """
    if not secret:
        raise ValueError("Surrogates need a secret.")
    spark = docs.sparkSession
    mentions_udf = make_arrow_udf(
        spark, find_mentions, f"array<struct<{_SPAN_SCHEMA}, identity: string>>"
    )
    mentions = materialize_intermediate(
        docs.select(document_key(), F.inline(mentions_udf(F.make_valid_utf8("text"))))
    )
    surrogates = assign_surrogates(mentions.select(*_ENTITY_KEYS), secret)
    edit = F.struct("start", "end", "kind", "surrogate")
    with_surrogates = lookup_join(mentions, surrogates, _ENTITY_KEYS, spread_by="doc")
    edits = with_surrogates.groupBy("doc").agg(
        F.sort_array(F.collect_set(edit)).alias("edits")
    )

    rewrite_udf = row_function(
        spark,
        _apply_replacements,
        f"struct<rewritten: string, spans: array<struct<{_SPAN_SCHEMA}>>>",
    )
    text_to_rewrite = F.when(
        F.col("edits").isNotNull(), F.make_valid_utf8(prefixed_name("text"))
    )
    return restore_columns(
        join_document_results(docs, edits).select(
            "*", expand_struct(rewrite_udf(text_to_rewrite, "edits"))
        ),
        text=F.coalesce("rewritten", prefixed_name("text")),
        n_replaced=F.size("spans").cast("bigint"),
        replacements=F.col("spans"),
    )


def anonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Apply ``replace_personal_data`` without adding columns. Update ``n_chars``, if present, for changed texts."""
    replaced = replace_personal_data(prefix_columns(docs, "doc_id", "text"), secret)
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col("n_replaced") > 0, length).otherwise(
            F.col(prefixed_name("n_chars"))
        )
    return restore_columns(replaced, **updates)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct ``(kind, identity)`` a unique ``surrogate`` that matches no real identity."""
    key = secret.encode()
    surrogate_udf = row_function(
        entities.sparkSession, lambda *args: generate_surrogate(key, *args), "string"
    )
    pending = distinct_entities = materialize_intermediate(entities.distinct())
    passes = []
    while not passes or not pending.isEmpty():
        first_attempt = len(passes) * ATTEMPTS_PER_PASS
        attempts = pending.withColumn(
            "attempt",
            F.explode(
                F.lit(list(range(first_attempt, first_attempt + ATTEMPTS_PER_PASS)))
            ),
        )
        claim = F.struct("attempt", *_ENTITY_KEYS).alias("claim")
        candidates = attempts.select(
            surrogate_udf(*_ENTITY_KEYS, "attempt").alias("surrogate"), claim
        )
        reserved = reduce(
            DataFrame.union,
            (assigned.select("surrogate") for assigned in passes),
            distinct_entities.select("identity"),
        )
        accepted = (
            candidates.unionByName(reserved.toDF("surrogate"), allowMissingColumns=True)
            .groupBy("surrogate")
            .agg(
                F.min("claim").alias("claim"),
                F.bool_or(F.isnull("claim")).alias("is_taken"),
            )
            .filter("NOT is_taken")
            .select("claim.*", "surrogate")
        )
        passes.append(
            materialize_intermediate(
                accepted.groupBy(*_ENTITY_KEYS).agg(
                    F.min_by("surrogate", "attempt").alias("surrogate")
                )
            )
        )
        pending = pending.join(passes[-1], _ENTITY_KEYS, "anti")
    return reduce(DataFrame.union, passes)


def _apply_replacements(text: str | None, edits: list[dict] | None) -> tuple:
    if not edits:
        return None, []
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for edit in edits:
        unchanged = text[read_pos : edit["start"]]
        replacement = format_surrogate(
            edit["kind"], edit["surrogate"], text[edit["start"] : edit["end"]]
        )
        parts += unchanged, replacement
        read_pos = edit["end"]
        write_pos = write_pos + len(unchanged) + len(replacement)
        spans.append((write_pos - len(replacement), write_pos, edit["kind"]))
    return "".join(parts) + text[read_pos:], spans
