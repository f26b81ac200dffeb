"""Fuzzy matching of feed customers to stored customers, tolerating typos and changed emails or phones.

Stored customers that share a blocking key with a feed row form a block, and each candidate is scored field by
field, following Fellegi and Sunter (1969). Oversized blocks, such as those of a placeholder phone or a common name,
are skipped in favor of more selective keys that add other fields or their prefixes and suffixes. An unmatched row
is flagged for review if it falls in an oversized block whose key fields alone reach the match threshold.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.customers import fill_emails, standardize_customers
from tallyhouse.cleaning.rules import CleaningRules
from tallyhouse.functions.contacts import PLACEHOLDER_PREFIX
from tallyhouse.functions.text import normalize_text, trim_to_null
from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize
from tallyhouse.shop.loading import CONTACT_COLUMNS, NAME_COLUMNS

FIELDS = (*NAME_COLUMNS, "email", *CONTACT_COLUMNS)


class FieldWeights(NamedTuple):
    """A field's contribution to the match score when values are equal, within ``typos`` edits, or different."""

    equal: float
    close: float
    different: float
    typos: int


# People move and change their email or phone, so those mismatches carry a small penalty. Missing values score zero.
FIELD_WEIGHTS = {
    "email": FieldWeights(8.0, 2.0, -0.5, typos=1),
    "phone": FieldWeights(5.5, 3.0, -1.0, typos=1),
    "last_name": FieldWeights(3.0, 2.0, -3.0, typos=1),
    "first_name": FieldWeights(3.0, 2.0, -2.0, typos=1),
    "registration_date": FieldWeights(3.5, 0.0, -1.0, typos=0),
    "city": FieldWeights(1.0, 0.5, -0.5, typos=1),
}
MATCH_THRESHOLD = 7.5
MAX_BLOCK_SIZE = 32

# Prefix and suffix length for each field. A single typo leaves one of the two intact.
_AFFIX_LENGTHS = {"first_name": 2, "last_name": 2, "email": 4, "phone": 5}
_AFFIX_SIDES = ("start", "end")
# Combinations of fields, prefixes and suffixes used as blocking keys.
_BLOCKING_KEYS = (
    ("email",),
    ("email", "first_name", "last_name"),
    ("mailbox", "last_name"),
    ("phone",),
    ("phone", "first_name"),
    ("phone", "last_name"),
    ("phone", "first_name", "last_name"),
    ("first_name", "last_name"),
    ("first_name", "last_name", "city"),
    ("first_name", "last_name", "city", "registration_date"),
    ("first_name", "last_name_start", "registration_date"),
    ("first_name", "last_name_end", "registration_date"),
    ("first_name_start", "last_name", "registration_date"),
    ("first_name_end", "last_name", "registration_date"),
    ("last_name", "city", "registration_date"),
    ("first_name", "city", "registration_date"),
    ("phone", "registration_date"),
    *(
        ("phone", f"{field}_{side}")
        for field in ("email", *NAME_COLUMNS)
        for side in _AFFIX_SIDES
    ),
    *(
        ("first_name", "last_name", f"{field}_{side}")
        for field in ("email", "phone")
        for side in _AFFIX_SIDES
    ),
    *(
        (name, f"phone_{phone_side}", f"email_{email_side}")
        for name in NAME_COLUMNS
        for phone_side in _AFFIX_SIDES
        for email_side in _AFFIX_SIDES
    ),
)


def match_customers(
    raw_customers: DataFrame,
    stored_customers: DataFrame,
    rules: CleaningRules = CleaningRules(free_form_dates=True),
) -> DataFrame:
    """Return each feed row's matching stored ``customer_id``, if any, and the proposed record for that customer.

    ``decision`` is ``match``, ``new``, or ``review`` when the match is ambiguous, such as a tie for the best score.
    ``match_score`` and ``agreeing_fields`` explain a match. All rows that match one customer get the
    same merged record: the stored names where present, and the latest known contact details.
    """
    feed, stored = run_concurrently(
        stored_customers.sparkSession,
        lambda: materialize(
            _normalize_for_matching(
                fill_emails(standardize_customers(raw_customers, rules), rules),
                "row_no",
            )
        ),
        lambda: materialize(_normalize_for_matching(stored_customers, "customer_id")),
    )
    decisions = materialize(
        feed.select("row_no", "record").join(
            _select_best_matches(feed, stored), "row_no", "left"
        )
    )
    merged_records = _merge_matched_records(
        drop_null_rows(decisions, ["customer_id"]), stored
    )
    joined = lookup_join(
        decisions, merged_records, ["customer_id"], "left", spread_by="row_no"
    )
    return joined.withColumn("record", F.coalesce("merged", "record")).select(
        "row_no",
        F.coalesce("decision", F.lit("new")).alias("decision"),
        "customer_id",
        "match_score",
        "agreeing_fields",
        "record.*",
    )


def _normalize_for_matching(customers: DataFrame, id_column: str) -> DataFrame:
    """Build a ``record`` struct with blanks as nulls, and a normalized ``loose`` struct for comparison."""
    record = (
        F.col(name) if name == "registration_date" else trim_to_null(name).alias(name)
        for name in FIELDS
    )
    normalized = (
        normalize_text(F.col("record")[name].cast("string")).alias(name)
        for name in FIELDS
    )
    return customers.select(id_column, F.struct(*record).alias("record")).withColumn(
        "loose", F.struct(*normalized)
    )


def _generate_blocking_keys(customers: DataFrame, id_column: str) -> DataFrame:
    parts = {name: F.col("loose")[name] for name in FIELDS}
    parts["mailbox"] = F.substring_index(parts["email"], "@", 1)
    scores = {name: weights.equal for name, weights in FIELD_WEIGHTS.items()}
    affix_sources = parts | {
        "email": parts["mailbox"],
        "phone": F.substring_index(parts["phone"], "-", -1),
    }
    for name, length in _AFFIX_LENGTHS.items():
        for side, extract in zip(_AFFIX_SIDES, (F.left, F.right)):
            parts[f"{name}_{side}"], scores[f"{name}_{side}"] = (
                extract(affix_sources[name], F.lit(length)),
                FIELD_WEIGHTS[name].close,
            )
    blocking_keys = []
    for key_index, names in enumerate(_BLOCKING_KEYS):
        values = [parts[name] for name in names]
        meets_threshold = sum(scores.get(name, 0) for name in names) >= MATCH_THRESHOLD
        key_hash = F.when(
            F.concat(*values).isNotNull(), F.xxhash64(F.lit(key_index), *values)
        )
        blocking_keys.append(
            F.struct(key_hash.alias("print"), F.lit(meets_threshold).alias("telling"))
        )
    return drop_null_rows(
        customers.select(id_column, F.inline(F.array(*blocking_keys))), ["print"]
    )


def _generate_candidate_pairs(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Pair feed rows with the stored customers in their blocks, skipping oversized blocks.

    A null ``customer_id`` marks an oversized block whose key fields alone reach the match threshold.
    """
    keys = _generate_blocking_keys(stored, "customer_id")
    oversized = materialize(
        keys.groupBy("print", "telling").count().filter(F.col("count") > MAX_BLOCK_SIZE)
    )
    eligible = lookup_join(
        keys,
        oversized,
        ["print"],
        "anti",
        spread_by="customer_id",
        census=oversized,
        weight="count",
    )
    review_markers = oversized.filter("telling").select("print", F.lit(None))
    blocks = materialize(eligible.select("print", "customer_id").union(review_markers))
    pairs = lookup_join(
        _generate_blocking_keys(feed, "row_no"), blocks, ["print"], spread_by="row_no"
    )
    return pairs.select("row_no", "customer_id").distinct()


def _select_best_matches(feed: DataFrame, stored: DataFrame) -> DataFrame:
    candidates = materialize(_generate_candidate_pairs(feed, stored))
    pairs = lookup_join(
        candidates.join(feed.select("row_no", F.col("loose").alias("ours")), "row_no"),
        stored.select("customer_id", F.col("loose").alias("theirs")),
        ["customer_id"],
        spread_by="row_no",
        census=candidates,
    )
    field_scores = pairs.select(
        "row_no",
        "customer_id",
        *(_score_field(name).alias(name) for name in FIELD_WEIGHTS),
    )
    agreeing_fields = F.concat_ws(
        ",", *(F.when(F.col(name) > 0, name) for name in FIELD_WEIGHTS)
    )
    score = F.col("match_score")
    # The best candidate is unique if breaking ties toward the highest and the lowest id picks the same one.
    best_matches = (
        field_scores.withColumns(
            {
                "match_score": sum(map(F.col, FIELD_WEIGHTS)),
                "agreeing_fields": agreeing_fields,
            }
        )
        .filter(score >= MATCH_THRESHOLD)
        .groupBy("row_no")
        .agg(
            F.max(F.struct(score, "customer_id", "agreeing_fields")).alias("best"),
            F.min_by("customer_id", F.struct(-score, "customer_id")).alias("rival"),
        )
    )
    is_unique = F.col("best.customer_id") == F.col("rival")
    oversized_block_rows = candidates.filter(F.col("customer_id").isNull()).select(
        "row_no"
    )
    return best_matches.join(oversized_block_rows, "row_no", "full").select(
        "row_no",
        F.when(is_unique, "match").otherwise("review").alias("decision"),
        F.when(is_unique, F.col("rival")).alias("customer_id"),
        "best.match_score",
        "best.agreeing_fields",
    )


def _score_field(name: str) -> Column:
    incoming = F.col("ours")[name]
    stored = F.col("theirs")[name]
    weights = FIELD_WEIGHTS[name]
    is_missing = (
        incoming.isNull()
        | stored.isNull()
        | _is_placeholder(incoming)
        | _is_placeholder(stored)
    )
    return (
        F.when(incoming == stored, weights.equal)
        .when(is_missing, 0.0)
        .when(F.levenshtein(incoming, stored, weights.typos) >= 0, weights.close)
        .otherwise(weights.different)
    )


def _merge_matched_records(matches: DataFrame, stored: DataFrame) -> DataFrame:
    def get_latest_value(name: str) -> Column:
        value = F.col("record")[name]
        is_present = ~_is_placeholder(value) if name == "email" else value.isNotNull()
        return F.max_by(value, F.when(is_present, F.col("row_no"))).alias(name)

    def merge_field(name: str) -> Column:
        old, new = F.col("record")[name], F.col(name)
        if name == "email":
            new = F.when(F.lower(new) != F.lower(old), new)
        return (
            F.coalesce(old, new) if name in NAME_COLUMNS else F.coalesce(new, old)
        ).alias(name)

    latest = matches.groupBy("customer_id").agg(*map(get_latest_value, FIELDS))
    return latest.join(stored, "customer_id").select(
        "customer_id", F.struct(*map(merge_field, FIELDS)).alias("merged")
    )


def _is_placeholder(value: Column) -> Column:
    return value.startswith(PLACEHOLDER_PREFIX)
