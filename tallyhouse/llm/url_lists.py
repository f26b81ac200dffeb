"""Match each capture against the blocklists and allowlists as of its fetch time.

A list is a change log of timestamped entries. Each entry is valid until the next one for the same pattern, or until
it expires. A pattern is a host with an optional path, such as ``example.com/forum``. It matches all subdomains and
subpaths, on label and segment boundaries.

Each URL is expanded into its candidate patterns. Those that were ever listed are merged with the validity intervals
into one range-partitioned timeline. For a skewed host with, say, a third of the captures and a long history, the cost
is therefore the sum of its captures and intervals rather than their product, and is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    expand_struct,
    prefix_columns,
    materialize_intermediate,
    restore_columns,
)
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys, sparse_left_join
from tallyhouse.operators.ordering import as_of_join, next_value, add_running_aggregates

# In ascending precedence, which breaks ties between entries with the same pattern, list and timestamp.
ACTIONS = ("remove", "allow", "block")

# Captures the host and path, skipping the scheme, credentials and port.
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_IP_ADDRESS_PATTERN = r"^(?:\[.*|[0-9.]++)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a log of ``list_name``, ``pattern``, ``action``, ``listed_at`` and ``expires_at`` to validity intervals.

    The result has ``list_name``, the normalized ``pattern``, ``action``, ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive, null if open-ended). Entries without a host, a timestamp or one of ``ACTIONS`` are
    dropped. A null list name defaults to ``""``, and an entry with a null expiry never expires. Ties are broken by
    highest action precedence, then latest expiry, so duplicate entries do not affect the result.
    """
    parsed = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
        .cast("int")
        .alias("strength"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp").alias("expiry"),
        expand_struct(_parse_url(F.col("pattern"))),
    )
    valid = parsed.filter(
        "size(labels) > 0 AND strength > 0 AND valid_from IS NOT NULL"
    )
    grouped = valid.groupBy(
        "list_name",
        _build_pattern(F.col("labels"), F.col("segments")).alias("pattern"),
        "valid_from",
    )
    changes = grouped.agg(
        F.max(F.struct("strength", F.isnull("expiry").alias("lasts"), "expiry")).alias(
            "entry"
        )
    )
    with_replaced_at = add_running_aggregates(
        changes,
        ["pattern", "list_name"],
        ["valid_from"],
        replaced_at=next_value("valid_from"),
    )
    action = F.element_at(F.lit(list(ACTIONS)), F.col("entry.strength")).alias("action")
    valid_to = F.least("replaced_at", "entry.expiry").alias("valid_to")
    intervals = with_replaced_at.select(
        "list_name", "pattern", action, "valid_from", valid_to
    )
    return materialize_intermediate(
        intervals.filter(
            "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
        )
    )


def flag_blocked_captures(
    captures: DataFrame,
    intervals: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked``, ``n_active`` (the number of active matching entries) and the best match's interval columns.

    The entry with the longest host takes precedence, then the longest path; ties prefer block over allow, then the
    last list by name. Hosts are case-insensitive and paths are case-sensitive. A capture with no matching entry, no
    host or no timestamp is not blocked and has null interval columns. All input rows are preserved, including
    duplicates.
    """
    visit = F.struct(
        F.col(url).alias("url"), F.col(fetched_at).cast("timestamp").alias("at")
    ).alias("visit")
    listed_patterns = materialize_intermediate(
        intervals.select("pattern", "list_name").distinct()
    )
    candidates = prefilter_by_keys(
        _generate_candidate_patterns(captures.select(visit), listed_patterns),
        listed_patterns,
        ["pattern"],
    )
    matches = materialize_intermediate(
        lookup_join(
            candidates, listed_patterns, ["pattern"], spread_by="visit"
        ).distinct()
    )
    timestamped = matches.withColumn("at", F.col("visit.at"))
    latest = as_of_join(
        timestamped,
        intervals,
        ["pattern", "list_name"],
        at="at",
        since="valid_from",
        row_id="visit",
    )
    active = latest.filter(
        "valid_from IS NOT NULL AND (valid_to IS NULL OR at < valid_to)"
    )

    n_labels, n_segments = _get_pattern_depths(F.col("pattern"))
    precedence = F.struct(n_labels, n_segments, F.col("action") == "block", "list_name")
    best_matches = active.groupBy("visit").agg(
        F.count("*").alias("n_active"),
        F.max_by(F.struct(*intervals.columns), precedence).alias("entry"),
    )
    return restore_columns(
        sparse_left_join(
            prefix_columns(captures, visit),
            materialize_intermediate(best_matches),
            ["visit"],
        ),
        blocked=F.col("entry.action").eqNullSafe("block"),
        n_active=F.coalesce("n_active", F.lit(0)),
        **{name: F.col("entry")[name] for name in intervals.columns},
    )


def _generate_candidate_patterns(
    visits: DataFrame, listed_patterns: DataFrame
) -> DataFrame:
    # Nothing deeper than the deepest listed pattern can match, which bounds the fan-out for very long URLs.
    max_labels, max_segments = listed_patterns.agg(
        *map(F.max, _get_pattern_depths(F.col("pattern")))
    ).first()
    parsed = visits.filter("visit.at IS NOT NULL").select(
        "visit", expand_struct(_parse_url(F.col("visit.url")))
    )
    host_lengths = F.sequence(
        F.lit(1), F.least(F.size("labels"), F.lit(max_labels or 1))
    )
    path_lengths = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_segments or 0))
    )
    pattern = _build_pattern(
        F.slice("labels", -F.col("n"), F.col("n")),
        F.slice("segments", F.lit(1), F.col("m")),
    )
    return (
        parsed.filter("size(labels) > 0")
        .withColumn("n", F.explode(host_lengths))
        .withColumn("m", F.explode(path_lengths))
        .select("visit", pattern.alias("pattern"))
    )


def _parse_url(url: Column) -> Column:
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    labels = F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.array_remove(F.split(host, r"\."), "")
    )
    return F.struct(
        labels.alias("labels"), F.array_remove(F.split(path, "/"), "").alias("segments")
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _get_pattern_depths(pattern: Column) -> tuple[Column, Column]:
    host = F.substring_index(pattern, "/", 1)
    return F.regexp_count(host, F.lit(r"\.")) + 1, F.regexp_count(pattern, F.lit("/"))
