"""Detect benchmark items in a corpus, including copies with different numbers, names and units.

Documents and items are normalized to templates, whose token windows are joined by hash. Matches at the same offset
between a document and an item form an alignment. An alignment is accepted if its slots are consistent, meaning that
item values map one-to-one to document values. "Tom has 3 pens and gives Sue 1, so Tom has..."
matches "Ravi ... Mia ... Ravi", but "Ravi ... Mia ... Mia" is a different question.

Name detection relies on capitalization, so every window is also joined verbatim, which catches copies whose case
was changed. A bounded-size bit filter drops nearly all non-matching windows map-side, and text is shuffled only
for matched documents.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import hash_to_bitmask, total
from tallyhouse.llm.documents import (
    select_keyed_texts,
    prefix_columns,
    materialize_intermediate,
    restore_columns,
    encode_utf8,
    join_document_results,
)
from tallyhouse.llm.hashing import hash_windows
from tallyhouse.llm.templates import (
    TOKEN_TYPE_MASK,
    LITERAL,
    to_template,
    tokenize_text,
)
from tallyhouse.llm.workers import row_function
from tallyhouse.operators.joins import lookup_join

# The filter has about this many 64-bit words per benchmark window, capped at 16 MB in total.
FILTER_WORDS_PER_WINDOW = 64
MAX_FILTER_WORDS = 1 << 21

_WINDOWS_SCHEMA = (
    "array<struct<hash: bigint, verbatim: boolean, place: int, tokens: array<bigint>>>"
)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shortest_item: int = 6,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids``, ``n_matched_windows`` and ``reparameterized`` to every row.

    ``benchmark`` has ``item_id`` and ``text``. Any ``window`` consecutive tokens of an item count as a match. Shorter
    items must match in full, and are ignored as too generic if they have fewer than ``shortest_item`` tokens or no
    text. A window shared by several items is attributed to the lowest id. Null ids are matched but not listed.
    Consistency is the number of distinct slot values divided by the number of distinct value pairs, at most 1.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Texts are searched without
    truncation, and duplicate rows get the same result.
    """
    matches = _find_benchmark_matches(
        select_keyed_texts(docs),
        _build_benchmark_windows(benchmark, window, shortest_item),
        min_consistency,
    )
    return restore_columns(
        join_document_results(docs, matches),
        contaminated=F.col("n_windows").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        n_matched_windows=F.coalesce("n_windows", F.lit(0)),
        reparameterized=F.col("changed").eqNullSafe(True),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` flags with these settings, leaving the rest unchanged."""
    flagged = flag_contamination(
        prefix_columns(docs, "doc_id", "text"), benchmark, **settings
    )
    return restore_columns(flagged.filter("NOT contaminated"))


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, shortest_item: int
) -> DataFrame:
    def extract_windows(text: bytes) -> list[tuple]:
        return [
            token_window
            for verbatim, symbols, tokens in _iter_token_views(text)
            if len(symbols) >= min(shortest_item, window)
            for token_window in _iter_windows(
                verbatim, symbols, tokens, min(window, len(symbols))
            )
        ]

    windows_udf = row_function(benchmark.sparkSession, extract_windows, _WINDOWS_SCHEMA)
    all_windows = benchmark.select(
        "item_id", F.inline(windows_udf(encode_utf8(F.col("text"))))
    )
    # Items sharing a template would all match the same documents, so keep one per pattern of repeated slot values.
    pattern = F.transform(
        "tokens", lambda token: F.array_position("tokens", token)
    ).alias("pattern")
    first_item = F.min(
        F.struct(F.isnull("item_id"), "item_id", "place", "tokens")
    ).alias("item")
    return materialize_intermediate(
        all_windows.groupBy("hash", "verbatim", pattern).agg(first_item).drop("pattern")
    )


def _find_benchmark_matches(
    texts: DataFrame, benchmark_windows: DataFrame, min_consistency: float
) -> DataFrame:
    n_windows, widths = benchmark_windows.agg(
        F.count("*"), F.collect_set(F.size("item.tokens"))
    ).first()
    bit_filter = _broadcast_filter(benchmark_windows, n_windows)

    def find_candidates(text: bytes) -> list[tuple]:
        return [
            hit
            for view in _iter_token_views(text)
            for width in widths
            for hit in _iter_windows(*view, width, bit_filter.value)
        ]

    candidates = materialize_intermediate(
        texts.select(
            "doc",
            F.inline(
                row_function(texts.sparkSession, find_candidates, _WINDOWS_SCHEMA)(
                    "text"
                )
            ),
        )
    )
    matches = lookup_join(
        candidates, benchmark_windows, ["hash", "verbatim"], spread_by="doc"
    )
    token_pairs = F.zip_with(
        "item.tokens",
        "tokens",
        lambda item_token, doc_token: F.struct(
            item_token.alias("was"), doc_token.alias("now")
        ),
    )
    slots = F.filter(
        token_pairs, lambda pair: pair["was"].bitwiseAND(TOKEN_TYPE_MASK) != LITERAL
    ).alias("slots")
    offset = (F.col("place") - F.col("item.place")).alias("shift")
    alignments = (
        matches.select("doc", "item.item_id", "verbatim", offset, "place", slots)
        .distinct()
        .groupBy("doc", "item_id", "verbatim", "shift")
        .agg(
            F.count("*").alias("n"),
            F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"),
        )
    )
    n_values = F.least(
        *(F.size(F.array_distinct(f"slots.{side}")) for side in ("was", "now"))
    )
    accepted = alignments.filter(
        F.col("verbatim") | (n_values >= min_consistency * F.size("slots"))
    )
    n_verbatim, n_template = (
        total(F.when(F.col("verbatim") == is_verbatim, F.col("n")))
        for is_verbatim in (True, False)
    )
    item_counts = accepted.groupBy("doc", "item_id").agg(
        n_verbatim.alias("verbatim"), n_template.alias("by_template")
    )
    return item_counts.groupBy("doc").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.sum(F.greatest("verbatim", "by_template")).alias("n_windows"),
        F.bool_or(F.col("by_template") > F.col("verbatim")).alias("changed"),
    )


def _broadcast_filter(benchmark_windows: DataFrame, n_windows: int) -> Broadcast:
    size = min(
        1 << (n_windows * FILTER_WORDS_PER_WINDOW).bit_length(), MAX_FILTER_WORDS
    )
    word_index = F.shiftrightunsigned("hash", 6).bitwiseAND(size - 1).alias("word")
    nonzero_words = (
        benchmark_windows.groupBy(word_index)
        .agg(F.bit_or(hash_to_bitmask(F.col("hash"))).alias("bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return benchmark_windows.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def _iter_token_views(text: bytes) -> Iterable[tuple[bool, np.ndarray, np.ndarray]]:
    """Return the template and verbatim views of the text as ``(verbatim, symbols, tokens)`` tuples."""
    tokens = tokenize_text(text)
    return (False, *to_template(tokens)), (True, tokens | TOKEN_TYPE_MASK, tokens)


def _iter_windows(
    verbatim: bool,
    symbols: np.ndarray,
    tokens: np.ndarray,
    width: int,
    bit_filter: np.ndarray | None = None,
) -> Iterator[tuple]:
    hashes = hash_windows(symbols, width)
    positions = range(len(hashes))
    if bit_filter is not None:
        words = bit_filter[(hashes >> 6 & len(bit_filter) - 1).view(np.int64)]
        positions = np.flatnonzero(words >> (hashes & 63) & 1).tolist()
    for pos in positions:
        # Skip windows that are mostly slots, such as table rows, because they cause false positives.
        if 2 * np.count_nonzero(symbols[pos : pos + width] > TOKEN_TYPE_MASK) >= width:
            yield hashes.view(np.int64)[pos], verbatim, pos, tokens[
                pos : pos + width
            ].view(np.int64)
