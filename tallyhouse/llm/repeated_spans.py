"""Exact deduplication of long word spans across a corpus, using broadcast suffix automata.

The corpus is matched against itself. It is split into shards of bounded size, and each shard is compiled into a
suffix automaton. Text is streamed through the automata to compute matching statistics, and maximal spans that meet
the length threshold are removed. The automata compare the actual words, so a hash collision never causes a
removal.

Streaming all text through all automata would be quadratic, so two fingerprint-based prefilters determine which
passages to index and which shards to match each passage against:

1. Each window of words is represented by its anchor, the n-gram with the smallest hash (winnowing; Schleimer et al.,
   2003). This yields about one anchor per seven words, and a window with a unique anchor cannot be a duplicate.
2. Each remaining window is routed to the earliest passage that contains its fingerprint.

The automata are broadcast if their total size is small enough. Otherwise, each is replicated only to the tasks that
query it, so a hot shard, even one queried by a third of the corpus, is spread across many tasks.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    prefixed_name,
    expand_struct,
    select_keyed_texts,
    materialize_intermediate,
    restore_columns,
    encode_utf8,
    join_document_results,
)
from tallyhouse.llm.hashing import hash_words, hash_windows, find_word_spans
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.workers import make_arrow_udf, row_function
from tallyhouse.operators.joins import explode_range, lookup_join
from tallyhouse.operators.ordering import number_rows

# Maximum windows per passage, maximum passages per shard, and target number of query passages per batch (bundle).
PASSAGE_WINDOWS = 256
SHARD_PASSAGES = 1024
BUNDLE_PASSAGES = 1024
BROADCAST_BYTES = 1 << 25

_SPANS = "array<struct<start: int, end: int>>"
# A word's corpus position packs the passage number into the high bits and the word offset into this many low bits.
_PLACE_BITS = 16
_PLACE_MASK = (1 << _PLACE_BITS) - 1


def remove_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove ``text`` spans of at least ``min_words`` words that also start earlier in the same or a prior document.

    Spans are matched against the original input, so first occurrences are retained. Words are compared exactly,
    ignoring the whitespace between them, and are removed along with their trailing whitespace. Adds ``removed_spans``
    (maximal spans as word offsets into the original text, end exclusive) and ``n_removed``.

    All rows are preserved. Null, empty or too-short text is unchanged, and text of any length is processed in
    passages of bounded size. Duplicate rows count as one document and are not matched against each other. See
    ``documents`` for the ordering of null and duplicate ids.
    """
    if not 1 <= min_words < (1 << _PLACE_BITS) - PASSAGE_WINDOWS:
        raise ValueError("The length threshold is out of range.")
    passages = _extract_candidate_passages(select_keyed_texts(docs), min_words)
    routes = _map_passages_to_sources(passages, min_words)
    spans = _find_repeated_spans(
        passages, routes, _build_automata(passages, routes), min_words
    )

    remove_spans_udf = row_function(
        docs.sparkSession,
        _remove_spans,
        f"struct<rest: binary, merged: {_SPANS}, n_removed: bigint>",
    )
    affected_text = F.when(
        F.col("spans").isNotNull(), encode_utf8(F.col(prefixed_name("text")))
    )
    return restore_columns(
        join_document_results(docs, spans).select(
            "*", expand_struct(remove_spans_udf(affected_text, "spans"))
        ),
        text=F.coalesce(F.col("rest").cast("string"), prefixed_name("text")),
        removed_spans=F.col("merged"),
        n_removed=F.col("n_removed"),
    )


def _extract_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Extract all windows whose anchor occurs more than once, as passages numbered in corpus order."""
    spark = texts.sparkSession
    anchors_udf = make_arrow_udf(
        spark,
        partial(_compute_anchors, width=width),
        "struct<anchor: array<long>, windows: array<long>>",
    )
    with_anchors = texts.select("doc.*", expand_struct(anchors_udf("text")))
    anchors = with_anchors.select(
        "rank", "text_hash", F.inline(F.arrays_zip("anchor", "windows"))
    )
    # Carry each unique anchor's location through the aggregation to avoid joining back on a potentially skewed key.
    location_aggs = (
        F.min(name).alias(name) for name in ("rank", "text_hash", "windows")
    )
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("n"), *location_aggs)
        .filter("n = 1")
    )
    by_document = unique_anchors.repartition("rank", "text_hash").groupBy(
        "rank", "text_hash"
    )
    unique_windows = materialize_intermediate(
        by_document.agg(F.sort_array(F.collect_list("windows")).alias("lone"))
    )

    joined = texts.join(
        unique_windows.select(F.struct("rank", "text_hash").alias("doc"), "lone"),
        "doc",
        "left",
    )
    split_udf = row_function(
        spark,
        partial(_split_passages, width=width),
        "array<struct<start: int, words: binary>>",
    )
    passages = materialize_intermediate(
        joined.select("doc", F.inline(split_udf("text", "lone"))).dropDuplicates(
            ["doc", "start"]
        )
    )
    return number_rows(passages, ["doc", "start"], "passage", start=0)


def _map_passages_to_sources(passages: DataFrame, width: int) -> DataFrame:
    """Map each ``passage`` to every ``source`` where one of its windows (``first`` to ``last``) first occurred."""

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            hash_windows(word_hashes, width).view(np.int64)
            for word_hashes in hash_words(texts.to_pylist())
        ]

    fingerprints_udf = make_arrow_udf(
        passages.sparkSession, compute_fingerprints, "array<bigint>"
    )
    exploded = passages.select(
        "passage", F.posexplode(fingerprints_udf("words")).alias("place", "fingerprint")
    )
    windows = exploded.select(
        "fingerprint",
        (F.shiftleft("passage", _PLACE_BITS) + F.col("place")).alias("position"),
    )
    fingerprint_stats = windows.groupBy("fingerprint").agg(
        F.min("position").alias("earliest"), F.count("*").alias("n")
    )
    sources = materialize_intermediate(fingerprint_stats.filter("n > 1"))
    joined = lookup_join(
        windows,
        sources,
        ["fingerprint"],
        spread_by="position",
        census=sources,
        weight="n",
    )
    group_keys = F.shiftright("position", _PLACE_BITS).alias("passage"), F.shiftright(
        "earliest", _PLACE_BITS
    ).alias("source")
    offset = F.col("position").bitwiseAND(_PLACE_MASK)
    return materialize_intermediate(
        joined.filter("position > earliest")
        .groupBy(*group_keys)
        .agg(*_aggregate_bounds(offset, offset))
    )


def _aggregate_bounds(first: Column, last: Column) -> tuple[Column, Column]:
    return F.min(first).alias("first"), F.max(last).alias("last")


def _build_automata(passages: DataFrame, routes: DataFrame) -> DataFrame:
    source_passages = passages.join(
        routes.select(F.col("source").alias("passage")).distinct(), "passage"
    )
    by_shard = source_passages.groupBy(
        F.expr(f"passage div {SHARD_PASSAGES}").alias("shard")
    )
    shards = by_shard.agg(
        F.sort_array(F.collect_list(F.struct("passage", "words"))).alias("members")
    )
    build_udf = row_function(
        passages.sparkSession, _build_serialized_automaton, "binary"
    )
    return materialize_intermediate(
        shards.select("shard", build_udf("members").alias("automaton"))
    )


def _find_repeated_spans(
    passages: DataFrame, routes: DataFrame, automata: DataFrame, width: int
) -> DataFrame:
    """Match each passage against the shards it is routed to, and collect the matched ``spans`` per ``doc``."""
    by_shard = routes.groupBy(
        "passage", F.expr(f"source div {SHARD_PASSAGES}").alias("shard")
    )
    probes = by_shard.agg(*_aggregate_bounds(F.col("first"), F.col("last")))
    passage_struct = F.struct("passage", "start", "words", "first", "last").alias(
        "text"
    )
    batch_counts = materialize_intermediate(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / BUNDLE_PASSAGES).alias("n_bundles")
        )
    )
    batches = (
        lookup_join(probes, batch_counts, ["shard"], spread_by="passage")
        .join(passages, "passage")
        .groupBy(
            "shard", F.pmod(F.xxhash64("passage"), F.col("n_bundles")).alias("bundle")
        )
        .agg(F.collect_list(F.struct("doc", passage_struct)).alias("visitors"))
    )
    if (automata.agg(F.sum(F.length("automaton"))).first()[0] or 0) <= BROADCAST_BYTES:
        joined = batches.join(F.broadcast(automata), "shard")
    else:
        replicas = automata.join(batch_counts, "shard").withColumn(
            "bundle", explode_range(F.col("n_bundles"))
        )
        joined = batches.join(replicas.hint("merge"), ["shard", "bundle"])
    match_udf = row_function(
        passages.sparkSession, partial(_match_passages, width=width), f"array<{_SPANS}>"
    )
    doc_spans = F.arrays_zip(
        F.col("visitors.doc").alias("doc"),
        match_udf("automaton", "visitors.text").alias("spans"),
    )
    matches = joined.select(F.inline(doc_spans)).filter("size(spans) > 0")
    return matches.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _compute_anchors(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's anchors and their window ranges, packed as start (high bits) and count (low bits)."""
    ngram_size = max(2 * width // 5, 1)
    for word_hashes in hash_words(texts.to_pylist()):
        ngram_hashes = hash_windows(word_hashes, ngram_size).view(np.int64)
        # Pack the offset into the low 32 bits so that each window's minimum also identifies its n-gram.
        minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes))
        coverage = 1
        while step := min(coverage, width - ngram_size + 1 - coverage):
            minima = np.minimum(minima[:-step], minima[step:])
            coverage = coverage + step
        is_boundary = np.ones(len(minima) + 1, bool)
        is_boundary[1:-1] = minima[1:] != minima[:-1]
        bounds = np.flatnonzero(is_boundary)
        yield ngram_hashes[minima[bounds[:-1]] & 0xFFFFFFFF], bounds[
            :-1
        ] << _PLACE_BITS | bounds[1:] - bounds[:-1]


def _split_passages(
    text: bytes, lone: np.ndarray | None, width: int
) -> list[tuple[int, bytes]]:
    words = text.split()
    lone = np.empty(0, np.int64) if lone is None else lone
    gap_starts = np.concatenate(([0], (lone >> _PLACE_BITS) + (lone & _PLACE_MASK)))
    gap_stops = np.concatenate((lone >> _PLACE_BITS, [len(words) - width + 1]))
    is_gap = gap_starts < gap_stops
    return [
        (
            start,
            b" ".join(
                words[start : min(start + PASSAGE_WINDOWS, gap_stop) + width - 1]
            ),
        )
        for gap_start, gap_stop in zip(
            gap_starts[is_gap].tolist(), gap_stops[is_gap].tolist()
        )
        for start in range(gap_start, gap_stop, PASSAGE_WINDOWS)
    ]


def _build_serialized_automaton(members: list[dict]) -> bytes:
    return pickle.dumps(
        SuffixAutomaton(
            (row["passage"] << _PLACE_BITS, row["words"].split()) for row in members
        )
    )


def _match_passages(
    stored: bytes, visitors: list[dict], width: int
) -> list[list[tuple[int, int]]]:
    automaton = pickle.loads(stored)

    def find_spans(
        passage: int, start: int, words: bytes, first: int, last: int
    ) -> list[tuple[int, int]]:
        lengths = automaton.matching_statistics(
            (passage << _PLACE_BITS) + first, words.split()[first : last + width]
        )
        return _merged(
            (end - length, end)
            for end, length in enumerate(lengths, start + first + 1)
            if length >= width
        )

    return [find_spans(**probe) for probe in visitors]


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple:
    if not spans:
        return None, [], 0
    merged = _merged(sorted((span["start"], span["end"]) for span in spans))
    offsets = [
        0,
        *np.append(find_word_spans(text)[0], len(text))[np.ravel(merged)].tolist(),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return remaining_text, merged, sum(end - start for start, end in merged)


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
