"""Cluster near-duplicate documents using MinHash, LSH banding, exact verification and connected components.

Identical shingle sets are first deduplicated into one node. Nodes that share an LSH bucket are candidates, but a
bucket is never expanded into all of its pairs:

1. Each node is verified against one leader, the most central node in any of its buckets. This links a cluster of
   any size in linear work, and repeats on the unlinked nodes until no more large clusters are found.
2. Buckets that still contain nodes with different leaders are resolved exactly. Two of their nodes can only be
   similar if they share one of their rarest shingles (prefix and positional filtering; Xiao et al., 2008), so only
   those pairs are verified.

Every edge is verified on the full sets of 64-bit shingle hashes. Bucket sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.documents import (
    document_key,
    expand_struct,
    select_keyed_texts,
    materialize_intermediate,
    restore_columns,
    encode_utf8,
    join_document_results,
)
from tallyhouse.llm.similarity_sketch import (
    compute_band_keys,
    count_required_bands,
    iter_shingle_sets,
    compute_minhash,
)
from tallyhouse.llm.workers import make_arrow_udf
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    split_by_keys,
    grid_join,
)

# Leader selection repeats if a leader gained more nodes than this in the last pass, as it may have masked another.
LARGE_GROUP = 64
# Size, in 64-bit words, of the parity bitmap that gives a lower bound on the symmetric difference of two sets.
BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_chance`` is the probability that a pair at the threshold shares no bucket. It sets the number of bands.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_chance: float = 1e-7

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must lie between 1 and 100 percent.")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of these sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept``.

    The first document of each component is kept; see ``documents`` for the ordering of null and duplicate ids. A text
    shorter than a shingle counts as one shingle. Null and blank texts have no shingles and match nothing. Texts are
    not truncated, duplicate rows get the same result, other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, similarity).drop("doc")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows that ``group_near_duplicates`` keeps, deduplicated by document key."""
    doc_counts = _cluster_documents(docs, similarity).groupBy("doc", "kept").count()
    flagged = join_document_results(docs, doc_counts.filter("NOT kept OR count > 1"))
    row_struct = F.struct("*")
    deduplicated = (
        flagged.filter("kept")
        .groupBy("doc")
        .agg(F.min_by(row_struct, F.xxhash64(F.to_json(row_struct))).alias("row"))
    )
    return restore_columns(
        flagged.filter("kept IS NULL").union(deduplicated.select("row.*"))
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "struct<digest: binary, n_shingles: bigint, buckets: array<bigint>>"
    signature_udf = make_arrow_udf(
        docs.sparkSession, partial(_compute_signatures, similarity=similarity), schema
    )
    signatures = materialize_intermediate(
        docs.select(
            "doc_id",
            document_key(),
            expand_struct(signature_udf(encode_utf8(F.col("text")))),
        )
    )
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min(F.struct("doc", "doc_id")).alias("first"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize_intermediate(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    members = _drop_singleton_buckets(
        nodes.select("node", F.explode("buckets").alias("bucket"))
    )
    sets = _build_shingle_sets(
        docs, nodes.join(members, "node", "semi"), similarity.shingle_words
    )
    assignments = _assign_leaders(members, sets, similarity)
    leader_edges = _find_cross_cluster_edges(members, sets, assignments, similarity)

    components = connected_components(leader_edges).toDF("leader", "component")
    labelled = lookup_join(
        _join_leaders(nodes, assignments),
        components,
        ["leader"],
        "left",
        spread_by="node",
    )
    clustered = materialize_intermediate(
        labelled.select(
            "digest", "first", F.coalesce("component", "leader").alias("component")
        )
    )
    canonical_docs = clustered.groupBy("component").agg(F.min("first").alias("first"))
    canonical_by_digest = lookup_join(
        clustered.drop("first"), canonical_docs, ["component"], spread_by="digest"
    )
    return lookup_join(
        signatures, canonical_by_digest, ["digest"], "left", spread_by="doc"
    ).select(
        "doc",
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.coalesce("first.doc", "doc") == F.col("doc")).alias("kept"),
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-node buckets and add ``weight``, the total size of each node's remaining buckets."""
    bucket_sizes = materialize_intermediate(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    prefiltered = prefilter_by_keys(members, bucket_sizes, ["bucket"])
    with_sizes = lookup_join(
        prefiltered,
        bucket_sizes,
        ["bucket"],
        spread_by="node",
        census=bucket_sizes,
        weight="size",
    )
    return materialize_intermediate(
        with_sizes.select(
            "node",
            "bucket",
            F.sum("size").over(Window.partitionBy("node")).alias("weight"),
        )
    )


def _build_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    doc_keys = materialize_intermediate(nodes.select("first.doc", "node"))
    texts = (
        split_by_keys(select_keyed_texts(docs), doc_keys, ["doc"])[0]
        .dropDuplicates(["doc"])
        .join(doc_keys, "doc")
    )
    schema = "struct<shingles: array<bigint>, bitmap: array<bigint>>"
    shingle_udf = make_arrow_udf(
        docs.sparkSession, partial(_compute_shingles_and_bitmaps, width=width), schema
    )
    return materialize_intermediate(
        texts.select("node", expand_struct(shingle_udf("text")))
    )


def _assign_leaders(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` the highest-weight node in its buckets as ``leader``, if the two meet the threshold."""
    passes = []
    while True:
        top_node = F.max(F.struct("weight", "node")).alias("head")
        bucket_leaders = materialize_intermediate(
            members.groupBy("bucket").agg(top_node, F.count("*").alias("size"))
        )
        candidates = lookup_join(
            members,
            bucket_leaders,
            ["bucket"],
            spread_by="node",
            census=bucket_leaders,
            weight="size",
        )
        pairs = (
            candidates.groupBy("node")
            .agg(F.max("head")["node"].alias("other"))
            .filter("node != other")
        )
        passes.append(
            materialize_intermediate(
                _verified(pairs, sets, similarity).toDF("node", "leader")
            )
        )
        if (
            passes[-1]
            .groupBy("leader")
            .count()
            .filter(F.col("count") > LARGE_GROUP)
            .isEmpty()
        ):
            return reduce(DataFrame.union, passes)
        linked = (
            passes[-1]
            .select(F.explode(F.array("node", "leader")).alias("node"))
            .distinct()
        )
        members = materialize_intermediate(members.join(linked, "node", "anti"))


def _join_leaders(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    return nodes.join(assignments, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )


def _find_cross_cluster_edges(
    members: DataFrame,
    sets: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the pairs of leaders whose clusters are connected."""
    labelled = materialize_intermediate(_join_leaders(members, assignments))
    mixed_buckets = materialize_intermediate(
        labelled.groupBy("bucket")
        .agg(F.count("*").alias("size"), _has_multiple_leaders())
        .filter("mixed")
    )
    unresolved = lookup_join(
        labelled,
        mixed_buckets,
        ["bucket"],
        "semi",
        spread_by="node",
        census=mixed_buckets,
        weight="size",
    )
    candidates = materialize_intermediate(
        sets.join(unresolved.select("node", "leader").distinct(), "node")
    )
    edges = _verified(
        _prefix_filter_pairs(candidates, similarity), sets, similarity
    ).select("leader", "other_leader")
    # A leader may itself be assigned to a higher-weight leader.
    chained_edges = assignments.join(
        assignments.select(F.col("leader").alias("node")).distinct(), "node"
    )
    return edges.union(chained_edges).distinct()


def _has_multiple_leaders() -> Column:
    return (F.min("leader") < F.max("leader")).alias("mixed")


def _prefix_filter_pairs(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs of nodes with different leaders that could meet the threshold.

    Each set is sorted rarest shingle first. A pair is pruned if too few shingles remain in either set from the first
    shared one onward. Shingles exclusive to one leader's cluster sort first, since no cross-cluster pair shares them.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    shingles = candidates.select(
        "node", "leader", size, F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.min("size").alias("smallest"),
        _has_multiple_leaders(),
    )
    counts = materialize_intermediate(shingle_stats.filter("mixed").drop("mixed"))
    shared_shingles = lookup_join(
        shingles, counts, ["shingle"], spread_by="node", census=counts, weight="n"
    )
    n_remaining = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n"), "shingle"))
        .cast("bigint")
    )
    # Upper bound on similarity: the other set contains all remaining shingles and is as small as possible.
    in_prefix = similarity.reached(
        F.col("left"), F.col("size"), F.greatest("left", "smallest")
    )
    prefixes = (
        shared_shingles.withColumn("left", n_remaining)
        .filter(in_prefix)
        .drop("n", "smallest")
    )
    larger = materialize_intermediate(
        prefixes.join(candidates.select("node", "bitmap"), "node")
    )

    renames = {
        "node": "other",
        **{name: f"other_{name}" for name in ("leader", "size", "left", "bitmap")},
    }
    smaller = larger.filter(
        similarity.reached(F.col("left"), F.col("size"), F.col("size"))
    ).withColumnsRenamed(renames)
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other_bitmap")[i]))
        for i in range(BITMAP_WORDS)
    )
    max_overlap = F.least(
        "left",
        "other_left",
        F.shiftright(F.col("size") + F.col("other_size") - hamming_distance, 1),
    )
    return (
        grid_join(larger, smaller, ["shingle"], "node", "other")
        .filter(
            "leader != other_leader AND (size > other_size OR size = other_size AND node > other)"
        )
        .filter(similarity.reached(max_overlap, F.col("size"), F.col("other_size")))
        .select("node", "other", "leader", "other_leader")
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose exact Jaccard similarity meets the threshold."""
    pairs = materialize_intermediate(pairs)
    sets = sets.select("node", "shingles")
    with_node_set = lookup_join(pairs, sets, ["node"], spread_by="other")
    with_both_sets = lookup_join(
        with_node_set,
        sets.toDF("other", "other_shingles"),
        ["other"],
        spread_by="node",
        census=pairs,
    )
    set_cols = (
        F.array_intersect("shingles", "other_shingles"),
        "shingles",
        "other_shingles",
    )
    with_sizes = with_both_sets.select(
        *pairs.columns,
        expand_struct(
            F.struct(*(F.size(column).cast("bigint") for column in set_cols))
        ),
    )
    return with_sizes.filter(
        similarity.reached(*map(F.col, with_sizes.columns[-3:]))
    ).select(*pairs.columns)


def _compute_signatures(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[tuple]:
    n_bins = similarity.band_rows * count_required_bands(
        similarity.percent / 100, similarity.band_rows, similarity.miss_chance
    )
    for shingles in iter_shingle_sets(texts.to_pylist(), similarity.shingle_words):
        band_keys = (
            compute_band_keys(
                compute_minhash(shingles, n_bins), similarity.band_rows
            ).view(np.int64)
            if len(shingles)
            else None
        )
        yield xxh3_128_digest(shingles.tobytes()), len(shingles), band_keys


def _compute_shingles_and_bitmaps(texts: pa.Array, width: int) -> Iterator[tuple]:
    for hashes in iter_shingle_sets(texts.to_pylist(), width):
        shingles = hashes.view(np.int64)
        parities = (
            np.bincount(
                (shingles >> 32) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
            )
            & 1
        )
        yield shingles, np.packbits(parities).view(np.int64)
