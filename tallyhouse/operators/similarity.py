"""An exact Jaccard self-join that compares only sets with several rare tokens in common.

With tokens sorted by ascending frequency, the prefixes of two similar sets must overlap (prefix filtering).
If tokens are hashed into g classes and the prefixes are long enough to share (k - 1) * g + 1 tokens, then k shared
tokens fall in one class (Wang et al., 2016). Such a k-token signature is a far more selective join key than a
single token, while the number of signatures stays linear in the set size. There are no false negatives.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import hash_to_bitmask, integer_divide
from tallyhouse.operators.joins import lookup_join, grid_join
from tallyhouse.runtime.scratch import materialize

# A set of up to this many tokens uses one class; the number of classes doubles each time the set size doubles.
TOKENS_PER_CLASS = 64
# Signatures use two tokens for up to this many items, plus one per tenfold increase to stay selective.
ITEMS_FOR_TWO_TOKENS = 2_000_000


def find_similar_sets(
    items: DataFrame, name: str, tokens_col: str, threshold: Fraction
) -> DataFrame:
    """Return the item pairs whose token arrays have a Jaccard ``similarity`` of at least ``threshold``.

    The ``name`` column must be unique, and ``tokens_col`` must hold arrays of distinct tokens. Each pair appears
    once, with ``<name>_a`` sorting before ``<name>_b``.
    """
    if not Fraction(1, 4) <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.25 and 1.")
    items = materialize(
        items.select(F.monotonically_increasing_id().alias("item"), name, tokens_col)
    )
    signature_length = 2 + math.ceil(
        math.log10(max(items.count() / ITEMS_FOR_TWO_TOKENS, 1))
    )
    pairs = candidates = materialize(
        _generate_candidate_pairs(
            _sort_tokens_by_frequency(items, tokens_col), threshold, signature_length
        )
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        side_items = items.toDF(side, f"name_of_{side}", f"tokens_of_{side}")
        pairs = lookup_join(
            pairs, side_items, [side], spread_by=other_side, census=candidates
        )
    intersection_size = F.size(F.array_intersect("tokens_of_a", "tokens_of_b"))
    union_size = F.size("tokens_of_a") + F.size("tokens_of_b") - F.col("shared")
    return (
        pairs.withColumn("shared", intersection_size)
        .filter(
            F.col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            F.least("name_of_a", "name_of_b").alias(f"{name}_a"),
            F.greatest("name_of_a", "name_of_b").alias(f"{name}_b"),
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def _sort_tokens_by_frequency(items: DataFrame, tokens_col: str) -> DataFrame:
    """Sort each item's hashed tokens by ascending frequency. Each collected group is limited to one item's tokens."""
    item_tokens = items.select("item", F.explode(tokens_col).alias("token"))
    frequencies = materialize(item_tokens.groupBy("token").count())
    token_hash = F.xxhash64("token")
    token_sets = (
        lookup_join(item_tokens, frequencies, ["token"], spread_by="item")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", token_hash.alias("token"))))[
                "token"
            ].alias("tokens"),
            F.count("*").alias("size"),
            # Each token flips one of 64 bits, so the Hamming distance is a lower bound on the number of differing tokens.
            F.bit_xor(hash_to_bitmask(token_hash)).alias("bits"),
        )
    )
    return materialize(token_sets)


def _generate_candidate_pairs(
    token_sets: DataFrame, threshold: Fraction, signature_length: int
) -> DataFrame:
    """Return the pairs (``a``, ``b``) that may meet the threshold, where set ``b`` is no larger than set ``a``."""
    size = F.col("size")
    overlap_ratio = threshold / (1 + threshold)
    min_match_size = _ceil_fraction(size, threshold)
    # The smaller set determines the number of classes, so the larger set emits signatures for every possible tier.
    larger_sets = token_sets.withColumn(
        "tier", F.explode(F.sequence(_size_tier(min_match_size), _size_tier(size)))
    )
    smaller_sets = token_sets.withColumn("tier", _size_tier(size))
    sides = {
        "a": (larger_sets, min_match_size),
        "b": (smaller_sets, _ceil_fraction(2 * size, overlap_ratio)),
    }
    signatures = (
        materialize(
            _keys(*side_args, signature_length).toDF(
                "key", side, f"size_{side}", f"bits_{side}", f"most_{side}"
            )
        )
        for side, side_args in sides.items()
    )
    total_size = F.col("size_a") + F.col("size_b")
    bitmap_bound = (
        total_size - F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    ) / 2
    is_candidate = F.least(
        "size_b", "most_a", "most_b", bitmap_bound
    ) >= _ceil_fraction(total_size, overlap_ratio)
    is_ordered = F.struct("size_b", "b") < F.struct("size_a", "a")
    return (
        grid_join(*signatures, ["key"], "a", "b")
        .filter(is_candidate & is_ordered)
        .select("a", "b")
        .distinct()
    )


def _keys(
    token_sets: DataFrame, min_overlap: Column, signature_length: int
) -> DataFrame:
    """Generate each set's signatures, each with an upper bound on the overlap if it is the first one shared."""
    size = F.col("size")
    num_classes = F.col("classes")
    position = F.col("position")
    prefix_extension = (signature_length - 1) * num_classes
    # Pad all sets with the same sentinel tokens, to complete a signature when the required overlap is shorter.
    padded_tokens = F.concat("tokens", F.lit(list(range(signature_length - 1))))
    signatures = (
        token_sets.withColumn("classes", F.pow(2, "tier").cast("int"))
        .withColumn(
            "choices",
            F.slice(
                padded_tokens,
                1,
                (size - min_overlap + prefix_extension + 1).cast("int"),
            ),
        )
        .select("*", F.posexplode("choices").alias("position", "last"))
    )
    preceding_tokens = F.slice("choices", 1, position)
    same_class_tokens = F.filter(
        preceding_tokens,
        lambda token: F.pmod(token, num_classes) == F.pmod("last", num_classes),
    )
    signatures = signatures.withColumns(
        {
            "key": F.xxhash64(num_classes, "last"),
            "most": size - position + prefix_extension,
            "choices": same_class_tokens,
        }
    )
    for _ in range(signature_length - 1):
        exploded_df = signatures.drop("position", "token").select(
            "*", F.posexplode("choices").alias("position", "token")
        )
        signatures = exploded_df.withColumns(
            {"key": F.xxhash64("key", "token"), "choices": preceding_tokens}
        )
    return signatures.select("key", "item", size, "bits", "most")


def _size_tier(size: Column) -> Column:
    return F.greatest(F.ceil(F.log2(size / TOKENS_PER_CLASS)), F.lit(0))


def _ceil_fraction(amount: Column, fraction: Fraction) -> Column:
    return integer_divide(
        amount * fraction.numerator + fraction.denominator - 1, fraction.denominator
    )
