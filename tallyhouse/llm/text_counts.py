"""Exact per-document text counts, implemented as native row-level expressions that require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.documents import WORD, let

# Character classes counted by regex. Letters in uncased scripts count as lowercase.
_LOWERCASE_OR_UNCASED_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARE_CHARACTER_CLASSES = {
    "breaks": r"\x09-\x0D",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "stops": r".,;:。、，।",
    "exclamations": r"!?¡¿",
    "symbols": r"#*$%&|<>",
}
CHARACTER_CLASSES = ("small_letters", "spaces", *_RARE_CHARACTER_CLASSES, "others")


def character_counts(text: Column) -> Column:
    """Return an array with the code point count for each of ``CHARACTER_CLASSES``."""

    # Lowercase letters and spaces make up most of a text, so strip them before counting the other classes.
    def count_classes(remainder: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        rare_counts = [
            F.length(F.regexp_replace(remainder, f"[^{chars}]+", ""))
            for chars in _RARE_CHARACTER_CLASSES.values()
        ]
        return let(
            F.array(n_spaces, *rare_counts),
            lambda counts: add_derived_counts(counts, F.length(remainder)),
        )

    def add_derived_counts(counts: Column, n_remaining: Column) -> Column:
        n_others = n_remaining - sum(
            counts[index + 1] for index in range(len(_RARE_CHARACTER_CLASSES))
        )
        return F.concat(
            F.array(F.length(text) - n_remaining - counts[0]), counts, F.array(n_others)
        )

    return let(
        F.regexp_replace(text, f"[ {_LOWERCASE_OR_UNCASED_LETTERS}]+", ""),
        count_classes,
    ).cast("array<bigint>")


def word_counts(words: Column, targets: Column) -> Column:
    """Return an array with the number of occurrences of each word in ``targets``."""

    def count_targets(max_length: Column) -> Column:
        candidates = F.filter(words, lambda word: F.octet_length(word) <= max_length)
        return let(
            candidates,
            lambda arr: F.transform(
                targets, lambda x: F.size(arr) - F.size(F.array_remove(arr, x))
            ),
        )

    return let(
        F.array_max(F.transform(targets, lambda word: F.octet_length(word))),
        count_targets,
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "bigint"
    )


def count_repeated_ngram_words(words: Column, width: int = 3) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once in the text.

    N-grams are first sorted as integers, with a hash in the high bits and the position in the low bits. Only those
    with a duplicate hash are re-sorted by text, so the count is exact and O(n log n) even for fully repetitive input.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(width)]

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND((1 << 31) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - width)
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31).bitwiseOR(start),
    )
    candidates = _filter_duplicates(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 31)
    )
    repeated = _filter_duplicates(
        F.transform(candidates, resolve_ngram), lambda entry: entry["run"]
    )
    covered = F.flatten(
        F.transform(
            repeated, lambda entry: F.array(*(entry["start"] + n for n in range(width)))
        )
    )
    return (
        F.when(F.size(words) > width, F.size(F.array_distinct(covered)))
        .otherwise(0)
        .cast("bigint")
    )


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. The key must be a prefix of the items' sort key."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), select_duplicates)
