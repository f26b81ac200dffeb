"""Checks for integrity constraints that a database would enforce and Parquet does not."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.schemas import Table


class ConstraintViolation(Exception):
    """Raised when rows about to be published violate a table constraint."""


@dataclass(frozen=True)
class Rule:
    """A constraint on one or more table columns. Build one with ``not_null``, ``unique`` or ``foreign_key``."""

    kind: str
    columns: tuple[str, ...]
    parent: str | None = None


def not_null(column: str) -> Rule:
    """Require the column to be non-null. Each null is a violation."""
    return Rule("not_null", (column,))


def unique(*columns: str) -> Rule:
    """Require each combination of non-null values to be unique. Each occurrence after the first is a violation."""
    return Rule("unique", columns)


def foreign_key(column: str, parent: str) -> Rule:
    """Require every non-null value to exist in the column of the same name in the ``parent`` table."""
    return Rule("foreign_key", (column,), parent)


def audit_constraints(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return one row per rule: ``table_name``, ``column_name``, ``rule``, ``checked_rows``, ``violations``."""
    results = []
    for name, table_rules in rules.items():
        column_rules = [rule for rule in table_rules if rule.parent is None]
        if column_rules:
            results.append(_check_columns(name, tables[name], column_rules))
        results += [
            _check_foreign_key(name, tables[name], rule, tables[rule.parent])
            for rule in table_rules
            if rule.parent
        ]
    return reduce(DataFrame.unionByName, results)


def enforce_constraints(
    table: Table,
    incoming: DataFrame,
    existing: DataFrame | None = None,
    replaced: DataFrame | None = None,
) -> None:
    """Raise ``ConstraintViolation`` if ``incoming`` violates a not-null or unique constraint of ``table``.

    ``existing`` is only checked for conflicts with the incoming keys. Rows superseded by a version in
    ``replaced`` with the same natural and surrogate key don't count as conflicts.
    """
    unique_keys = [
        columns
        for columns in table.unique
        if not (table.ids_generated and columns == (table.surrogate,))
    ]
    rules = [
        *map(not_null, (*table.identity, *table.required)),
        *(unique(*columns) for columns in unique_keys),
    ]
    if not rules:
        return
    results = _check_columns(table.name, incoming, rules)
    for columns in unique_keys if existing is not None else ():
        conflicts = prefilter_by_keys(existing, incoming, columns).join(
            incoming, list(columns), "semi"
        )
        if replaced is not None:
            conflicts = conflicts.join(replaced, table.identity, "anti")
        conflict_result = _build_audit_result(
            table.name, unique(*columns), F.count("*"), F.count("*")
        )
        results = results.unionByName(
            conflicts.agg(conflict_result.alias("finding")).select("finding.*")
        )
    failures = results.filter(F.col("violations") > 0).collect()
    if failures:
        details = "; ".join(
            f"{row.rule}({row.column_name}) fails on {row.violations} rows"
            for row in failures
        )
        raise ConstraintViolation(f"{table.name}: {details}")


def _check_columns(table_name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def count_violations(rule: Rule) -> Column:
        non_nulls = F.call_function("count", *map(F.col, rule.columns))
        return (
            F.count("*") - non_nulls
            if rule.kind == "not_null"
            else non_nulls - F.count_distinct(*rule.columns)
        )

    results = F.array(
        *(
            _build_audit_result(table_name, rule, F.count("*"), count_violations(rule))
            for rule in rules
        )
    )
    return df.agg(results.alias("findings")).select(F.inline("findings"))


def _check_foreign_key(
    table_name: str, df: DataFrame, rule: Rule, parent_df: DataFrame
) -> DataFrame:
    (column,) = rule.columns
    parent_keys = parent_df.select(column).distinct().withColumn("known", F.lit(True))
    key_counts = df.groupBy(column).count().join(parent_keys, column, "left")
    orphan_count = F.when(
        F.col(column).isNotNull() & F.col("known").isNull(), F.col("count")
    )
    result = _build_audit_result(table_name, rule, total("count"), total(orphan_count))
    return key_counts.agg(result.alias("finding")).select("finding.*")


def _build_audit_result(
    table_name: str, rule: Rule, checked_rows: Column, violations: Column
) -> Column:
    return F.struct(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(rule.columns)).alias("column_name"),
        F.lit(rule.kind).alias("rule"),
        checked_rows.alias("checked_rows"),
        violations.alias("violations"),
    )
