"""Compare Spark results with DuckDB reference SQL run on the same Parquet tables."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.runtime.scratch import scratch_scope
from tests.helpers import get_physical_plan

_SLOW_PLAN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, reference_sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match, including row order if the SQL ends with an ORDER BY clause."""
    with connect_duckdb(data_dir) as connection:
        schema = connection.execute(f"DESCRIBE {reference_sql}").fetchall()
        expected = connection.execute(reference_sql).fetchall()
    assert result.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in schema
    ]
    actual = [tuple(row) for row in result.collect()]
    if "\nORDER BY" not in reference_sql.rsplit("\nFROM", 1)[
        -1
    ] or reference_sql.endswith(")"):
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def compare_selected_queries(
    request, spark, data_dir: str, sql_by_query: dict
) -> dict[object, Future]:
    """Compare the selected tests' queries with their SQL, concurrently because one query leaves most cores idle.

    The physical plan of every intermediate Parquet write is also checked for operators that would not scale.
    """
    selected = {
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    write_parquet = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        write_parquet(writer, *args, **kwargs)

    def compare(query):
        with scratch_scope(spark):
            result = query(spark, data_dir)
            assert_scalable_plan(result)
            assert_matches_sql(result, sql_by_query[query], data_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        return {
            query: pool.submit(compare, query)
            for query in sql_by_query
            if query in selected
        }


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins, or Python or pandas UDFs."""
    plan = get_physical_plan(df)
    assert not [operator for operator in _SLOW_PLAN_OPERATORS if operator in plan], plan


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11)
    return ours == theirs


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.9g}" if isinstance(value, float) else repr(value) for value in row
    ]
