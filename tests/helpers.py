"""Test helpers for building small DataFrames and inspecting results."""

import csv
import uuid
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators import joins
from tallyhouse.schemas import Table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_df(spark, schema, rows):
    """Build a DataFrame from tuples, using a ``Table`` or a DDL string as the schema."""
    struct = StructType.fromDDL(schema.ddl if isinstance(schema, Table) else schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def feed(spark, table, rows):
    """Build a raw feed DataFrame, prefixing the rows with non-consecutive row numbers."""
    return create_df(
        spark, table, [(10 * index + 5, *row) for index, row in enumerate(rows)]
    )


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_csv(path, header, rows):
    """Write a CSV file with a header and Excel-style quoting, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records written."""
    return sum(collect_stage_metrics(spark, action, "shuffleWriteRecords"))


def collect_stage_metrics(spark, action, metric):
    """Run ``action`` and return the value of ``metric``, such as ``outputBytes``, for each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [getattr(status_store.lastStageAttempt(stage), metric)() for stage in stages]


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark):
    """Force the large-table code paths on small data: no broadcast joins, salted keys and multiple range partitions."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr(joins, "ROWS_PER_SALT", 5)
        patch.setattr(joins, "TILE_SIDE", 4)
        yield


def find_connected_components(edges):
    """Return the connected components by merging overlapping node collections with brute force."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if component.intersection(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
