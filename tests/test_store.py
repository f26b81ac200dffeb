"""Tests for atomic table publishing and the shared scratch directory for intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from tallyhouse.schemas import Table
from tallyhouse.sources import store as store_module
from tallyhouse.sources.store import Store
from tests.helpers import create_df, count_shuffled_rows, collect_sorted_tuples

ITEMS_TABLE = Table(
    "items",
    {"id": "bigint", "key": "string", "note": "string"},
    ("key",),
    "id",
    required=("note",),
)
INITIAL_ROWS = [(1, "a", "first"), (2, "b", "first")]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    with store.load() as load:
        load.replace(ITEMS_TABLE, create_df(spark, ITEMS_TABLE, INITIAL_ROWS))
    return store


def test_unwritten_table_is_empty_and_ensure_preserves_existing_rows(store):
    other_table = Table("other", {"day": "date"})
    assert (
        store.read(other_table).dtypes == [("day", "date")]
        and store.read(other_table).isEmpty()
    )
    with pytest.raises(KeyError):
        store.read("other")
    with store.load() as load:
        load.ensure(other_table)
        load.ensure(ITEMS_TABLE)
    assert collect_sorted_tuples(store.snapshot().row_counts()) == [
        ("items", 2),
        ("other", 0),
    ]


def test_failed_load_publishes_no_tables(spark, store):
    with pytest.raises(ZeroDivisionError), store.load() as load:
        load.replace(ITEMS_TABLE, create_df(spark, ITEMS_TABLE, []))
        load.ensure(Table("other", {"day": "date"}))
        raise ZeroDivisionError
    assert (
        store.snapshot().table_names == ["items"]
        and collect_sorted_tuples(store.read(ITEMS_TABLE)) == INITIAL_ROWS
    )


@pytest.mark.parametrize(
    ("write", "rows", "rule"),
    [
        ("replace", [(1, "x", None)], "not_null.note"),
        ("replace", [(1, "x", ""), (2, "x", "")], "unique.key"),
        ("append", [(3, "a", "")], "unique.key"),
        ("append", [(2, "c", "")], "unique.id"),
        ("upsert", [(2, "a", "")], "unique.id"),
        ("upsert", [(3, "a", "")], "unique.key"),
        ("upsert", [(3, None, "")], "not_null.key"),
    ],
)
def test_constraint_violation_aborts_load(spark, store, write, rows, rule):
    with pytest.raises(ConstraintViolation, match=rule), store.load() as load:
        getattr(load, write)(ITEMS_TABLE, create_df(spark, ITEMS_TABLE, rows))
    assert store.snapshot().version == 1


@pytest.mark.parametrize("large", [False, True])
def test_upserts_apply_in_order(request, spark, store, monkeypatch, large):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    initial_snapshot = store.snapshot()
    batches = (
        [(1, "a", "second"), (3, "c", "new")],
        [(1, "a", "gone"), (2, "b", "gone")],
        [(2, "b", "back")],
    )
    for rows in (*batches, []):
        with store.load() as load:
            load.upsert(
                ITEMS_TABLE,
                create_df(spark, ITEMS_TABLE, rows),
                F.col("note") == "new",
                F.col("note") == "gone",
            )
    assert collect_sorted_tuples(store.read(ITEMS_TABLE)) == [
        (2, "b", "back"),
        (3, "c", "new"),
    ]
    assert store.snapshot().version == 5
    assert (
        collect_sorted_tuples(initial_snapshot.read(ITEMS_TABLE))
        == collect_sorted_tuples(store.snapshot(1).read(ITEMS_TABLE))
        == INITIAL_ROWS
    )


def test_upsert_preserves_existing_data_files(spark, store):
    stored_files = set(store.read(ITEMS_TABLE).inputFiles())
    with store.load() as load:
        load.upsert(ITEMS_TABLE, create_df(spark, ITEMS_TABLE, [(1, "a", "second")]))
    assert stored_files < set(store.read(ITEMS_TABLE).inputFiles())


def test_small_appends_are_compacted_without_rewriting_base_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    base_files = set(store.read(ITEMS_TABLE).inputFiles())
    appended_rows = [(key, str(key), "") for key in range(3, 8)]
    with store.load() as load:
        for row in appended_rows:
            load.append(ITEMS_TABLE, create_df(spark, ITEMS_TABLE, [row]))
    stored_files = set(store.read(ITEMS_TABLE).inputFiles())
    assert (
        base_files < stored_files
        and len({Path(file).parent for file in stored_files}) == 3
    )
    assert (
        collect_sorted_tuples(store.read(ITEMS_TABLE)) == INITIAL_ROWS + appended_rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_scan_and_key_lookup_with_large_change_log_shuffle_only_changed_rows(
    spark, store
):
    def create_items_df(count, note):
        return spark.range(count).select(
            "id", F.col("id").cast("string").alias("key"), F.lit(note).alias("note")
        )

    with store.load() as load:
        load.replace(ITEMS_TABLE, create_items_df(20_000, "old"))
        load.upsert(ITEMS_TABLE, create_items_df(200, "new"))
    items_df, results = store.read(ITEMS_TABLE), []
    lookup_dfs = (
        prefilter_by_keys(items_df, create_items_df(5, ""), [column]).filter("id < 5")
        for column in ("key", "id")
    )
    for df in (items_df, *lookup_dfs):
        summary_df = df.agg(
            F.max("id"), F.count_if(F.col("note") == "new"), F.count("*")
        )
        assert (
            count_shuffled_rows(
                spark, lambda: results.extend(collect_sorted_tuples(summary_df))
            )
            < 1000
        )
    assert results == [(19_999, 200, 20_000), (4, 5, 5), (4, 5, 5)]


def test_change_log_compaction_drops_superseded_versions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    with store.load() as load:
        for version in "wxyz":
            load.upsert(ITEMS_TABLE, create_df(spark, ITEMS_TABLE, [(1, "a", version)]))
    on_disk_df = spark.read.schema(ITEMS_TABLE.ddl).parquet(
        *store.read(ITEMS_TABLE).inputFiles()
    )
    assert collect_sorted_tuples(on_disk_df) == [
        INITIAL_ROWS[0],
        (1, "a", "z"),
        INITIAL_ROWS[1],
    ]


def test_load_fails_on_concurrent_commit_conflict(spark, store):
    with pytest.raises(FileExistsError), store.load() as stale_load:
        stale_load.replace(ITEMS_TABLE, create_df(spark, ITEMS_TABLE, []))
        store.publish({"other": spark.range(1)})
    assert collect_sorted_tuples(store.read(ITEMS_TABLE)) == INITIAL_ROWS


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_df = materialize(session.range(3))
    with scratch_scope(session):
        run_concurrently(session, lambda: materialize(session.range(5)))
        assert len(list(Path(tmp_path, "tallyhouse").iterdir())) == 2
    assert (
        len(list(Path(tmp_path, "tallyhouse").iterdir())) == 1
        and unscoped_df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
