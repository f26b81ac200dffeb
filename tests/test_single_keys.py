"""Test that streams and initial warehouse loads deduplicate only the keys that have multiple versions."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.schemas import FACT_SALES, STAGED_SALES
from tallyhouse.sources.store import Store
from tallyhouse.streaming.keys import get_first_seen_rows, with_key_history
from tallyhouse.warehouse import staging
from tallyhouse.warehouse.loading import load_fact_sales
from tests.helpers import (
    NO_BROADCAST_CONF,
    create_df,
    settings,
    count_shuffled_rows,
    collect_sorted_tuples,
)

NUM_KEYS = 5000


def test_unique_keys_are_not_reshuffled(spark):
    events = create_df(
        spark,
        "key string, seq long",
        [(f"K{n}", n) for n in range(NUM_KEYS)] + [("K1", -1), ("K2", -2)],
    )
    # The K2 row with the lowest sequence number arrived in an earlier batch.
    batch = (
        with_key_history(events, "key", "seq")
        .filter("seq IS DISTINCT FROM -2")
        .localCheckpoint()
    )
    actual = []
    with settings(spark, NO_BROADCAST_CONF):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: actual.extend(
                collect_sorted_tuples(get_first_seen_rows(batch, "key", "seq"))
            ),
        )
    assert actual == sorted(
        [("K0", 0), ("K1", -1), *((f"K{n}", n) for n in range(3, NUM_KEYS))]
    )
    assert shuffled_rows < NUM_KEYS / 10


def test_initial_load_groups_only_sales_with_multiple_versions(
    spark, tmp_path, monkeypatch
):
    sale_ids = [f"S{n}" for n in range(NUM_KEYS)] + ["S1"]
    sale_date = date(2024, 4, 1)
    sale_ts = datetime(2024, 4, 1, 12)
    sales = [
        (n, sale_date, sale_id, "C1", "P1", sale_ts, None, Decimal(n))
        for n, sale_id in enumerate(sale_ids)
    ]
    grouped_row_counts = []
    current_facts = staging.current_facts
    store = Store(spark, tmp_path)
    monkeypatch.setattr(
        staging,
        "current_facts",
        lambda df: grouped_row_counts.append(df.count()) or current_facts(df),
    )
    with settings(spark, NO_BROADCAST_CONF), store.load() as load:
        load_fact_sales(load, create_df(spark, STAGED_SALES, sales))
    assert collect_sorted_tuples(store.read(FACT_SALES), "sale_id", "amount") == sorted(
        dict(zip(sale_ids, range(NUM_KEYS + 1))).items()
    )
    assert grouped_row_counts == [2]
