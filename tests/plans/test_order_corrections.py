"""Tests for upserting corrected order lines and updating the order rollup."""

from datetime import date

import pytest

from evenkeel import settings
from evenkeel.plans.orders import sql as expected
from evenkeel.plans.orders.corrections import CorrectedOrders, order_corrections_load
from evenkeel.reporting import StepFailed
from evenkeel.sources import merged
from evenkeel.sources.deliveries import Delivery
from evenkeel.sources.schemas import ORDERS
from evenkeel.sources.workspace import materialize
from tests.awkward_tables import to_arrow_table
from tests.comparing import assert_same_rows, count_scanned_rows, count_shuffled_rows
from tests.faults import crash_before_commit

STAGED_ORDERS = [
    ("web", "K1", 1, 10.0, "P1", "2025-01-01"),
    ("web", "K1", 2, 20.0, "P1", "2025-01-05"),
    ("app", "K2", 3, 30.0, "P1", "2025-01-02"),
]
CORRECTIONS = [
    ("shop", "K3", 1, 11.0, "P1", "2025-01-07"),
    ("shop", "K3", 1, 11.0, "P1", "2025-01-07"),
    ("shop", "K3", 3, 33.0, "P1", "2025-01-08"),
    ("web", "K1", 2, -1.0, "P1", "2025-01-05"),
]


def delivery(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows, ORDERS))


def make_deliveries(spark, rows_by_batch):
    return [
        Delivery(batch_no, len(rows), delivery(spark, rows))
        for batch_no, rows in rows_by_batch.items()
    ]


def make_one_order_per_customer(spark, num_customers):
    ids = spark.range(1000, 1000 + num_customers)
    orders = ids.selectExpr("'mail'", "'K' || id", "id", "1D", "'P1'", "'2025-01-01'")
    return materialize(orders.toDF(*ORDERS.names), "orders")


def test_rollup_orders_and_quarantine_match_reference_sql(spark, tables, tmp_path):
    rollup = order_corrections_load(spark, tables.folder, str(tmp_path))
    tables.assert_matches(rollup, expected.CORRECTED_ROLLUP)
    store = CorrectedOrders(spark, str(tmp_path))
    tables.assert_matches(store.orders(), expected.CURRENT_ORDERS)
    tables.assert_matches(
        store.quarantine().drop("faults"), expected.INVALID_DELIVERED_ORDERS
    )


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_batch_is_applied_exactly_once_after_crash_at_any_commit(
    spark, tmp_path, commit
):
    CorrectedOrders(spark, str(tmp_path)).apply(delivery(spark, STAGED_ORDERS))
    batch = delivery(spark, CORRECTIONS)
    with crash_before_commit(commit), pytest.raises(StepFailed):
        CorrectedOrders(spark, str(tmp_path)).apply(batch, 2)
    store = CorrectedOrders(spark, str(tmp_path))
    store.apply(batch, 2)
    assert not store.apply(batch, 2)
    assert_same_rows(
        store.rollup(),
        [
            ("web", "K1", "P1", 20.0, 1, 20.0, date(2025, 1, 5)),
            ("shop", "K3", "P1", 44.0, 2, 22.0, date(2025, 1, 7)),
        ],
    )
    assert_same_rows(
        store.orders().select("batch_no", "order_id"), [(None, 2), (2, 1), (2, 3)]
    )
    assert_same_rows(store.quarantine(), [(2, *CORRECTIONS[-1], ["bad_amount"])])


def test_rejects_out_of_order_batch(spark, tmp_path):
    store = CorrectedOrders(spark, str(tmp_path))
    store.apply(delivery(spark, STAGED_ORDERS), 10)
    with pytest.raises(ValueError, match="later delivery 10"):
        store.apply(delivery(spark, CORRECTIONS), 9)


def test_stored_orders_are_shuffled_only_for_deduplication(spark, tmp_path):
    orders = spark.range(20_000).selectExpr(
        "'web'", "'K' || id", "id", "1D", "'P'", "'2025-01-01'"
    )
    orders = materialize(orders.toDF(*ORDERS.names), "orders")
    batch = orders.filter("order_id < 200").withColumn("amount", orders.amount * 3)
    store = CorrectedOrders(spark, str(tmp_path))
    conf_overrides = {
        settings.BROADCAST_ROWS.key: 100,
        settings.ROWS_PER_BUCKET.key: 15_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings.overridden(spark, conf_overrides):
        assert count_shuffled_rows(spark, lambda: store.apply(orders)) < 25_000
        assert count_shuffled_rows(spark, lambda: store.apply(batch, 1)) < 10_000
        assert count_shuffled_rows(spark, store.compact) < 5_000
    assert_same_rows(
        store.rollup().groupBy("total_amount").count(), [(1.0, 19_800), (3.0, 200)]
    )


def test_batches_share_single_lookup_of_stored_orders(spark, tmp_path):
    store = CorrectedOrders(spark, str(tmp_path))
    store.apply(make_one_order_per_customer(spark, 20_000))
    updates = {i: [("app", "K1", 1000 + i, 2.0, "P1", "2025-01-02")] for i in (1, 2, 3)}
    assert (
        count_scanned_rows(
            spark, lambda: store.apply_all(make_deliveries(spark, updates))
        )
        < 45_000
    )
    assert_same_rows(
        store.rollup().groupBy("total_amount").count(), [(1.0, 19_997), (6.0, 1)]
    )


@pytest.mark.parametrize("most_pending", [20, 1], ids=["kept", "rewritten"])
def test_apply_all_handles_rollup_key_changes_and_invalid_rows_after_crash(
    spark, tmp_path, monkeypatch, most_pending
):
    monkeypatch.setattr(merged, "_MOST_PENDING_BATCHES", most_pending)
    duplicate_rows = [("shop", "K3", 4, 5.0, "P1", "2025-01-09")] * 2
    invalid_rows = [(None,) * 6, ("web", None, 2, 9.0, "P1", "2025-01-05")]
    first_batch, *later_batches = make_deliveries(
        spark,
        {
            1: [("app", "K2", 4, 1e18, "P1", "2024-12-01")],
            2: invalid_rows,
            3: duplicate_rows,
            4: [("shop", "K3", 1, 11.0, "P1", "2025-01-07")],
            5: [],
        },
    )
    store = CorrectedOrders(spark, str(tmp_path))
    store.apply(
        delivery(spark, STAGED_ORDERS).union(make_one_order_per_customer(spark, 100))
    )
    store.apply_all([first_batch])
    with crash_before_commit(3), pytest.raises(StepFailed):
        store.apply_all(later_batches)
    store.apply_all([first_batch, *later_batches])
    assert_same_rows(
        store.rollup().filter("partition_key != 'mail'"),
        [
            ("web", "K1", "P1", 20.0, 1, 20.0, date(2025, 1, 5)),
            ("app", "K2", "P1", 30.0, 1, 30.0, date(2025, 1, 2)),
            ("shop", "K3", "P1", 16.0, 2, 8.0, date(2025, 1, 7)),
        ],
    )
    assert store.orders().count() == 104
    assert_same_rows(
        store.quarantine().drop("faults"), [(2, *row) for row in invalid_rows]
    )
