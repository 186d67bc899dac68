"""Tests for the product and customer feeds. All records are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from evenkeel.operators.dimensions import Type1Dimension, Type2Dimension
from evenkeel.plans.feeds import customers, products
from evenkeel.plans.feeds import sql as expected
from evenkeel.plans.feeds.maintenance import apply_deliveries
from evenkeel.reporting import StepFailed
from evenkeel.sources.merged import MergedTable
from evenkeel.sources.schemas import TABLES
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_table, table_path
from tests.comparing import assert_same_rows, parametrize_queries, get_file_mtimes
from tests.faults import SimulatedCrash, crash_before_commit

JANUARY_DATES = [None, *(date(2025, 1, day) for day in range(1, 8))]
RECORD_SCHEMA = (
    "record_id long, delivered_on date, id string, price int, track_changes string"
)
HISTORY = Type2Dimension("id", ("price",))


@parametrize_queries(
    (products.product_control_totals, expected.CONTROL_TOTALS),
    (products.product_delivery_changes, expected.CHANGES_PER_DELIVERY),
    (products.product_key_conflicts, expected.KEY_CONFLICTS),
    (products.product_upsert, expected.LATEST_PRODUCTS),
    (products.product_change_history, expected.PRODUCT_VERSIONS),
    (customers.customer_upsert, expected.LATEST_CUSTOMERS),
    (customers.customer_change_history, expected.CUSTOMER_VERSIONS),
    (customers.customer_duplicate_clusters, expected.DUPLICATE_CLUSTERS),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


@pytest.fixture
def price_changes(spark):
    return spark.createDataFrame(
        [
            (1, JANUARY_DATES[1], "A", 10, "N"),
            (2, JANUARY_DATES[2], "A", 11, "N"),
            (3, JANUARY_DATES[3], "A", 11, "Y"),
            (5, JANUARY_DATES[4], "A", None, "Y"),
            (4, JANUARY_DATES[4], "A", 99, "Y"),
            (6, JANUARY_DATES[5], "A", 12, "y"),
        ],
        RECORD_SCHEMA,
    )


def test_only_tracked_changes_create_scd2_versions(price_changes, tmp_path):
    assert_same_rows(
        apply_deliveries(price_changes, HISTORY, str(tmp_path)),
        [
            ("A", 1, JANUARY_DATES[1], JANUARY_DATES[4], False, 11),
            ("A", 2, JANUARY_DATES[4], None, True, 12),
        ],
    )


@pytest.mark.parametrize(
    "dimension, sql",
    [
        (products.PRODUCT_TABLE, expected.LATEST_PRODUCTS),
        (products.PRODUCT_HISTORY, expected.PRODUCT_VERSIONS),
    ],
    ids=["current", "history"],
)
def test_incremental_loads_match_full_load(spark, awkward, tmp_path, dimension, sql):
    feed_df = products.clean_product_feed(
        read_table(spark, awkward.folder, "product_feed")
    )
    for (day,) in awkward.rows(
        "SELECT DISTINCT delivered_on FROM product_feed ORDER BY 1"
    ):
        apply_deliveries(
            feed_df.filter(col("delivered_on") <= day), dimension, str(tmp_path)
        )
    mtimes_before = get_file_mtimes(tmp_path)
    awkward.assert_matches(apply_deliveries(feed_df, dimension, str(tmp_path)), sql)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_committed_deliveries_remain_readable_after_failure(
    spark, price_changes, tmp_path
):
    with crash_before_commit(number=5), pytest.raises(StepFailed) as exc_info:
        apply_deliveries(price_changes, HISTORY, str(tmp_path))
    assert isinstance(exc_info.value.__cause__, SimulatedCrash)
    table = MergedTable(SnapshotTable(spark, str(tmp_path)), ("id",), HISTORY.resolve)
    assert_same_rows(table.read().select("version", "price"), [(1, 11), (2, None)])
    resumed = apply_deliveries(price_changes, HISTORY, str(tmp_path))
    assert_same_rows(resumed.select("version", "price"), [(1, 11), (2, 12)])


def test_late_delivery_is_accepted_by_scd1_and_rejected_by_scd2(
    price_changes, tmp_path
):
    scd1 = Type1Dimension("id", ("price",))
    latest_df = price_changes.filter("record_id = 6")
    apply_deliveries(latest_df, scd1, str(tmp_path / "current"))
    apply_deliveries(latest_df, HISTORY, str(tmp_path / "history"))
    assert_same_rows(
        apply_deliveries(price_changes, scd1, str(tmp_path / "current")),
        [("A", 12, JANUARY_DATES[1], JANUARY_DATES[5])],
    )
    with pytest.raises(StepFailed, match="later delivery"):
        apply_deliveries(price_changes, HISTORY, str(tmp_path / "history"))


def test_merges_new_file_for_already_loaded_date(spark, tmp_path):
    day = JANUARY_DATES[1]
    scd1 = Type1Dimension("id", ("price",))
    feed = [(1, day, "A", 10, "Y"), (2, day, "B", 20, "Y"), (3, day, "A", 9, "Y")]

    def load(dimension, records):
        path = f"{tmp_path}/{type(dimension).__name__}"
        return apply_deliveries(
            spark.createDataFrame(records, RECORD_SCHEMA), dimension, path
        )

    for dimension in (scd1, HISTORY):
        load(dimension, feed[:1])
        assert_same_rows(
            load(dimension, feed[:2]).select("id", "price"), [("A", 10), ("B", 20)]
        )
    assert_same_rows(load(scd1, feed[2:]), [("A", 9, day, day), ("B", 20, day, day)])
    with pytest.raises(StepFailed, match="A was applied for this day already"):
        load(HISTORY, feed)
    with pytest.raises(ValueError, match="differ from those applied"):
        load(scd1, [(0, day, "C", 30, "Y"), *feed])


def test_new_customer_version_requires_exact_flag_match(spark, tmp_path):
    flags = ["Y", "Y ", " Y", "y"]
    records = [
        dict(
            record_id=10 * day + index,
            delivered_on=JANUARY_DATES[day],
            city=f"town {day}",
        )
        | dict(customer_id=flag, track_changes=flag)
        for day in (1, 2)
        for index, flag in enumerate(flags)
    ]
    feed_df = spark.createDataFrame(records, TABLES["customer_feed"])
    feed_df.write.parquet(table_path(str(tmp_path), "customer_feed"))
    history = customers.customer_change_history(spark, str(tmp_path))
    assert_same_rows(
        history.select("customer_id", "version", "city"),
        [
            ("Y", 1, "town 1"),
            ("Y", 2, "town 2"),
            *((flag, 1, "town 2") for flag in flags[1:]),
        ],
    )
