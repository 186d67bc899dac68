"""Tests for point-in-time joins of orders to the customer and product dimensions."""

from datetime import date

import pytest

from evenkeel.operators.records import point_in_time_join
from evenkeel.plans.orders.facts import order_fact_load
from evenkeel.plans.orders.sql import ORDER_FACTS
from tests.comparing import assert_same_rows, get_physical_plan


def test_fact_load_matches_reference_sql_and_fails_if_output_exists(
    spark, tables, tmp_path
):
    tables.assert_matches(
        order_fact_load(spark, tables.folder, str(tmp_path)), ORDER_FACTS
    )
    with pytest.raises(FileExistsError):
        order_fact_load(spark, tables.folder, str(tmp_path))


@pytest.mark.usefixtures("as_if_large")
def test_point_in_time_join_salts_hot_key_and_treats_valid_from_as_inclusive(spark):
    history = spark.createDataFrame(
        [("K1", date(2025, 1, 10), 1), ("K1", date(2025, 1, 20), 2)],
        "id string, valid_from date, version int",
    )
    version_by_day = {9: None, 10: 1, 19: 1, 20: 2, 31: 2}
    expected = [
        ("K1", date(2025, 1, day), version) for day, version in version_by_day.items()
    ] * 20
    expected += [
        ("K1", None, None),
        ("K2", date(2025, 1, 20), None),
        (None, date(2025, 1, 20), None),
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "id string, day date")
    joined = point_in_time_join(df, history, "id", "day")
    assert "salt" in get_physical_plan(joined)
    assert_same_rows(joined, expected)
