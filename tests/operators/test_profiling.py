"""Tests for skew profiling and SkewHandler behavior at its thresholds."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    median,
    nth_value,
    rank,
    row_number,
    stddev,
    sum_distinct,
)

from evenkeel.operators import measures, profiling, sketches, windows
from evenkeel.operators.handler import SkewHandler
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def ratio_five(spark):
    """Return 90 rows over 10 keys, with 45 on the null key for a skew ratio of 5."""
    return spark.range(90).selectExpr("if(id < 45, null, id % 9) AS key", "id")


def test_alerts_fire_only_above_thresholds(spark):
    df = spark.range(60).selectExpr(
        "if(id < 30, -1, id % 5) AS three",
        "if(id < 30, -1, id % 19) AS ten",
        "if(id < 33, -1, id % 19) AS eleven",
    )
    alerts = []
    report = profiling.monitor_skew(df, df.columns, lambda *alert: alerts.append(alert))
    assert sorted(alerts) == [("CRITICAL", "eleven", 11), ("WARNING", "ten", 10)]
    assert ("three", 3, "OK") in collect_rows(
        report.select("key_column", "skew_ratio", "level")
    )


def test_composite_keys_with_same_concatenation_do_not_collide(spark):
    df = spark.createDataFrame(
        [("a", "bc"), ("ab", "c"), (None, "a"), ("a", None)], ["x", "y"]
    )
    profile = profiling.skew_profile(df, {"both": ["x", "y"], "first": ["x"]})
    assert_same_rows(profile.select("label", "key_count"), [("both", 4), ("first", 3)])


def test_detects_hot_key_at_end_of_high_cardinality_column(spark):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "if(id < 198000, id, null) AS key"
    )
    [(_, value, estimate)] = collect_rows(sketches.approx_hot_keys(df, ["key"]))
    assert value is None and estimate == pytest.approx(2000, abs=200)


def test_unique_column_is_estimated_as_uniform(spark):
    estimate = sketches.approx_skew(
        spark.range(200_000, numPartitions=4), ["id"]
    ).first()
    assert estimate.estimated_keys == pytest.approx(200_000, rel=0.05)
    assert 1 <= estimate.estimated_max <= 200


@pytest.mark.parametrize("threshold, skewed", [(5, True), (5.01, False)])
def test_aggregation_is_salted_at_or_above_threshold(
    ratio_five, reports, threshold, skewed
):
    kwargs = {"keys": ["key"], "measures": {"mean": measures.mean("id")}}
    result = SkewHandler(threshold).handle(ratio_five, "aggregation", **kwargs)
    assert (result.ratio, result.skewed) == (5, skewed)
    assert get_physical_plan(result.rows).count("Exchange") == (2 if skewed else 1)
    assert ("treating the skew" in reports.text) == skewed
    assert_same_rows(result.rows, ratio_five.groupBy("key").avg("id"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("threshold, skewed", [(5, True), (5.01, False)])
def test_join_is_salted_at_or_above_threshold(spark, ratio_five, threshold, skewed):
    other = spark.range(4).selectExpr("id AS key", "-id AS detail")
    result = SkewHandler(threshold).handle(
        ratio_five, "join", other=other, on=["key"], how="left"
    )
    assert result.skewed == ("salt" in get_physical_plan(result.rows)) == skewed
    assert_same_rows(result.rows, ratio_five.join(other, "key", "left"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("threshold, skewed", [(4.99, True), (5, False)])
def test_window_is_sliced_above_threshold(ratio_five, threshold, skewed):
    kwargs = {
        "partition_by": ["key"],
        "order_by": ["id"],
        "calculation": windows.rank(),
    }
    result = SkewHandler(threshold).handle(ratio_five, "window", **kwargs)
    assert result.skewed == ("slice" in get_physical_plan(result.rows)) == skewed
    window_spec = Window.partitionBy("key").orderBy("id")
    assert_same_rows(result.rows, ratio_five.select("*", rank().over(window_spec)))


def test_unsplittable_builtin_functions_fall_back_with_warning(ratio_five, reports):
    handler = SkewHandler(threshold=2)
    window_spec = Window.partitionBy("key").orderBy("id")
    median_expr = median("id")
    nth_value_expr = nth_value("id", 3)
    grouped = handler.aggregation(ratio_five, ["key"], {"middle": median_expr})
    assert_same_rows(grouped.rows, ratio_five.groupBy("key").agg(median_expr))
    windowed = handler.window(ratio_five, ["key"], ["id"], nth_value_expr)
    assert_same_rows(
        windowed.rows, ratio_five.select("*", nth_value_expr.over(window_spec))
    )
    assert "without salt" in reports.text and "cannot be split" in reports.text
    assert (
        grouped.skewed and windowed.skewed and not (grouped.treated or windowed.treated)
    )
    assert "treating the skew" not in reports.text


def test_mergeable_builtin_aggregates_are_salted(ratio_five):
    functions = [F.sum, count, F.min, F.max, avg, stddev]
    aggs = {function.__name__: function("id") for function in functions}
    aggs["rows"] = count("*").alias("ignored")
    result = SkewHandler().aggregation(ratio_five, ["key"], aggs)
    assert result.treated and "_salt" in get_physical_plan(result.rows)
    assert_same_rows(result.rows, ratio_five.groupBy("key").agg(*aggs.values()))
    for unmergeable in (count_distinct("id"), sum_distinct("id"), median("id") + 1):
        assert (
            not SkewHandler()
            .aggregation(ratio_five, ["key"], {"n": unmergeable})
            .treated
        )


@pytest.mark.usefixtures("as_if_large")
def test_builtin_window_functions_are_sliced(ratio_five):
    window_spec = Window.partitionBy("key").orderBy("id")
    for expr in (rank(), row_number(), F.sum("id"), count("*"), avg("id")):
        result = SkewHandler(threshold=2).window(ratio_five, ["key"], ["id"], expr)
        assert result.treated and "slice" in get_physical_plan(result.rows)
        assert_same_rows(result.rows, ratio_five.select("*", expr.over(window_spec)))


def test_only_highly_skewed_keys_are_dominant(spark, ratio_five):
    assert profiling.find_dominant_keys(ratio_five, "key") == []
    skewed_df = spark.range(100).selectExpr("if(id < 60, null, id) AS key")
    assert profiling.find_dominant_keys(skewed_df, "key") == [None]


@pytest.mark.parametrize("threshold, split_keys", [(5, {None}), (6, set())])
def test_fallback_salts_null_key_only_when_skewed(ratio_five, threshold, split_keys):
    salted_df = SkewHandler(threshold).handle(ratio_five, "export", key="key").rows
    assert {row.key for row in salted_df.collect() if row.salt} == split_keys


def test_compound_aggregate_expressions_are_salted(ratio_five):
    price = col("id").cast("decimal(12,2)")
    aggs = {
        "next": F.sum("id") + 1,
        "spread": F.max("id") - F.min("id"),
        "share": F.round(100 * count_if(col("id") > 3) / count("*"), 1),
        "price": F.sum(price) / count(price),
    }
    df = ratio_five.withColumn("parity", col("id") % 2)
    result = SkewHandler().aggregation(df, ["key"], aggs, also_by=["parity"])
    expected = df.groupBy("key", "parity").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    assert result.treated and "_salt" in get_physical_plan(result.rows)
    assert result.rows.dtypes == expected.dtypes
    assert_same_rows(result.rows, expected)


def test_skewed_window_is_sliced_even_if_it_fits_in_one_task(ratio_five):
    exprs = {"id": F.sum("id"), "highest": F.max("id")}
    result = SkewHandler(threshold=2).windows(ratio_five, ["key"], ["id"], exprs)
    assert result.treated and "slice" in get_physical_plan(result.rows)
    window_spec = Window.partitionBy("key").orderBy("id")
    expected = ratio_five.withColumns(
        {name: expr.over(window_spec) for name, expr in exprs.items()}
    )
    assert_same_rows(result.rows, expected)


def test_one_unsplittable_window_function_disables_slicing_for_all(ratio_five):
    exprs = {"rank": rank(), "third": nth_value("id", 3)}
    result = SkewHandler(threshold=2).windows(ratio_five, ["key"], ["id"], exprs)
    assert result.skewed and not result.treated
    window_spec = Window.partitionBy("key").orderBy("id")
    expected = ratio_five.select(
        "*", *(expr.over(window_spec) for expr in exprs.values())
    )
    assert_same_rows(result.rows, expected)
