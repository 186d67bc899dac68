"""Tests that sliced windows match Spark's built-in window functions and bound task size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    cume_dist,
    dense_rank,
    first,
    isnotnull,
    lag,
    lead,
    ntile,
    percent_rank,
    rank,
    row_number,
    size,
)

from evenkeel.functions.ordering import asc, desc, to_sort_keys
from evenkeel.operators import measures, windows
from evenkeel.operators.slicing import HOT_GROUP, SLICE, slice_hot_groups
from evenkeel.operators.window_frame import END, START
from evenkeel.settings import overridden
from evenkeel.sources.parquet import stored
from tests.comparing import assert_same_rows, partition_rows, get_physical_plan
from tests.faults import inject_task_failures

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 1800


@pytest.fixture
def rows(spark):
    """Return a hot group, a hot null group and many small groups, with frequent ties on value 7."""
    return spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN null ELSE concat('k', id % 50) END AS key",
        """CASE pmod(hash(id), 16) WHEN 0 THEN null WHEN 1 THEN double('NaN') WHEN 2 THEN -0.0D
            WHEN 3 THEN 0.0D WHEN 4 THEN double('inf')
            ELSE if(id % 4 = 0, 7, pmod(hash(id, 1), 300) / 4) END AS value""",
        "nullif(repeat('é', int(id % 3)) || pmod(hash(id, 2), 12), '3') AS text",
        "nullif(pmod(hash(id, 3), 9), 0) AS units",
        "1 AS constant",
    )


def build_window_cases(value_spec, row_spec):
    return {
        "row_number": (windows.row_number(), row_number().over(row_spec)),
        "rank": (windows.rank(), rank().over(value_spec)),
        "dense_rank": (windows.dense_rank(), dense_rank().over(value_spec)),
        "percent_rank": (windows.percent_rank(), percent_rank().over(value_spec)),
        "cume_dist": (windows.cume_dist(), cume_dist().over(value_spec)),
        "ntile": (windows.ntile(17), ntile(17).over(row_spec)),
        "sum": (windows.running_sum("units"), F.sum("units").over(value_spec)),
        "count": (windows.running_count("units"), count("units").over(value_spec)),
        "min": (windows.running_min("units"), F.min("units").over(value_spec)),
        "max": (windows.running_max("units"), F.max("units").over(value_spec)),
        "mean": (windows.running_mean("units"), avg("units").over(value_spec)),
        "all": (
            windows.group_sum("units"),
            F.sum("units").over(row_spec.rowsBetween(START, END)),
        ),
        "first": (windows.first_value("units"), first("units").over(row_spec)),
        "lag": (windows.lag("units"), lag("units").over(row_spec)),
        "lead": (windows.lead("units"), lead("units").over(row_spec)),
        "lag_3": (windows.lag("units", 3), lag("units", 3).over(row_spec)),
        "lead_150": (windows.lead("units", 150), lead("units", 150).over(row_spec)),
    }


@pytest.mark.parametrize(
    "partition_by, order_by, tie_break, split",
    [
        (["key"], ["value"], ["id"], True),
        (["key"], [desc("value")], [], True),
        (
            ["key"],
            [desc("text", nulls_last=False), asc("value", nulls_last=True)],
            [],
            True,
        ),
        (["key", "constant"], ["constant"], [desc("id")], True),
        (["key"], ["constant"], [], True),
        ([], [desc("units"), "text"], [], True),
        (["key"], ["value"], ["id"], False),
    ],
    ids=[
        "ascending",
        "descending",
        "text",
        "all peers",
        "copies",
        "one group",
        "unsplit",
    ],
)
def test_window_functions_match_spark_builtins(
    rows, partition_by, order_by, tie_break, split
):
    sort_keys = to_sort_keys(order_by)
    tie_keys = to_sort_keys([*tie_break, "units"])
    rows = rows.select(
        *dict.fromkeys([*partition_by, *(key.name for key in sort_keys + tie_keys)])
    )
    window_spec = Window.partitionBy(*partition_by)
    value_spec = window_spec.orderBy(*(key.sort_column() for key in sort_keys))
    row_spec = window_spec.orderBy(*(key.sort_column() for key in sort_keys + tie_keys))
    cases = build_window_cases(value_spec, row_spec)
    calculations = {name: calculation for name, (calculation, _) in cases.items()}
    assert_same_rows(
        windows.with_windows(
            rows,
            partition_by,
            order_by,
            calculations,
            tie_break=tie_break,
            split_hot_groups=split,
        ),
        rows.withColumns(
            {name: builtin_expr for name, (_, builtin_expr) in cases.items()}
        ),
    )


@pytest.mark.parametrize("order", ["id", "value", "constant"])
def test_slice_size_is_bounded_even_with_duplicates(rows, order):
    sliced = slice_hot_groups(rows.select("key", order), ["key"], [asc(order)], [])
    assert (
        max(row["count"] for row in sliced.groupBy(SLICE).count().collect())
        < NUM_ROWS / 8
    )
    assert {row.key for row in sliced.filter(isnotnull(HOT_GROUP)).collect()} == {
        "hot",
        None,
    }


def test_hot_group_is_distributed_across_tasks(spark, rows):
    with overridden(spark, {"spark.sql.shuffle.partitions": 32}):
        ranked = windows.with_windows(rows, ["key"], ["id"], {"rank": windows.rank()})
        assert max(partition_rows(ranked)) < NUM_ROWS / 8


@pytest.mark.parametrize("partition_by", [["key"], []])
def test_results_are_exact_with_thousands_of_shuffle_partitions(spark, partition_by):
    df = spark.range(60_000).selectExpr(
        "id % 2 AS key", "pmod(hash(id), 20000) AS value", "id"
    )
    calculations = {"rank": windows.rank(), "sum": windows.running_sum("id")}
    with overridden(spark, {"spark.sql.shuffle.partitions": 2_000}):
        sliced = slice_hot_groups(df, partition_by, [asc("value")], [])
        result = windows.with_windows(df, partition_by, ["value"], calculations)
    assert sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 60_000 / 2_000
    value_spec = Window.partitionBy(*partition_by).orderBy("value")
    assert_same_rows(
        result, df.select("*", rank().over(value_spec), F.sum("id").over(value_spec))
    )


def test_row_numbers_are_consecutive_after_task_retries(rows):
    duplicates = inject_task_failures(rows.select("constant"))
    numbered = windows.with_windows(
        duplicates, [], ["constant"], {"n": windows.row_number()}
    )
    assert sorted(row.n for row in numbered.collect()) == list(range(1, NUM_ROWS + 1))


def test_duplicate_parquet_rows_are_numbered_without_rematerializing(
    spark, rows, tmp_path
):
    duplicates = stored(rows.select("constant"), f"{tmp_path}/copies")
    calculations = {"n": windows.row_number()}
    numbered = windows.with_windows(
        duplicates, [], ["constant"], calculations, from_parquet=True
    )
    assert set(numbered.inputFiles()) == set(duplicates.inputFiles())
    assert sorted(row.n for row in numbered.collect()) == list(range(1, NUM_ROWS + 1))
    assert max(partition_rows(numbered)) < NUM_ROWS / 4


def test_uniform_groups_use_single_shuffle_without_join(rows):
    rows = rows.withColumn("key", col("id") % 600)
    plan = get_physical_plan(
        windows.with_windows(rows, ["key"], ["value"], {"rank": windows.rank()})
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_group_measures_match_unbounded_window(rows):
    aggs = {"total": measures.total("units"), "kinds": count_distinct("units")}
    window = Window.partitionBy("key")
    assert_same_rows(
        windows.with_group_measures(rows, ["key"], aggs),
        rows.select(
            "*", F.sum("units").over(window), size(collect_set("units").over(window))
        ),
    )


def test_rejects_unsupported_functions_and_invalid_arguments(rows):
    with pytest.raises(TypeError, match="cannot be split"):
        windows.with_windows(rows, ["key"], ["id"], {"rank": rank()})
    with pytest.raises(ValueError, match="needs an order"):
        windows.with_windows(rows, ["key"], [], {"rank": windows.rank()})
    with pytest.raises(ValueError, match="offset"):
        windows.lag("units", 0)
    with pytest.raises(ValueError, match="tiles"):
        windows.ntile(0)
