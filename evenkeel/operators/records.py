"""Select records per key: the latest, the top N, or the one effective on a given date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
)

from evenkeel.functions.ordering import SortKey
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.sizing import materialize_with_size


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``order_by``, plus any named aggregates over all its rows.

    An aggregate with the same name as a column replaces it. Using an aggregation instead of a
    window reduces hot keys before the shuffle. Select only the required columns first.
    """
    agg_columns = df.groupBy(*keys).agg(lit(0), *aggregates).columns
    value_columns = [name for name in df.columns if name not in agg_columns]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    result = (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )
    return result.select(
        *df.columns, *(name for name in result.columns if name not in df.columns)
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    limit: int,
    position: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in column ``position``.

    Spark pushes limits of up to 1000 down to each task, so hot groups are truncated before the
    shuffle.
    """
    window = Window.partitionBy(*group_by).orderBy(
        *(key.sort_column() for key in order_by)
    )
    return df.withColumn(position, row_number().over(window)).filter(
        col(position) <= limit
    )


def as_of_join(
    events: DataFrame, records: DataFrame, key: str, event_date: str, record_date: str
) -> DataFrame:
    """Join each event to the attributes of its key's latest record on or before the event date.

    Events with no matching record, or a null key or date, get null attributes. Both inputs must
    have at most one row per key and date, so the date range bounds a key's rows in a task. The
    inputs are unioned, sorted and forward-filled, so no event-record pairs are generated.
    """
    attributes = [name for name in records.columns if name not in (key, record_date)]
    dated_records = records.filter(isnotnull(key) & isnotnull(record_date)).select(
        key, col(record_date).alias(event_date), struct(*attributes).alias("_record")
    )
    is_event = isnull("_record")
    window = (
        Window.partitionBy(key)
        .orderBy(asc_nulls_first(event_date), is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(dated_records, allowMissingColumns=True)
        .withColumn("_in_force", last("_record", ignorenulls=True).over(window))
        .filter(is_event)
        .select(*events.columns, "_in_force.*")
    )


def point_in_time_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    date_column: str,
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its key's latest version with ``valid_from`` <= ``date_column``.

    Rows with no matching version, or a null key or date, get null attributes. Unlike in
    :func:`as_of_join`, a key may have any number of rows: its versions (at most one per day) are
    collected into a single lookup row, giving an equi-join that can be broadcast or salted and
    has no fan-out.
    """
    attributes = [name for name in history.columns if name not in (key, "valid_from")]
    versions_desc = sort_array(
        collect_list(struct("valid_from", *attributes)), asc=False
    )
    versions = history.groupBy(key).agg(versions_desc.alias("_versions"))
    versions, size = materialize_with_size(versions, "versions")
    joined = lookup_join(
        df, versions, [key], "left", lookup_size=size, key_source=key_source
    )
    candidates = F.filter(
        "_versions", lambda version: version.valid_from <= col(date_column)
    )
    enriched = joined.withColumn("_in_force", get(candidates, 0))
    return enriched.select(*df.columns, *(f"_in_force.{name}" for name in attributes))
