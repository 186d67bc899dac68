"""Slowly changing dimension (SCD) merge rules for dated deliveries of new and changed records.

For both SCD types, ``changes`` deduplicates records to one row per key and ``delivered_on``, and
``resolve`` merges existing rows with the changes from one or more deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lag, lead, lit, struct, when

from evenkeel.operators.records import latest_per_key

DELIVERED_ON = "delivered_on"
RECORD_ID = "record_id"


@dataclass(frozen=True)
class Type1Dimension:
    """SCD Type 1: the latest record per key, with its ``first_seen`` and ``last_seen`` dates.

    Within a delivery, the record with the highest ``record_id`` is kept.
    """

    key: str
    attributes: tuple[str, ...]
    takes_late_deliveries: ClassVar[bool] = True

    def changes(self, records: DataFrame) -> DataFrame:
        delivery_date = col(DELIVERED_ON)
        deduplicated_df = _deduplicate_per_delivery(records, self.key, self.attributes)
        return deduplicated_df.withColumns(
            {"first_seen": delivery_date, "last_seen": delivery_date}
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        first_seen = F.min("first_seen").alias("first_seen")
        # Existing rows have no record ID, so a change from the same day takes precedence.
        latest_df = latest_per_key(df, [self.key], ["last_seen", RECORD_ID], first_seen)
        return latest_df.drop(DELIVERED_ON, RECORD_ID)


@dataclass(frozen=True)
class Type2Dimension:
    """SCD Type 2: one row per key and ``version``, valid over ``[valid_from, valid_to)``.

    A record that differs from the current version closes it and starts a new one if its ``flag``
    column equals ``tracked``. Any other record overwrites the current version in place.
    """

    key: str
    attributes: tuple[str, ...]
    flag: str = "track_changes"
    tracked: str = "Y"
    takes_late_deliveries: ClassVar[bool] = False

    def changes(self, records: DataFrame) -> DataFrame:
        """Deduplicate records and add history columns. A null ``version`` marks them as changes."""
        history_columns = {
            "version": lit(None).cast("int"),
            "valid_from": col(DELIVERED_ON),
            "is_tracked": col(self.flag).eqNullSafe(self.tracked),
        }
        deduplicated_df = _deduplicate_per_delivery(
            records, self.key, (*self.attributes, self.flag)
        )
        return deduplicated_df.withColumns(history_columns).drop(self.flag, RECORD_ID)

    def resolve(self, df: DataFrame) -> DataFrame:
        # Each key has at most one row per delivery here, which bounds the window partition size.
        key_window = Window.partitionBy(self.key).orderBy("valid_from")
        values = struct(*self.attributes)
        starts_version = col("opens")
        previous_values = lag(values).over(key_window)
        is_tracked_change = col("is_tracked") & (values != previous_values)
        flagged_df = df.withColumn(
            "opens", isnotnull("version") | previous_values.isNull() | is_tracked_change
        )
        valid_to = lead("valid_from").over(key_window)
        versions_df = flagged_df.select(
            self.key,
            count_if(starts_version).over(key_window).cast("int").alias("version"),
            F.max(when(starts_version, col("valid_from")))
            .over(key_window)
            .alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            *self.attributes,
            lead(starts_version, default=True).over(key_window).alias("is_final"),
        )
        return versions_df.filter("is_final").drop("is_final")


Dimension = Type1Dimension | Type2Dimension


def _deduplicate_per_delivery(
    records: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    projected_df = records.select(key, DELIVERED_ON, RECORD_ID, *columns)
    return latest_per_key(projected_df, [key, DELIVERED_ON], [RECORD_ID])
