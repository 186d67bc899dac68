"""Split a table into its individual deliveries, ordered by batch number or date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from evenkeel.sources.workspace import materialize

_FOLDER_COLUMN = "delivery_folder"


@dataclass(frozen=True)
class Delivery:
    """A batch of rows with the same batch number or delivery date."""

    label: int | date
    row_count: int
    rows: DataFrame


def split_deliveries(df: DataFrame, column: str) -> list[Delivery]:
    """Split ``df`` into deliveries by ascending ``column``, collecting only labels and counts.

    ``df`` is materialized once, with one partition directory per delivery.
    """
    # Partition by the string value, because PySpark cannot represent every date as a literal.
    labelled_df = df.withColumn(_FOLDER_COLUMN, col(column).cast("string"))
    staged_df = materialize(labelled_df, "deliveries", partition_by=_FOLDER_COLUMN)
    delivery_counts = staged_df.groupBy(column, _FOLDER_COLUMN).count().collect()
    if null_label_counts := [
        count for label, _, count in delivery_counts if label is None
    ]:
        raise ValueError(f"{null_label_counts[0]} rows have no {column}")
    return [
        Delivery(
            label,
            count,
            staged_df.filter(col(_FOLDER_COLUMN) == partition).drop(_FOLDER_COLUMN),
        )
        for label, partition, count in sorted(delivery_counts)
    ]
