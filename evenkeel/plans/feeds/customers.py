"""Customer feed processing: an initial full load followed by incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    regexp_replace,
    trim,
    when,
)

from evenkeel.functions.dates import long_year_day
from evenkeel.functions.values import ascii_lower
from evenkeel.operators import measures
from evenkeel.operators.components import connected_components
from evenkeel.operators.dimensions import Type1Dimension, Type2Dimension
from evenkeel.operators.windows import with_group_measures
from evenkeel.plans.feeds.maintenance import apply_deliveries, get_latest_records
from evenkeel.sources.schemas import CUSTOMER
from evenkeel.sources.tables import read_validated_table, read_table
from evenkeel.sources.workspace import new_scratch_path, materialize

# Customer dimension attributes, excluding the business key and delivery metadata.
ATTRIBUTES = tuple(
    name for name in CUSTOMER.names if name not in ("customer_id", "track_changes")
)

CUSTOMER_TABLE = Type1Dimension("customer_id", tuple(CUSTOMER.names[1:]))
CUSTOMER_HISTORY = Type2Dimension("customer_id", ATTRIBUTES)


def clean_customer_feed(feed: DataFrame) -> DataFrame:
    """Drop rows with a null id and trim the attributes, leaving ``track_changes`` unchanged."""
    trimmed_cols = {name: trim(name) for name in ATTRIBUTES}
    return feed.filter(isnotnull("customer_id")).withColumns(trimmed_cols)


def read_current_customers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``customer_id`` and ``columns`` from each customer's latest record, for use in joins."""
    return get_latest_records(
        read_table(spark, data_dir, "customer_feed"), "customer_id", *columns
    )


def cluster_duplicates(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by shared emails or phone numbers.

    Expects one row per customer. Emails and phone numbers are the graph's nodes, and each customer
    is an edge between their email and phone number. The edge count is therefore linear, not
    quadratic, in the number of customers that share a value.
    """
    email = ascii_lower(trim("email"))
    phone_digits = regexp_replace("contact_number", "[^0-9]", "")
    edges = customers.select(
        "customer_id",
        when(email != "", concat(lit("e"), email)).alias("a"),
        when(phone_digits.rlike("[1-9]"), concat(lit("p"), phone_digits)).alias("b"),
    )
    edges = materialize(edges, "customer-contacts")
    initial_component = coalesce("a", "b", concat(lit("c"), "customer_id")).alias(
        "component"
    )
    members = edges.select("customer_id", initial_component)
    members = materialize(
        connected_components(edges).relabel(members, "component"), "members"
    )
    cluster_measures = {
        "cluster_id": measures.minimum("customer_id"),
        "cluster_size": measures.count(),
    }
    return with_group_measures(members, ["component"], cluster_measures).drop(
        "component"
    )


def customer_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert each delivery into the typed SCD Type 1 customer table."""
    records = clean_customer_feed(
        read_validated_table(spark, data_dir, "customer_feed")
    )
    typed_records = records.withColumns(
        {
            "onboard_date": long_year_day("onboard_date"),
            "track_changes": trim("track_changes"),
        }
    )
    return apply_deliveries(
        typed_records, CUSTOMER_TABLE, path or new_scratch_path(spark, "customers")
    )


def customer_change_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Merge each delivery into the SCD Type 2 customer history table."""
    records = clean_customer_feed(
        read_validated_table(spark, data_dir, "customer_feed")
    )
    path = path or new_scratch_path(spark, "customer_history")
    return apply_deliveries(records, CUSTOMER_HISTORY, path)


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer ids that probably belong to the same person or household."""
    return cluster_duplicates(
        read_current_customers(spark, data_dir, "email", "contact_number")
    )
