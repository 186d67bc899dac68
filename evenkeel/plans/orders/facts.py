"""The sales fact table: orders joined to customer and product versions as of the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.functions.dates import parse_iso_date
from evenkeel.operators.records import point_in_time_join
from evenkeel.plans.feeds.customers import customer_change_history
from evenkeel.plans.feeds.products import product_change_history
from evenkeel.reporting import log, reported
from evenkeel.sources import files
from evenkeel.sources.catalog import ExternalTable, unique_name
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.workspace import new_scratch_path

_PRODUCT_ATTRIBUTES = ("product_group", "selling_price", "cost_price")


def order_facts(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order, point-in-time joined to the customer and product histories.

    A dimension's columns are null if the order has no valid date or predates the key's first
    version.
    """
    dated_orders = orders.withColumn("order_day", parse_iso_date("order_date")).drop(
        "order_date"
    )
    version = col("version")
    customer_dim = customers.select(
        "customer_id", "valid_from", version.alias("customer_version"), "country"
    )
    product_dim = products.withColumnRenamed("product_id", "product").select(
        "product", "valid_from", version.alias("product_version"), *_PRODUCT_ATTRIBUTES
    )
    facts = point_in_time_join(dated_orders, customer_dim, "customer_id", "order_day")
    facts = point_in_time_join(
        facts, product_dim, "product", "order_day", key_source=orders
    )
    return facts.select(
        *dated_orders.columns,
        "customer_version",
        "product_version",
        "country",
        *_PRODUCT_ATTRIBUTES,
    )


def order_fact_load(
    spark: SparkSession, data_dir: str, path: str | None = None, name: str | None = None
) -> DataFrame:
    """Write both dimension histories and the fact table ``name`` that references them.

    Output goes to ``customer_history``, ``product_history`` and ``facts`` under ``path``. Raises
    ``FileExistsError`` if facts already exist there, to avoid double-counting orders.
    """
    path = path or new_scratch_path(spark, "sales")
    table = ExternalTable(
        spark, name or unique_name("order_facts"), files.join(path, "facts")
    )
    if files.find(spark, table.path, "[^_.]*"):
        raise FileExistsError(f"{table.path} holds facts already")
    with reported("order fact load"):
        customers = customer_change_history(
            spark, data_dir, files.join(path, "customer_history")
        )
        products = product_change_history(
            spark, data_dir, files.join(path, "product_history")
        )
        orders = read_validated_table(spark, data_dir, "raw_orders")
        append_result = table.append(order_facts(orders, customers, products))
    log.info("%s holds %d facts", table.name, append_result.rows)
    return table.read()
