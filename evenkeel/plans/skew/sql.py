"""DuckDB reference queries for the exact skew reports."""

from evenkeel.plans.sql_parts import (
    ALL_ORDERS,
    CURRENT_PRODUCTS,
    ORDER_DAY,
    alert_level,
    parse_iso_date,
    union_all,
)
from evenkeel.sources.schemas import TABLES

_RATIO = "max(n) * count(*) / sum(n)"


def _counts(keys: str, table: str = "raw_orders") -> str:
    return f"(SELECT {keys}, count(*) AS n FROM {table} GROUP BY {keys})"


KEY_FREQUENCY = f"""
SELECT partition_key, n AS row_count, n / sum(n) OVER () AS row_share,
    row_number() OVER (ORDER BY n DESC, partition_key NULLS LAST) AS position
FROM {_counts("partition_key")}
"""

TOP_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY n DESC, customer_id NULLS LAST))::INT AS position,
    customer_id, n AS row_count
FROM {_counts("customer_id")} QUALIFY position <= 20
"""

OUTLET_SKEW = f"""
SELECT count(*) AS key_count, avg(n) AS avg_count, max(n) AS max_count, min(n) AS min_count,
    stddev_samp(n) AS stddev_count, {_RATIO} AS skew_ratio,
    CASE WHEN skew_ratio > 10 THEN 'HIGH' WHEN skew_ratio > 3 THEN 'MODERATE' ELSE 'LOW' END
        AS severity
FROM {_counts("partition_key")}
"""

SKEW_PER_COLUMN = union_all(
    f"""
    SELECT '{column}' AS key_column, max(n) AS max_records, avg(n) AS avg_records,
        {_RATIO} AS skew_ratio, stddev_samp(n) / avg(n) AS coefficient_variation,
        {alert_level("skew_ratio")} AS level
    FROM {_counts(column)}"""
    for column in ["partition_key", "customer_id", "product", "order_date"]
)

COMPOSITE_SKEW = union_all(
    f"""
    SELECT '{keys}' AS key_columns, count(*) AS group_count, max(n) AS max_count,
        {_RATIO} AS skew_ratio, coalesce(skew_ratio > 5, false) AS skewed
    FROM {_counts(keys)}"""
    for keys in [
        "partition_key,customer_id",
        "partition_key,product",
        "partition_key,order_date",
        "partition_key,customer_id,product",
    ]
)

_DAILY_COUNTS = f"""
    SELECT {ORDER_DAY} AS order_day, partition_key, count(*) AS n
    FROM dated_orders WHERE order_day IS NOT NULL GROUP BY ALL"""

DAILY_SKEW = f"""
WITH dated_orders AS {ALL_ORDERS}, days AS (
    SELECT order_day, sum(n)::BIGINT AS row_count, count(*) AS key_count,
        first(partition_key ORDER BY n DESC, partition_key NULLS LAST) AS top_key,
        max(n) AS max_count, {_RATIO} AS skew_ratio
    FROM ({_DAILY_COUNTS}) GROUP BY order_day
)
SELECT *, {alert_level("skew_ratio")} AS level,
    top_key IS DISTINCT FROM lag(top_key, 1, top_key) OVER (ORDER BY order_day) AS top_key_changed
FROM days
"""

VOLUME_FORECAST = f"""
WITH dated_orders AS (FROM raw_orders), counts AS ({_DAILY_COUNTS}), calendar AS (
    SELECT partition_key, first_day, last_day, unnest(range(last_day - first_day + 1))::INT AS x
    FROM (
        SELECT DISTINCT partition_key, min(order_day) OVER () AS first_day,
            max(order_day) OVER () AS last_day
        FROM counts
    )
), series AS (
    SELECT calendar.*, coalesce(n, 0) AS y FROM calendar LEFT JOIN counts
    ON counts.partition_key IS NOT DISTINCT FROM calendar.partition_key
        AND order_day = first_day + x
)
SELECT partition_key, last_day + 1 AS forecast_day, avg(y) AS mean_daily_rows,
    if(count(*) = 1, avg(y), greatest(0, regr_intercept(y, x) + regr_slope(y, x) * count(*)))
        AS forecast_rows
FROM series GROUP BY partition_key, last_day
"""

TOP_CUSTOMERS_PER_OUTLET = """
SELECT partition_key,
    (row_number() OVER (
        PARTITION BY partition_key ORDER BY count(*) DESC, customer_id NULLS LAST
    ))::INT AS position,
    customer_id, count(*) AS order_count, sum(amount) AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY partition_key) AS key_share
FROM raw_orders GROUP BY partition_key, customer_id QUALIFY position <= 20
"""

JOIN_SIZES = f"""
SELECT product, sold.n AS left_rows, returned.n AS right_rows, sold.n * returned.n AS joined_rows,
    sold.n * returned.n / sum(sold.n * returned.n) OVER () AS joined_share
FROM {_counts("product")} sold
JOIN {_counts("product_id", "return_lines")} returned ON product = product_id
"""

COLUMN_SIZES = """
WITH sizes AS (
    SELECT count(*) AS row_count,
        coalesce(sum(strlen(partition_key)), 0) AS keys,
        coalesce(sum(strlen(customer_id)), 0) AS customers,
        coalesce(sum(strlen(product)), 0) AS products,
        coalesce(sum(strlen(order_date)), 0) AS dates
    FROM raw_orders
), listed AS (
    SELECT unnest(['partition_key', 'customer_id', 'order_id', 'amount', 'product', 'order_date',
            '*']) AS column_name,
        row_count,
        unnest([keys, customers, 8 * row_count, 8 * row_count, products, dates,
            keys + customers + products + dates + 16 * row_count])::BIGINT AS size_bytes
    FROM sizes
)
SELECT *, size_bytes / 1048576 AS size_mb FROM listed
"""

FREQUENCY_BINS = f"""
WITH RECURSIVE packed AS (
    SELECT *, sum(n) OVER (ORDER BY n, customer_id NULLS LAST) AS through,
        sum(n) OVER () AS all_rows
    FROM {_counts("customer_id")}
), bins(bin_id, opens, closes) AS (
    SELECT -1, 0::HUGEINT, 0::HUGEINT
    UNION ALL
    SELECT bin_id + 1, closes, min(through) FROM bins JOIN packed
    ON through > closes AND (through - closes >= all_rows // 100 OR through = all_rows)
    GROUP BY bin_id, closes
)
SELECT customer_id, n AS row_count, bin_id, (closes - opens)::BIGINT AS bin_rows
FROM packed JOIN bins ON through > opens AND through <= closes
"""

ORDERS_WITH_BIN = f"""
SELECT raw_orders.*, bin_id FROM raw_orders
JOIN ({FREQUENCY_BINS}) bins ON bins.customer_id IS NOT DISTINCT FROM raw_orders.customer_id
"""

TOTALS_WITH_DECISION = union_all(f"""
    SELECT '{column}' AS key_column, {column} AS key_value, sum(amount) AS total_amount,
        count(*) AS order_count, (SELECT {_RATIO} FROM {_counts(column)}) AS skew_ratio,
        (SELECT {_RATIO} >= 5 FROM {_counts(column)}) AS skewed
    FROM raw_orders GROUP BY {column}""" for column in ["partition_key", "order_date"])

RETURN_COSTS_WITH_DECISION = f"""
SELECT return_line_id, product_id, quantity, supplier_number, cost_price,
    (SELECT {_RATIO} >= 5 FROM {_counts("product_id", "return_lines")}) AS skewed
FROM return_lines JOIN {CURRENT_PRODUCTS} USING (product_id)
"""

RANKS_WITH_DECISION = f"""
SELECT partition_key, product, order_id, amount,
    rank() OVER (PARTITION BY partition_key, product ORDER BY amount NULLS FIRST) AS window_result,
    (SELECT {_RATIO} > 5 FROM {_counts("partition_key, product")}) AS skewed
FROM raw_orders
"""

MONTHLY_OUTLET_SALES = f"""
SELECT partition_key, date_trunc('month', order_day)::DATE AS order_month, count(*) AS order_count,
    count(sale) AS sale_count, sum(sale) AS sales_amount, avg(sale) AS mean_sale,
    max(sale) AS largest_sale, min(order_day) FILTER (sale IS NOT NULL) AS first_sale_day,
    count(*) FILTER (customer_id IS NULL) / count(*) AS anonymous_share,
    (SELECT {_RATIO} >= 5 FROM {_counts("partition_key")}) AS treated
FROM (
    SELECT *, {ORDER_DAY} AS order_day, if(isfinite(amount) AND amount > 0, amount, NULL) AS sale
    FROM raw_orders
) GROUP BY partition_key, order_month
"""

OUTLET_ORDER_SEQUENCE = f"""
SELECT partition_key, row_number() OVER so_far AS row_no, order_day, order_id, amount,
    rank() OVER so_far AS order_rank, min(finite) OVER so_far AS lowest_so_far,
    max(finite) OVER so_far AS highest_so_far, avg(finite) OVER so_far AS mean_so_far,
    (SELECT {_RATIO} > 5 FROM {_counts("partition_key")}) AS treated
FROM (
    SELECT *, {ORDER_DAY} AS order_day, if(isfinite(amount), amount, NULL) AS finite FROM raw_orders
) WINDOW so_far AS (
    PARTITION BY partition_key
    ORDER BY order_day NULLS FIRST, order_id NULLS FIRST, amount NULLS FIRST)
"""

TYPE_ADVICE = union_all(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name,
        '{field.dataType.simpleString()}' AS current_type, count(v) AS filled_values,
        count(try_cast(v AS INT)) FILTER (is_number AND NOT contains(v, '.')) AS int_values,
        count(try_cast(v AS BIGINT)) FILTER (is_number AND NOT contains(v, '.')) AS bigint_values,
        count(*) FILTER (is_number AND length(translate(v, '-.', '')) <= 15) AS double_values,
        count({parse_iso_date("v")}) AS date_values,
        CASE filled_values WHEN 0 THEN current_type WHEN int_values THEN 'int'
            WHEN bigint_values THEN 'bigint' WHEN double_values THEN 'double'
            WHEN date_values THEN 'date' ELSE current_type END AS advised_type
    FROM (
        SELECT {field.name}::VARCHAR AS v,
            regexp_full_match(v, '-?(0|[1-9][0-9]*)([.][0-9]+)?') AS is_number
        FROM {table}
    )"""
    for table in ("raw_orders", "product_feed", "customer_feed")
    for field in TABLES[table]
    if field.dataType.simpleString() in ("string", "int", "bigint")
)
