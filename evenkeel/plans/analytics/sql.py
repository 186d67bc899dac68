"""DuckDB SQL reference queries that define the expected results of the order analytics."""

from evenkeel.plans.sql_parts import (
    CURRENT_CUSTOMERS,
    CURRENT_PRODUCTS,
    ORDER_DAY,
    union_all,
)

# DuckDB raises an error for a non-finite standard deviation, whereas Spark returns NaN.
AMOUNT_STATISTICS = """
SELECT partition_key, count(*) AS order_count, count(amount) AS amount_count,
    sum(amount) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    sum(amount) / count(amount) AS mean_amount,
    CASE WHEN bool_and(isfinite(amount)) THEN stddev_samp(amount) FILTER (isfinite(amount))
        WHEN count(amount) > 1 THEN 'NaN'::DOUBLE END AS stddev_amount
FROM raw_orders GROUP BY partition_key
"""

AMOUNT_PERCENTILES = """
SELECT partition_key,
    quantile_disc(amount, 0.25) AS p25_amount, quantile_disc(amount, 0.5) AS median_amount,
    quantile_disc(amount, 0.75) AS p75_amount, quantile_disc(amount, 0.99) AS p99_amount
FROM raw_orders WHERE amount IS NOT NULL GROUP BY partition_key
"""

HOT_AND_REGULAR_TOTALS = """
SELECT partition_key, coalesce(partition_key IN ('web_main', 'app_phone'), false) AS is_hot,
    sum(amount) AS total_amount, count(*) AS order_count
FROM raw_orders GROUP BY partition_key
"""

PRODUCT_GROUP_MEASURES = f"""
SELECT partition_key, product_group, sum(amount) AS total_amount, count(amount) AS count_amount,
    sum(selling_price)::DECIMAL(22, 2) AS total_selling_price,
    count(selling_price) AS count_selling_price,
    sum(cost_price)::DECIMAL(22, 2) AS total_cost_price, count(cost_price) AS count_cost_price
FROM raw_orders LEFT JOIN {CURRENT_PRODUCTS} ON product = product_id
GROUP BY partition_key, product_group
"""

CUSTOMER_VALUES = f"""
SELECT customer_id, count(amount) AS count_values, sum(amount) AS sum_values,
    first(amount ORDER BY {ORDER_DAY} NULLS LAST, order_id NULLS LAST, amount)
        FILTER (amount IS NOT NULL) AS first_value
FROM raw_orders GROUP BY customer_id
"""

DISTINCT_COUNTS = """
SELECT partition_key, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_customers,
    count(DISTINCT product) AS distinct_products, count(DISTINCT order_id) AS distinct_orders
FROM raw_orders GROUP BY partition_key
"""

DIMENSION_TOTALS = union_all(
    f"""
    SELECT '{column}' AS dimension, {column} AS dimension_value, count(*) AS order_count,
        sum(amount) AS total_amount
    FROM raw_orders WHERE isfinite(amount) AND amount > 0 GROUP BY {column}"""
    for column in ["partition_key", "customer_id", "product"]
)

MONTHLY_REVENUE = f"""
SELECT date_trunc('month', {ORDER_DAY})::DATE AS order_month, country, product_group,
    sum(amount) AS total_amount, count(*) AS order_count,
    count(DISTINCT raw_orders.customer_id) AS customer_count
FROM raw_orders
LEFT JOIN {CURRENT_CUSTOMERS} customers ON raw_orders.customer_id = customers.customer_id
LEFT JOIN {CURRENT_PRODUCTS} products ON product = product_id
GROUP BY 1, 2, 3
"""

ORDERS_WITH_LOOKUP = """
SELECT raw_orders.*, lookup_value, active FROM raw_orders JOIN key_lookup USING (partition_key)
"""

ORDERS_WITH_ACTIVE_LOOKUP = """
SELECT raw_orders.*, lookup_value FROM raw_orders JOIN key_lookup USING (partition_key)
WHERE active
"""

ORDER_RETURN_PAIRS = """
SELECT order_id, partition_key, product, amount, return_line_id, product_id AS returned_product,
    quantity, reason_code
FROM raw_orders JOIN return_lines ON order_id = sales_order_id
"""

ORDERS_WITH_CITY = f"""
SELECT raw_orders.*, city, country,
    (SELECT count(DISTINCT customer_id) < 1000000 FROM customer_feed) AS small_side
FROM raw_orders JOIN {CURRENT_CUSTOMERS} USING (customer_id)
"""

ORDERS_WITH_PRODUCT = f"""
SELECT raw_orders.*, product_id IS NOT NULL AS matched, product_name, product_group, selling_price
FROM raw_orders LEFT JOIN {CURRENT_PRODUCTS} ON product = product_id
"""

ORDERS_WITH_ADDRESS = f"""
SELECT raw_orders.*, address1, postcode, city, country
FROM raw_orders LEFT JOIN {CURRENT_CUSTOMERS} USING (customer_id)
"""

ORDERS_WITHOUT_CUSTOMER = """
SELECT *, if(customer_id IS NULL, 'null_id', 'unknown_id') AS cause
FROM raw_orders ANTI JOIN customer_feed USING (customer_id)
"""

AMOUNT_RANKS = """
SELECT partition_key, order_id, amount,
    row_number() OVER (
        PARTITION BY partition_key ORDER BY amount DESC NULLS LAST, order_id NULLS LAST) AS row_no,
    rank() OVER by_amount AS amount_rank, dense_rank() OVER by_amount AS amount_dense_rank
FROM raw_orders WINDOW by_amount AS (PARTITION BY partition_key ORDER BY amount DESC NULLS LAST)
"""

AMOUNT_DISTRIBUTION = """
SELECT partition_key, row_number() OVER by_row AS row_no, order_id, amount,
    percent_rank() OVER by_amount AS relative_rank, cume_dist() OVER by_amount AS cumulative_share,
    (ntile(10) OVER by_row)::INT AS decile
FROM raw_orders WHERE amount IS NOT NULL
WINDOW by_amount AS (PARTITION BY partition_key ORDER BY amount),
    by_row AS (PARTITION BY partition_key ORDER BY amount, order_id NULLS LAST)
"""

_DATED_AMOUNTS = f"""(
    SELECT partition_key, {ORDER_DAY} AS order_day, order_id, amount FROM raw_orders
)"""

RUNNING_TOTALS = f"""
SELECT *, sum(amount) OVER so_far AS running_amount, count(*) OVER so_far AS running_count
FROM {_DATED_AMOUNTS}
WINDOW so_far AS (PARTITION BY partition_key ORDER BY order_day NULLS FIRST, order_id NULLS FIRST)
"""

LAG_LEAD_AMOUNTS = f"""
SELECT partition_key, row_number() OVER timeline AS row_no, order_day, order_id, amount,
    lag(amount) OVER timeline AS previous_amount, lead(amount) OVER timeline AS next_amount
FROM {_DATED_AMOUNTS}
WINDOW timeline AS (
    PARTITION BY partition_key
    ORDER BY order_day NULLS FIRST, order_id NULLS FIRST, amount NULLS FIRST
)
"""

OUTLET_SHARES = """
SELECT partition_key, order_id, product, amount, count(*) OVER outlet AS key_rows,
    sum(amount) OVER outlet AS key_amount, amount / nullif(key_amount, 0) AS amount_share
FROM raw_orders WINDOW outlet AS (PARTITION BY partition_key)
"""
