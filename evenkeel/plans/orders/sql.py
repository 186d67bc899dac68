"""DuckDB reference queries for the order loads, excluding processing timestamps."""

from evenkeel.plans.feeds.sql import CUSTOMER_VERSIONS, PRODUCT_VERSIONS
from evenkeel.plans.sql_parts import ALL_ORDERS, ORDER_COLUMNS, ORDER_DAY, union_all

ROLLUP_MEASURES = f"""
    sum(amount) AS total_amount, count(*) AS order_count,
    sum(amount) / count(*) AS avg_amount, min({ORDER_DAY}) AS first_date"""

ROLLUP = f"""
SELECT partition_key, customer_id, product, {ROLLUP_MEASURES}
FROM raw_orders GROUP BY partition_key, customer_id, product
"""

ROLLUP_WITH_LISTS = f"""
SELECT partition_key, customer_id, product, {ROLLUP_MEASURES},
    coalesce(list(order_id ORDER BY order_id) FILTER (order_id IS NOT NULL), []) AS order_list
FROM raw_orders GROUP BY partition_key, customer_id, product
"""

ROLLUP_WITH_SETS = """
SELECT partition_key, customer_id, product, sum(amount) AS total_amount, count(*) AS order_count,
    list_sort(list_distinct(list(order_id))) AS order_set,
    count(DISTINCT order_id) AS distinct_orders
FROM raw_orders GROUP BY partition_key, customer_id, product
"""

ORDER_ID_PAGES = """
SELECT partition_key, customer_id, product, (row_no - 1) // 100 + 1 AS page_no,
    list(order_id ORDER BY order_id) AS order_list
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY partition_key, customer_id, product ORDER BY order_id) AS row_no
    FROM raw_orders WHERE order_id IS NOT NULL
) GROUP BY ALL
"""

ROLLUP_BY_FOLDER_KEY = f"""
SELECT nullif(partition_key, '') AS partition_key, customer_id, product, {ROLLUP_MEASURES}
FROM raw_orders GROUP BY 1, 2, 3
"""

STAGED_ORDERS = f"SELECT {ORDER_COLUMNS} FROM raw_orders"

ROLLUP_PER_BATCH = f"""
SELECT batch_no, partition_key, customer_id, product, {ROLLUP_MEASURES}
FROM {ALL_ORDERS} GROUP BY batch_no, partition_key, customer_id, product
"""

MERGED_ROLLUP = f"""
SELECT partition_key, customer_id, product, {ROLLUP_MEASURES}, max(batch_no) AS last_batch_no
FROM {ALL_ORDERS} GROUP BY partition_key, customer_id, product
"""

_ROLLUP_SUMMARY = """
    count(*) AS record_count, sum(order_count)::BIGINT AS order_count,
    sum(total_amount) AS total_amount"""

BATCH_SUMMARY = f"""
SELECT batch_no, {_ROLLUP_SUMMARY},
    (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS target_records
FROM ({ROLLUP_PER_BATCH}) WHERE batch_no IS NOT NULL GROUP BY batch_no
"""

TARGET_SUMMARY = f"""
SELECT 'partitioned' AS target, partition_key, {_ROLLUP_SUMMARY}
FROM ({ROLLUP_BY_FOLDER_KEY}) GROUP BY partition_key
UNION ALL
SELECT 'balanced', partition_key, {_ROLLUP_SUMMARY}
FROM ({ROLLUP_PER_BATCH}) GROUP BY partition_key
"""

RESTATED_DAILY_TOTALS = f"""
SELECT order_day, partition_key, sum(amount) AS total_amount, count(*) AS order_count,
    bool_or(count(batch_no) > 0) OVER (PARTITION BY order_day) AS restated
FROM (SELECT *, {ORDER_DAY} AS order_day FROM {ALL_ORDERS})
GROUP BY order_day, partition_key
"""

NEW_AND_CHANGED_ROWS = f"""
WITH unseen AS (
    SELECT min(batch_no) AS batch_no, {ORDER_COLUMNS} FROM {ALL_ORDERS}
    GROUP BY {ORDER_COLUMNS} HAVING count(batch_no) = count(*)
)
SELECT *, CASE WHEN EXISTS (
    SELECT 1 FROM {ALL_ORDERS} earlier
    WHERE earlier.order_id = unseen.order_id
        AND earlier.product IS NOT DISTINCT FROM unseen.product
        AND (earlier.batch_no IS NULL OR earlier.batch_no < unseen.batch_no)
) THEN 'changed' ELSE 'new' END AS change_kind
FROM unseen
"""

_VIOLATION_FLAGS = f"""
    coalesce(trim(partition_key, ' '), '') = '' AS missing_key,
    coalesce(trim(customer_id, ' '), '') = '' AS missing_customer,
    coalesce(trim(product, ' '), '') = '' AS missing_product,
    order_id IS NULL AS missing_order_id,
    NOT coalesce(isfinite(amount) AND amount > 0, false) AS bad_amount,
    {ORDER_DAY} IS NULL AS bad_date"""

VALIDATED_ORDERS = f"""
SELECT {ORDER_COLUMNS},
    if(missing_key, ['missing_key'], []) || if(missing_customer, ['missing_customer'], [])
        || if(missing_order_id, ['missing_order_id'], []) || if(bad_amount, ['bad_amount'], [])
        || if(missing_product, ['missing_product'], []) || if(bad_date, ['bad_date'], []) AS faults,
    len(faults) = 0 AS accepted
FROM (SELECT *, {_VIOLATION_FLAGS} FROM raw_orders)
"""

VIOLATION_COUNTS = f"""
SELECT batch_no, count(*) AS row_count,
    count(*) FILTER (missing_key) AS missing_keys,
    count(*) FILTER (missing_customer) AS missing_customers,
    count(*) FILTER (missing_product) AS missing_products,
    count(*) FILTER (missing_order_id) AS missing_order_ids,
    count(*) FILTER (bad_amount) AS bad_amounts,
    count(*) FILTER (bad_date) AS bad_dates,
    count(*) - count(DISTINCT ({ORDER_COLUMNS})) AS repeated_rows
FROM (SELECT *, {_VIOLATION_FLAGS} FROM {ALL_ORDERS}) GROUP BY batch_no
"""

REFERENTIAL_INTEGRITY_COUNTS = union_all(
    f"""
    SELECT '{name}' AS link, count(*) AS child_rows, count(*) - count(child.id) AS null_rows,
        count(child.id) FILTER (parent.id IS NULL) AS orphan_rows,
        count(DISTINCT child.id) FILTER (parent.id IS NULL) AS orphan_values
    FROM (SELECT {child}) child(id)
    LEFT JOIN (SELECT DISTINCT {parent}) parent(id) ON child.id = parent.id"""
    for name, child, parent in [
        ("order_key", "partition_key FROM raw_orders", "partition_key FROM key_lookup"),
        (
            "order_customer",
            "customer_id FROM raw_orders",
            "customer_id FROM customer_feed",
        ),
        ("order_product", "product FROM raw_orders", "product_id FROM product_feed"),
        (
            "line_header",
            "return_order_id FROM return_lines",
            "return_order_id FROM return_orders",
        ),
        (
            "line_product",
            "product_id FROM return_lines",
            "product_id FROM product_feed",
        ),
        ("line_order", "sales_order_id FROM return_lines", "order_id FROM raw_orders"),
    ]
)

_IS_INVALID = """(
    missing_key OR missing_customer OR missing_product OR missing_order_id
    OR bad_amount OR bad_date)"""

INVALID_DELIVERED_ORDERS = f"""
SELECT batch_no, {ORDER_COLUMNS} FROM (SELECT *, {_VIOLATION_FLAGS} FROM {ALL_ORDERS}) WHERE {_IS_INVALID}
"""

CURRENT_ORDERS = f"""
SELECT DISTINCT batch_no, {ORDER_COLUMNS} FROM (SELECT *, {_VIOLATION_FLAGS} FROM {ALL_ORDERS})
WHERE NOT {_IS_INVALID}
QUALIFY rank() OVER (PARTITION BY order_id, product ORDER BY batch_no DESC NULLS LAST) = 1
"""

CORRECTED_ROLLUP = f"""
SELECT partition_key, customer_id, product, {ROLLUP_MEASURES}
FROM ({CURRENT_ORDERS}) GROUP BY partition_key, customer_id, product
"""

ORDER_FACTS = f"""
SELECT orders.* EXCLUDE (order_date), buyer.version AS customer_version,
    item.version AS product_version, country, product_group, selling_price, cost_price
FROM (SELECT {ORDER_COLUMNS}, {ORDER_DAY} AS order_day FROM raw_orders) orders
LEFT JOIN ({CUSTOMER_VERSIONS}) buyer ON buyer.customer_id = orders.customer_id
    AND buyer.valid_from <= order_day AND order_day < coalesce(buyer.valid_to, 'infinity'::DATE)
LEFT JOIN ({PRODUCT_VERSIONS}) item ON item.product_id = orders.product
    AND item.valid_from <= order_day AND order_day < coalesce(item.valid_to, 'infinity'::DATE)
"""

COMPACTED_OUTLET_FILES = f"""
SELECT nullif(partition_key, '') AS partition_key, count(*) AS row_count,
    sum(amount) AS total_amount, greatest(1, row_count // min(target))::INT AS file_count,
    (row_count + file_count - 1) // file_count AS largest_file_rows
FROM (SELECT *, greatest(1000, count(*) OVER () // 100) AS target FROM {ALL_ORDERS}) GROUP BY 1
"""
