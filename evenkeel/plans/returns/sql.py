"""DuckDB reference queries for the product return jobs."""

from evenkeel.plans.sql_parts import parse_slash_date

_CREATED_ON = parse_slash_date("creation_date")
_DISPATCHED_ON = parse_slash_date("dispatch_date")

_IS_RETURNED = """EXISTS (
    SELECT 1 FROM return_lines WHERE sales_order_id = order_id AND product_id = product)"""

HEADER_DATES = f"""
SELECT *, {_CREATED_ON} AS created_on,
    CASE WHEN coalesce(trim(creation_date, ' '), '') = '' THEN 'missing'
        WHEN created_on IS NULL THEN 'invalid'
        WHEN regexp_matches(creation_date, '[0-9]{{4}}') THEN 'long' ELSE 'short' END AS date_form
FROM return_orders
"""

ORPHAN_LINES = """
SELECT * FROM (
    SELECT return_line_id, return_order_id, product_id, quantity,
        NOT EXISTS (SELECT 1 FROM product_feed known WHERE known.product_id = line.product_id)
            AS unknown_product,
        NOT EXISTS (
            SELECT 1 FROM return_orders known WHERE known.return_order_id = line.return_order_id
        ) AS unknown_header
    FROM return_lines line
) WHERE unknown_product OR unknown_header
"""

RETURN_SUMMARY = f"""
SELECT return_order_id, created_on, count(line.return_order_id) AS line_count,
    sum(quantity)::BIGINT AS total_quantity, max({_DISPATCHED_ON}) AS last_dispatch_on,
    (last_dispatch_on - created_on)::INT AS days_to_dispatch
FROM (
    SELECT return_order_id, min({_CREATED_ON}) AS created_on FROM return_orders
    WHERE return_order_id IS NOT NULL GROUP BY return_order_id
) header
LEFT JOIN (SELECT DISTINCT * FROM return_lines) line USING (return_order_id)
GROUP BY return_order_id, created_on
"""

HEADER_LINE_PAIRS = """
SELECT return_order_id, return_order_no, creation_date, return_line_id, product_id, quantity,
    reason_code
FROM return_orders JOIN return_lines USING (return_order_id)
"""

TOTALS_BY_REASON = """
WITH kept AS (
    SELECT return_order_id, quantity, trim(reason_description, ' ') AS wording,
        translate(trim(reason_code, ' '), 'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM (SELECT DISTINCT * FROM return_lines) SEMI JOIN return_orders USING (return_order_id)
)
SELECT code AS reason_code, first(wording ORDER BY uses DESC, wording) AS description,
    count(*) AS line_count, count(DISTINCT return_order_id) AS return_count,
    sum(quantity)::BIGINT AS total_quantity, count(*) / sum(count(*)) OVER () AS line_share
FROM (SELECT *, count(wording) OVER (PARTITION BY code, wording) AS uses FROM kept)
GROUP BY code
"""

VALUE_BY_SUPPLIER = f"""
WITH lines AS (
    SELECT *, {_DISPATCHED_ON} AS dispatch_day, row_number() OVER () AS line_no
    FROM (SELECT DISTINCT * FROM return_lines)
), priced AS (
    SELECT * FROM lines LEFT JOIN product_feed
    ON lines.product_id = product_feed.product_id AND delivered_on <= dispatch_day
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY delivered_on DESC, record_id DESC) = 1
)
SELECT date_trunc('month', dispatch_day)::DATE AS dispatch_month, supplier_number,
    count(*) AS line_count,
    count(*) FILTER (quantity IS NULL OR selling_price IS NULL) AS unpriced_lines,
    sum(quantity * selling_price::DECIMAL(38, 2)) AS selling_value,
    sum(quantity * cost_price::DECIMAL(38, 2)) AS cost_value
FROM priced GROUP BY 1, 2
"""

RETURN_RATES = f"""
SELECT product, count(*) AS sold_orders, count(*) FILTER ({_IS_RETURNED}) AS returned_orders,
    count(*) FILTER ({_IS_RETURNED}) / count(*) AS return_rate
FROM (SELECT DISTINCT order_id, product FROM raw_orders)
WHERE order_id IS NOT NULL AND product IS NOT NULL GROUP BY product
"""

REVENUE_AFTER_RETURNS = f"""
SELECT partition_key, count(*) AS order_count, count(*) FILTER (is_returned) AS returned_count,
    coalesce(sum(amount) FILTER (is_returned), 0) AS returned_amount,
    coalesce(sum(amount) FILTER (NOT is_returned), 0) AS kept_amount
FROM (SELECT *, {_IS_RETURNED} AS is_returned FROM raw_orders) GROUP BY partition_key
"""

RECONCILED_SALES = """
SELECT coalesce(order_id, sales_order_id) AS order_id, coalesce(product, product_id) AS product,
    CASE WHEN lines IS NULL THEN 'sale_only' WHEN orders IS NULL THEN 'return_only'
        ELSE 'matched' END AS status,
    coalesce(orders, 0) AS order_count, sold_amount, coalesce(lines, 0) AS line_count,
    units::BIGINT AS returned_quantity
FROM (
    SELECT order_id, product, count(*) AS orders, sum(amount) AS sold_amount
    FROM raw_orders GROUP BY ALL
) FULL JOIN (
    SELECT sales_order_id, product_id, count(*) AS lines, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM return_lines) GROUP BY ALL
) ON order_id = sales_order_id AND product = product_id
"""
