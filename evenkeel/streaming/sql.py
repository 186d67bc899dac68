"""DuckDB reference queries for the output of each streaming job once its input is consumed."""

from evenkeel.plans.orders.sql import ROLLUP_MEASURES
from evenkeel.plans.sql_parts import alert_level, parse_slash_date

OUTLET_TOTALS = """
SELECT partition_key, sum(amount) AS total_amount FROM order_stream GROUP BY partition_key
"""

DISTRICT_TOTALS = """
SELECT district, sum(amount) AS total_amount, count(*) AS order_count
FROM (
    SELECT amount, (
        SELECT min(lookup_value) FROM key_lookup
        WHERE active AND key_lookup.partition_key = order_stream.partition_key
    ) AS district
    FROM order_stream
) GROUP BY district
"""

BATCH_ROLLUP = f"""
SELECT partition_key, customer_id, product, {ROLLUP_MEASURES}
FROM order_batches GROUP BY partition_key, customer_id, product
"""

CLOSED_DAILY_TOTALS = """
WITH drops AS (
    SELECT drop_no, max(max(event_time)) OVER (
        ORDER BY drop_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
    FROM order_stream GROUP BY drop_no
), dated AS (
    SELECT *, event_time::DATE AS event_day, event_time::DATE + INTERVAL 25 HOURS AS closes_at
    FROM order_stream JOIN drops USING (drop_no)
)
SELECT event_day, partition_key, sum(amount) AS total_amount, count(*) AS order_count
FROM dated
WHERE (seen_before IS NULL OR closes_at > seen_before)
    AND closes_at <= (SELECT max(event_time) FROM order_stream)
GROUP BY event_day, partition_key
"""

SKEW_AFTER_EACH_DROP = f"""
WITH so_far AS (
    SELECT drops.drop_no, partition_key, count(*) AS n
    FROM (SELECT DISTINCT drop_no FROM order_stream) drops
    JOIN order_stream ON order_stream.drop_no <= drops.drop_no
    GROUP BY ALL
)
SELECT drop_no, sum(n)::BIGINT AS row_count, count(*) AS key_count,
    first(partition_key ORDER BY n DESC, partition_key NULLS LAST) AS top_key,
    max(n) AS max_count, max(n) * count(*) / sum(n) AS skew_ratio,
    {alert_level("skew_ratio")} AS level
FROM so_far GROUP BY drop_no
"""

DISTINCT_EVENTS = (
    "SELECT DISTINCT event_id, partition_key, amount, event_time FROM order_stream"
)

DAILY_RETURN_TOTALS = f"""
SELECT headers.return_order_id IS NOT NULL AS has_header, created_on, count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity
FROM (SELECT DISTINCT * FROM return_lines) lines LEFT JOIN (
    SELECT return_order_id, min({parse_slash_date("creation_date")}) AS created_on
    FROM return_orders GROUP BY return_order_id
) headers ON lines.return_order_id = headers.return_order_id
GROUP BY ALL
"""
