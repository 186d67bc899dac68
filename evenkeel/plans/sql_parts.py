"""DuckDB SQL fragments shared by the ``sql`` modules."""


def parse_iso_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"
    )


def parse_slash_date(expr: str, short_years: bool = True) -> str:
    expr = f"trim({expr}, ' ')"
    day, month, year = (f"split_part({expr}, '/', {part})" for part in (1, 2, 3))
    year_pattern = "[0-9]{4}|[0-9]{2}" if short_years else "[0-9]{4}"
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/({year_pattern})')"
        f" AND {year} <> '0000'"
        f" THEN try_cast(concat_ws('-', lpad({year}, 4, '20'), {month}, {day}) AS DATE) END"
    )


def alert_level(ratio: str) -> str:
    return f"CASE WHEN {ratio} > 10 THEN 'CRITICAL' WHEN {ratio} > 3 THEN 'WARNING' ELSE 'OK' END"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


ORDER_COLUMNS = "partition_key, customer_id, order_id, amount, product, order_date"

ORDER_DAY = parse_iso_date("order_date")

ALL_ORDERS = f"""(
    SELECT batch_no, {ORDER_COLUMNS} FROM order_batches
    UNION ALL SELECT NULL, {ORDER_COLUMNS} FROM raw_orders
)"""

CURRENT_PRODUCTS = """(
    SELECT * FROM product_feed WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY delivered_on DESC, record_id DESC) = 1
)"""

CURRENT_CUSTOMERS = """(
    SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY delivered_on DESC, record_id DESC) = 1
)"""
