"""DuckDB SQL equivalents of the feed jobs."""

from evenkeel.plans.sql_parts import CURRENT_CUSTOMERS, parse_slash_date, union_all

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""

_CLASSIFIED_LINES = rf"""(
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'bad_quote'
        WHEN list_count(cells) = 0 THEN 'blank'
        WHEN feed = 'product' AND contains(cells[1], ';') AND list_count(cells) = 1 THEN 'control'
        WHEN len(cells) = CASE feed WHEN 'product' THEN 12 WHEN 'customer' THEN 12
            WHEN 'return_order' THEN 3 WHEN 'return_line' THEN 9 END THEN 'record'
        ELSE 'wrong_width' END AS kind
    FROM (
        SELECT *, regexp_replace(line_text, '\r\z', '') AS line, [
            nullif(trim(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ' '), '')
            FOR cell IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] AS cells
        FROM landing_lines
    )
)"""


def _cast_field_sql(index: int, field_type: str) -> str:
    field = f"cells[{index}]"
    if field_type == "text":
        return field
    if field_type.endswith("date"):
        return parse_slash_date(field, short_years=field_type == "mixed_date")
    pattern = (
        "-?[0-9]+([.][0-9]{1,2})?" if field_type.startswith("decimal") else "-?[0-9]+"
    )
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {field_type}) END"


def _parsed_lines_sql(feed: str) -> str:
    """Build SQL that parses a feed's lines into typed fields and a rejection reason, if any."""
    columns = [
        (index, *spec.split())
        for index, spec in enumerate(_FEED_FIELDS[feed].split(", "), 1)
    ]
    casts = ", ".join(
        f"{_cast_field_sql(index, field_type)} AS {name}"
        for index, name, field_type in columns
    )
    invalid_cases = " ".join(
        f"WHEN cells[{index}] IS NOT NULL AND {name} IS NULL THEN 'invalid_{name}'"
        for index, name, _ in columns
    )
    return f"""(
        SELECT feed, line_no, file_name, {casts}, CASE WHEN kind <> 'record' THEN kind
            WHEN cells[1] IS NULL THEN 'missing_{columns[0][1]}' {invalid_cases} END AS reason
        FROM {_CLASSIFIED_LINES}
        WHERE feed = '{feed}' AND kind NOT IN ('header', 'blank', 'control')
    )"""


def _valid_rows_sql(feed: str) -> str:
    return f"SELECT * EXCLUDE (feed, line_no, reason) FROM {_parsed_lines_sql(feed)} WHERE reason IS NULL"


_FEED_FIELDS = {
    "product": (
        "product_id text, product_name text, track_changes text, product_size int, colour text, "
        "product_type text, fulfillment_route text, product_group text, supplier_number bigint, "
        "store_number bigint, selling_price decimal(12,2), cost_price decimal(12,2)"
    ),
    "customer": (
        "customer_id text, title text, first_name text, last_name text, email text, "
        "address1 text, track_changes text, city text, postcode text, country text, "
        "onboard_date date, contact_number text"
    ),
    "return_order": "return_order_id bigint, return_order_no bigint, creation_date mixed_date",
    "return_line": (
        "return_line_id text, quantity int, product_id text, return_order_id bigint, "
        "sales_order_line_id bigint, sales_order_id bigint, reason_code text, "
        "reason_description text, dispatch_date mixed_date"
    ),
}

LOADED_PRODUCTS = _valid_rows_sql("product")
LOADED_CUSTOMERS = _valid_rows_sql("customer")
LOADED_RETURN_ORDERS = _valid_rows_sql("return_order")
LOADED_RETURN_LINES = _valid_rows_sql("return_line")

REJECTIONS_PER_FILE = union_all(
    f"""
    SELECT feed, file_name, reason, count(*) AS line_count, min(line_no) AS first_line_no
    FROM {_parsed_lines_sql(feed)} WHERE reason IS NOT NULL GROUP BY ALL"""
    for feed in _FEED_FIELDS
)

LINE_KINDS_PER_FILE = f"""
SELECT file_name, feed, count(*) AS line_count,
    count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'bad_quote') AS bad_quote_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'control') AS control_lines,
    count(*) FILTER (kind = 'wrong_width') AS wrong_width_lines,
    count(*) FILTER (kind = 'record') AS record_lines
FROM {_CLASSIFIED_LINES} GROUP BY file_name, feed
"""

_PRODUCT_ATTRIBUTES = """
    product_name, product_size, colour, product_type, fulfillment_route, product_group,
    supplier_number, store_number, selling_price, cost_price"""

_PRODUCT_RECORDS = """(
    SELECT * EXCLUDE (file_id) REPLACE (trim(product_name, ' ') AS product_name)
    FROM product_feed WHERE NOT contains(product_id, ';')
)"""

_CUSTOMER_ATTRIBUTES = """
    title, first_name, last_name, email, address1, city, postcode, country, onboard_date,
    contact_number"""

_CUSTOMER_RECORDS = """(
    SELECT record_id, delivered_on, customer_id, track_changes,
        trim(COLUMNS(* EXCLUDE (record_id, delivered_on, customer_id, track_changes)), ' ')
    FROM customer_feed WHERE customer_id IS NOT NULL
)"""


def _latest(records: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (record_id, delivered_on),
        min(delivered_on) OVER (PARTITION BY {key}) AS first_seen, delivered_on AS last_seen
    FROM {records}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivered_on DESC, record_id DESC) = 1
    """


def _latest_per_delivery_sql(records: str, key: str, attributes: str) -> str:
    """Build SQL for each key's latest record per delivery, flagging changes from the prior one."""
    return f"""(
    SELECT *, row_number() OVER in_turn = 1 AS is_first,
        ({attributes}) IS DISTINCT FROM lag(({attributes})) OVER in_turn AS differs
    FROM (
        SELECT *, count(*) OVER delivery AS records FROM {records}
        WINDOW delivery AS (PARTITION BY {key}, delivered_on)
        QUALIFY record_id = max(record_id) OVER delivery
    ) WINDOW in_turn AS (PARTITION BY {key} ORDER BY delivered_on)
    )"""


def _history_sql(records: str, key: str, attributes: str) -> str:
    return f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (is_first OR (differs AND track_changes = 'Y'))
            OVER (PARTITION BY {key} ORDER BY delivered_on) AS version
        FROM {_latest_per_delivery_sql(records, key, attributes)}
    ), versions AS (
        SELECT *, min(delivered_on) OVER one_version AS valid_from FROM numbered
        WINDOW one_version AS (PARTITION BY {key}, version)
        QUALIFY delivered_on = max(delivered_on) OVER one_version
    )
    SELECT {key}, version::INT AS version, valid_from,
        lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to,
        valid_to IS NULL AS is_current, {attributes}
    FROM versions
    """


LATEST_PRODUCTS = _latest(_PRODUCT_RECORDS, "product_id")

PRODUCT_VERSIONS = _history_sql(_PRODUCT_RECORDS, "product_id", _PRODUCT_ATTRIBUTES)

LATEST_CUSTOMERS = f"""
SELECT customer_id, title, first_name, last_name, email, address1,
    trim(track_changes, ' ') AS track_changes, city, postcode, country,
    {parse_slash_date("onboard_date", short_years=False)} AS onboard_date,
    contact_number, first_seen, last_seen
FROM ({_latest(_CUSTOMER_RECORDS, "customer_id")})
"""

CUSTOMER_VERSIONS = _history_sql(_CUSTOMER_RECORDS, "customer_id", _CUSTOMER_ATTRIBUTES)

CHANGES_PER_DELIVERY = f"""
SELECT delivered_on, sum(records)::BIGINT AS record_count, count(*) FILTER (is_first) AS inserted,
    count(*) FILTER (differs AND NOT is_first) AS updated,
    count(*) FILTER (NOT differs) AS unchanged, sum(records - 1)::BIGINT AS superseded
FROM {_latest_per_delivery_sql(_PRODUCT_RECORDS, "product_id", _PRODUCT_ATTRIBUTES)} GROUP BY delivered_on
"""

KEY_CONFLICTS = f"""
SELECT delivered_on, product_id, count(*) AS record_count,
    count(DISTINCT ({_PRODUCT_ATTRIBUTES})) AS variant_count, max(record_id) AS winning_record_id,
    first(product_name ORDER BY record_id DESC) AS winning_name
FROM {_PRODUCT_RECORDS} GROUP BY delivered_on, product_id HAVING variant_count > 1
"""

CONTROL_TOTALS = """
WITH counted AS (
    SELECT file_id, count(*) FILTER (contains(product_id, ';')) AS control_rows,
        count(*) FILTER (NOT contains(product_id, ';')) AS record_count,
        max(product_id) FILTER (contains(product_id, ';')) AS control
    FROM product_feed GROUP BY file_id
)
SELECT file_id, control_rows, record_count,
    CASE WHEN control_rows = 1 AND control[7:10] <> '0000'
        AND regexp_full_match(control, '[0-9]{2}-[0-9]{2}-[0-9]{4};[0-9]{1,9}')
        THEN try_cast(concat_ws('-', control[7:10], control[4:5], control[1:2]) AS DATE)
    END AS declared_on,
    CASE WHEN declared_on IS NOT NULL THEN try_cast(control[12:] AS BIGINT) END AS declared_count,
    CASE WHEN control_rows = 0 THEN 'missing' WHEN declared_on IS NULL THEN 'invalid'
        WHEN declared_count = record_count THEN 'ok' ELSE 'mismatch' END AS status
FROM counted
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE customers AS (
    SELECT customer_id, regexp_replace(contact_number, '[^0-9]', '', 'g') AS phone,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM {CURRENT_CUSTOMERS}
), stars(spoke, hub) AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address)
    FROM customers WHERE address <> ''
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY phone)
    FROM customers WHERE regexp_matches(phone, '[1-9]')
), links(here, there) AS (
    SELECT spoke, hub FROM stars UNION SELECT hub, spoke FROM stars
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT customer_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
"""


def _lineage_sql(
    feed: str, key: str, existing_records: str, row_count_expr: str
) -> str:
    order_by_latest = "ORDER BY file_name DESC NULLS LAST, line_no DESC"
    return f"""
    SELECT '{feed}' AS feed, {key}::VARCHAR AS business_id, {row_count_expr}::BIGINT AS stored_rows,
        first(file_name {order_by_latest}) AS file_name, first(line_no {order_by_latest}) AS line_no
    FROM (
        SELECT {key}, file_name, line_no FROM {_parsed_lines_sql(feed)} WHERE reason IS NULL
        UNION ALL SELECT {key}, NULL, NULL FROM {existing_records}
    ) GROUP BY {key}"""


STORED_ID_LINEAGE = union_all(
    [
        _lineage_sql("product", "product_id", _PRODUCT_RECORDS, "1"),
        _lineage_sql("customer", "customer_id", _CUSTOMER_RECORDS, "1"),
        _lineage_sql("return_order", "return_order_id", "return_orders", "count(*)"),
        _lineage_sql("return_line", "return_line_id", "return_lines", "count(*)"),
    ]
)
