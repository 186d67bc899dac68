"""Declared schemas of the input tables. Every field is nullable and no key is enforced."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_PRICE = DecimalType(12, 2)


class SchemaMismatch(ValueError):
    """Raised when columns or types do not match the schema that a job or table declares."""


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by ``columns`` as nullable fields."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


ORDERS = build_schema(
    partition_key=_STRING,
    customer_id=_STRING,
    order_id=_LONG,
    amount=_DOUBLE,
    product=_STRING,
    order_date=_STRING,
)
ORDER_BATCHES = build_schema(*build_schema(batch_no=_INT), *ORDERS)
ORDER_EVENTS = build_schema(
    event_id=_LONG,
    partition_key=_STRING,
    amount=_DOUBLE,
    event_time=TimestampNTZType(),
    drop_no=_INT,
)
KEY_LOOKUP = build_schema(
    partition_key=_STRING, lookup_value=_STRING, active=BooleanType()
)
PRODUCT = build_schema(
    product_id=_STRING,
    product_name=_STRING,
    track_changes=_STRING,
    product_size=_INT,
    colour=_STRING,
    product_type=_STRING,
    fulfillment_route=_STRING,
    product_group=_STRING,
    supplier_number=_LONG,
    store_number=_LONG,
    selling_price=_PRICE,
    cost_price=_PRICE,
)
PRODUCT_FEED = build_schema(
    *build_schema(record_id=_LONG, file_id=_LONG, delivered_on=_DATE), *PRODUCT
)
CUSTOMER = build_schema(
    customer_id=_STRING,
    title=_STRING,
    first_name=_STRING,
    last_name=_STRING,
    email=_STRING,
    address1=_STRING,
    track_changes=_STRING,
    city=_STRING,
    postcode=_STRING,
    country=_STRING,
    onboard_date=_STRING,
    contact_number=_STRING,
)
CUSTOMER_FEED = build_schema(
    *build_schema(record_id=_LONG, delivered_on=_DATE), *CUSTOMER
)
RETURN_ORDERS = build_schema(
    return_order_id=_LONG, return_order_no=_LONG, creation_date=_STRING
)
RETURN_LINES = build_schema(
    return_line_id=_STRING,
    quantity=_INT,
    product_id=_STRING,
    return_order_id=_LONG,
    sales_order_line_id=_LONG,
    sales_order_id=_LONG,
    reason_code=_STRING,
    reason_description=_STRING,
    dispatch_date=_STRING,
)
LANDING_LINES = build_schema(
    file_name=_STRING, feed=_STRING, line_no=_LONG, line_text=_STRING
)

TABLES = {
    "raw_orders": ORDERS,
    "order_batches": ORDER_BATCHES,
    "order_stream": ORDER_EVENTS,
    "key_lookup": KEY_LOOKUP,
    "product_feed": PRODUCT_FEED,
    "customer_feed": CUSTOMER_FEED,
    "return_orders": RETURN_ORDERS,
    "return_lines": RETURN_LINES,
    "landing_lines": LANDING_LINES,
}


def require_schema(
    actual: StructType,
    expected: StructType,
    dataset_name: str,
    *,
    allow_extra: bool = False,
) -> None:
    """Raise :class:`SchemaMismatch` listing any schema differences. Column order is ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name, expected_type) != expected_type
    ]
    if not allow_extra:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaMismatch(f"{dataset_name}: {'; '.join(errors)}")
