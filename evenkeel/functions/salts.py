"""Salt expressions that split a skewed key into several subkeys.

A salt used in a shuffle must be deterministic across task retries, or rows can be dropped or
duplicated. Unlike ``rand()``, these salts do not depend on the row order within a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def task_salt(num_salts: int) -> Column:
    """Return a salt that is constant within each input partition.

    Use this for aggregations: each task still emits one partial aggregate per key, whereas a
    per-row salt would multiply the shuffle volume by the number of salts.
    """
    validate_salt_count(num_salts)
    return spark_partition_id() % num_salts


def row_salt(schema: StructType, num_salts: Column | int) -> Column:
    """Derive a salt from the row's values and its input partition id.

    Identical rows are only guaranteed the same salt within an input partition, so even a table
    consisting of duplicates of one row is split into task-sized groups.
    """
    return pmod(xxhash64(spark_partition_id(), row_hash(schema)), num_salts).cast("int")


def row_hash(schema: StructType) -> Column:
    """Compute a 64-bit hash of a row's values and null positions."""
    values = [
        col(field.name) if _is_hashable(field.dataType) else to_json(field.name)
        for field in schema
    ]
    return xxhash64(*values, *(value.isNull() for value in values))


def key_hash(schema: StructType, keys: Sequence[str]) -> Column:
    """Hash a key of any length to 64 bits. Equal keys have equal hashes.

    Collated strings break that guarantee and are rejected.
    """
    for key in keys:
        if " collate " in schema[key].dataType.simpleString():
            raise TypeError(f"{key} has a collation; keys must compare exactly")
    return xxhash64(*keys)


def salted_key(key_col: str, salt_col: str = "salt") -> Column:
    """Return the string ``<key>_<salt>``, or null for a null key.

    Use it only as a label, since keys may themselves contain underscores.
    """
    return concat(col(key_col).cast("string"), lit("_"), col(salt_col).cast("string"))


def validate_salt_count(num_salts: int) -> None:
    if num_salts < 1:
        raise ValueError(f"the number of salts must be at least 1, not {num_salts}")


def _is_hashable(data_type: DataType) -> bool:
    """Check whether Spark can hash the type. Maps and variants are unhashable, even when nested."""
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
