"""Skew-resistant equi-joins.

A side that is measured to be small is broadcast. Otherwise the hot keys are spread over a grid of
salts. Adaptive Query Execution (AQE) is not sufficient: it skips skew join optimization when one
side is itself an aggregate on the join key, which most lookups are.

Join keys must have the same names and types on both sides. The result has the left columns,
followed by the non-key right columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from evenkeel.functions.salts import key_hash, row_salt
from evenkeel.functions.values import all_of
from evenkeel.operators.key_filter import BlockedBloomFilter
from evenkeel.operators.sizing import Size, materialize_with_size, measure_size
from evenkeel.operators.task_share import build_planning_sample, slices_per_share
from evenkeel.settings import MIN_HOT_ROWS, get_shuffle_partitions
from evenkeel.sources.schemas import require_schema

# Replicating right rows across salts would duplicate the unmatched ones in a right or full join.
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_KEY_HASH = "_key_hash"
_LEFT, _RIGHT = "_left_salt", "_right_salt"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    lookup_size: Size | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` with a ``lookup`` of any size that has few rows per key.

    Args:
        null_safe: Whether null keys match each other.
        lookup_size: The lookup's size or an upper bound, if the caller has already measured it.
        key_source: A DataFrame with the same keys as ``rows`` that is cheaper to scan for hot
            keys, such as the table that ``rows`` was joined from.
    """
    _validate_join_inputs(rows, lookup, on, how)
    if (lookup_size or measure_size(lookup)).fits_broadcast(rows.sparkSession):
        return plain_join(rows, broadcast(lookup), on, how, null_safe=null_safe)
    return salted_join(
        rows, lookup, on, how, null_safe=null_safe, key_source=key_source
    )


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    lookup_size: Size | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` optimized for a ``lookup`` that matches few of the ``rows``.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass are shuffled. A join that keeps unmatched rows then scans ``rows`` twice.
    """
    _validate_join_inputs(rows, lookup, on, how)
    size = lookup_size or measure_size(lookup)
    key_source = rows if key_source is None else key_source
    options = {"null_safe": null_safe, "lookup_size": size, "key_source": key_source}
    can_broadcast = size.fits_broadcast(rows.sparkSession)
    bloom_filter = (
        None if can_broadcast else BlockedBloomFilter.of(lookup, on, size.rows)
    )
    if bloom_filter is None:
        return lookup_join(rows, lookup, on, how, **options)
    candidates, unmatched = bloom_filter.split(rows)
    joined = lookup_join(candidates, lookup, on, how, **options)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` and replicating only their lookup rows."""
    _validate_join_inputs(rows, lookup, on, how)
    sample = build_planning_sample(
        (rows if key_source is None else key_source).select(*on)
    )
    if sample is None:
        return plain_join(rows, lookup, on, how, null_safe=null_safe)
    salt_grid = (
        sample.rows.groupBy(key_hash(rows.schema, on).alias(_KEY_HASH))
        .count()
        .filter(col("count") > sample.per_share)
        .select(
            _KEY_HASH,
            ceil(col("count") / sample.per_slice).cast("int").alias(_LEFT),
            lit(1).alias(_RIGHT),
        )
    )
    return _join_with_salt_grid(rows, lookup, on, how, null_safe, salt_grid)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Pass the smaller side as ``right``."""
    _validate_join_inputs(left, right, on, "inner")
    if measure_size(right).fits_broadcast(left.sparkSession):
        return plain_join(left, broadcast(right), on)
    return weighted_salted_join(left, right, on)


def weighted_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run the shuffle variant of :func:`many_to_many_join`, for inputs known to be large.

    A key can produce most of the output without being hot in either input, so the most frequent
    keys of both sides are weighted by their exact input and output row counts.
    """
    _validate_join_inputs(left, right, on, "inner")
    salt_grid = _build_salt_grid(
        left, right, on, get_shuffle_partitions(left.sparkSession)
    )
    return _join_with_salt_grid(left, right, on, "inner", False, salt_grid)


def plain_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join using the strategy Spark chooses. The other joins here return the same result."""
    key_aliases = {key: f"_other_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def flag_matched_keys(
    rows: DataFrame,
    reference: DataFrame,
    on: Sequence[str],
    flag_column: str,
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether the key exists in ``reference``."""
    keys = reference.select(*on).distinct().withColumn(flag_column, lit(True))
    joined = lookup_join(rows, keys, on, "left", key_source=key_source)
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (null-safe), shuffling them at most once."""
    keys, size = materialize_with_size(other.select(*on).distinct(), "wanted-keys")
    return sparse_join(rows, keys, on, "left_semi", null_safe=True, lookup_size=size)


def count_rows_per_join_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for every non-null key on either side."""
    combined = left.select(*on, lit(True).alias("is_left")).unionByName(
        right.select(*on, lit(False).alias("is_left"))
    )
    return _drop_null_keys(combined, on).groupBy(*on).agg(*_row_counts_per_side())


def find_hot_key_hashes(
    left: DataFrame, right: DataFrame, on: Sequence[str], num_tasks: int
) -> list[int]:
    """Return the hashes of keys whose inner join cost exceeds one task's fair share."""
    salt_grid = _build_salt_grid(left, right, on, num_tasks)
    return [row[_KEY_HASH] for row in salt_grid.collect()]


def _build_salt_grid(
    left: DataFrame, right: DataFrame, on: Sequence[str], num_tasks: int
) -> DataFrame:
    """Compute left and right salt counts for keys whose cost exceeds one task's fair share.

    Each side is replicated once per salt of the other, so the shuffle is smallest when the salt
    counts are proportional to each side's row count.
    """
    m = col("left_rows").cast("double")
    n = col("right_rows").cast("double")
    is_frequent_key = isnotnull(_KEY_HASH)
    join_cost = m + n + when(is_frequent_key, m * n).otherwise(0)
    counts = _count_frequent_keys(
        left, right, on, num_tasks * slices_per_share(num_tasks)
    )
    key_costs = left.sparkSession.createDataFrame(counts.toArrow()).withColumn(
        "work", join_cost
    )
    fair_share = key_costs.select(F.sum("work") / num_tasks).scalar()
    shares = col("work") / greatest(fair_share, lit(MIN_HOT_ROWS.of(left.sparkSession)))
    num_cells = ceil(col("shares") * slices_per_share(num_tasks))
    num_left_salts = least(num_cells, ceil(sqrt(num_cells * (m + 1) / (n + 1))))
    return (
        key_costs.withColumn("shares", shares)
        .filter(is_frequent_key & (col("shares") > 1))
        .select(
            _KEY_HASH,
            num_left_salts.cast("int").alias(_LEFT),
            ceil(num_cells / num_left_salts).cast("int").alias(_RIGHT),
        )
    )


def _count_frequent_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], keys_per_side: int
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for each side's most frequent key hashes.

    All other keys are counted together under a null hash. The large left side's frequent keys
    come from the planning sample, which avoids shuffling its full set of keys.
    """
    hashed_key = key_hash(left.schema, on).alias(_KEY_HASH)
    left_keys, right_keys = (
        _drop_null_keys(df, on).select(hashed_key) for df in (left, right)
    )
    sample = build_planning_sample(left_keys)
    top_keys = [
        keys.groupBy(_KEY_HASH)
        .count()
        .orderBy(desc("count"), _KEY_HASH)
        .limit(keys_per_side)
        for keys in (sample.rows if sample else left_keys, right_keys)
    ]
    frequent_keys = (
        DataFrame.union(*top_keys).select(col(_KEY_HASH).alias("counted")).distinct()
    )
    combined = left_keys.withColumn("is_left", lit(True)).union(
        right_keys.select("*", lit(False))
    )
    return (
        combined.join(
            broadcast(frequent_keys), col(_KEY_HASH) == col("counted"), "left"
        )
        .groupBy(col("counted").alias(_KEY_HASH))
        .agg(*_row_counts_per_side())
    )


def _row_counts_per_side() -> list[Column]:
    is_left = col("is_left")
    return [
        count_if(is_left).alias("left_rows"),
        count_if(~is_left).alias("right_rows"),
    ]


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(all_of(isnotnull(key) for key in keys))


def _join_with_salt_grid(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    salt_grid: DataFrame,
) -> DataFrame:
    """Run a salted join using the salt counts per hot key hash in ``salt_grid``.

    The grid has fewer rows than there are tasks. It is collected once to guarantee that both
    sides use the same salt counts.
    """
    hot_keys = salt_grid.toArrow()
    if not hot_keys.num_rows:
        return plain_join(left, right, on, how, null_safe=null_safe)
    salt_grid = broadcast(left.sparkSession.createDataFrame(hot_keys))
    joined = plain_join(
        _salt_and_replicate(left, on, salt_grid, drawn=_LEFT, copied=_RIGHT),
        _salt_and_replicate(right, on, salt_grid, drawn=_RIGHT, copied=_LEFT),
        [*on, _LEFT, _RIGHT],
        how,
        null_safe=null_safe,
    )
    return joined.drop(_LEFT, _RIGHT)


def _salt_and_replicate(
    df: DataFrame, on: Sequence[str], salt_grid: DataFrame, drawn: str, copied: str
) -> DataFrame:
    """Assign each row a salt in ``drawn`` and replicate it over the other side's ``copied`` salts.

    Each pair of left and right rows with the same key then matches in exactly one grid cell.
    """
    num_salts = col(drawn)
    return (
        df.withColumn(_KEY_HASH, key_hash(df.schema, on))
        .join(salt_grid, _KEY_HASH, "left")
        .withColumn(
            drawn, when(num_salts > 1, row_salt(df.schema, num_salts)).otherwise(0)
        )
        .withColumn(copied, explode(sequence(lit(0), coalesce(copied, lit(1)) - 1)))
        .drop(_KEY_HASH)
    )


def _validate_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> None:
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}, not {how!r}")
    if isinstance(on, str) or not on:
        raise ValueError("name the join keys in a non-empty list")
    require_schema(right.select(*on).schema, left.select(*on).schema, "right join keys")
