"""A Bloom filter of join keys that can be broadcast even when the keys themselves are too large."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from evenkeel.functions.salts import key_hash
from evenkeel.functions.values import all_of
from evenkeel.settings import BROADCAST_BYTES, BROADCAST_ROWS
from evenkeel.sources.workspace import materialize

_HASH, _BLOCK = "_filter_hash", "_filter_block"
_WORD_COLUMNS = [f"_filter_word_{index}" for index in range(4)]
_BLOCK_BYTES = 8 * (1 + len(_WORD_COLUMNS))

# The false positive rate is under 1% at the default load and over 50% at the maximum load.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 16, 90


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored in up to ``blocks`` rows. Each key sets two bits per word of one row."""

    bits: DataFrame
    blocks: int
    on: Sequence[str]

    @classmethod
    def of(
        cls,
        keys_df: DataFrame,
        on: Sequence[str],
        key_count: int,
        keys_per_block: int = _KEYS_PER_BLOCK,
    ) -> BlockedBloomFilter | None:
        """Build a filter, or return ``None`` if none within the broadcast limits is selective enough.

        Args:
            keys_per_block: Target number of keys per block. Lower values reduce false positives.
        """
        spark = keys_df.sparkSession
        max_blocks = (
            min(BROADCAST_ROWS.of(spark), BROADCAST_BYTES.of(spark) // _BLOCK_BYTES) - 1
        )
        num_blocks = min(math.ceil(key_count / keys_per_block), max_blocks)
        if not 0 < key_count <= num_blocks * _MOST_KEYS_PER_BLOCK:
            return None
        words = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
        bits = _with_block(keys_df, on, num_blocks).groupBy(_BLOCK).agg(*words)
        return cls(materialize(bits, "key-filter"), num_blocks, on)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        joined = _with_block(df, self.on, self.blocks).join(
            broadcast(self.bits), _BLOCK, "left"
        )
        might_match = all_of(
            col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in _bit_masks().items()
        )
        temp_columns = _HASH, _BLOCK, *_WORD_COLUMNS
        return joined.filter(might_match).drop(*temp_columns), joined.filter(
            ~might_match
        ).drop(*temp_columns)


def _with_block(df: DataFrame, on: Sequence[str], num_blocks: int) -> DataFrame:
    hashed = df.withColumn(_HASH, key_hash(df.schema, on))
    return hashed.withColumn(_BLOCK, pmod(_HASH, lit(num_blocks)))


def _bit_masks() -> dict[str, Column]:
    """Return a key's bit mask per word. Each bit position uses six of the hash's upper 48 bits."""
    bits = [
        f"shiftleft(1L, int(shiftright({_HASH}, {shift}) & 63))"
        for shift in range(16, 64, 6)
    ]
    return {
        word: expr(f"{a} | {b}")
        for word, a, b in zip(_WORD_COLUMNS, bits[::2], bits[1::2])
    }
