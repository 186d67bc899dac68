"""Tests for Arrow batch size limits and memory release in Python workers."""

from unittest import mock

import pyarrow as pa

from evenkeel.llm import batches


def test_arrow_batch_size_is_limited_for_long_documents(spark):
    def measure_batches(input_batches):
        for batch in input_batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    docs = spark.range(2000, numPartitions=1).selectExpr(
        "id || repeat('a', 5000) AS text"
    )
    with batches.limit_arrow_batch_size(spark):
        batch_sizes = docs.mapInArrow(
            measure_batches, "rows long, bytes long"
        ).collect()
    assert sum(batch.rows for batch in batch_sizes) == 2000
    assert max(batch.bytes for batch in batch_sizes) < 1.1 * batches.BATCH_BYTES


def test_memory_is_released_after_the_last_slice():
    with mock.patch.object(batches, "release_memory") as mock_release:
        assert len(list(batches.slices([pa.record_batch({"text": ["a"]})] * 2))) == 2
    mock_release.assert_called_once()
