"""Arrow batch utilities for tasks: size-bounded slices, flat buffers and worker-local state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.settings import overridden

T = TypeVar("T")

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 512 * 1024

BATCH_BYTES = 4 * SLICE_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about ``BATCH_BYTES``.

    By default a batch holds up to 10,000 documents. Each running task keeps several off-heap
    copies of it, even though it processes only one slice at a time.
    """
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each slice of ``df``, which must have a ``text`` column.

    ``transform`` returns a dict of output columns keyed by name.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slices(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(transform(batch_slice), arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices whose text exceeds ``slice_bytes`` by at most one document."""
    # Freeing a block this large makes the C allocator retain its heap between slices.
    np.empty(30 * 1024 * 1024, np.uint8)
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        for start, end in pairwise(find_run_offsets(cumulative_bytes // slice_bytes)):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, so that reused workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_utf8(strings: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark does not reject, with U+FFFD."""
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        raw = strings.cast(pa.binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw])
    return strings


def flatten_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values of a string or binary array, and their offsets."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


class WorkerLocal(Generic[T]):
    """An object that is lazily initialized once per Python worker and reused across tasks.

    Intended for caches, whose contents affect a task's performance but never its result.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._holder = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        state = self._holder.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
            release_memory()
        return state["built"]
