"""Log job progress and failures to the ``evenkeel`` logger."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, size, when
from pyspark.sql.types import ArrayType, StructField

log = logging.getLogger("evenkeel")

PREVIEW_ROWS = 20
_MAX_PREVIEW_ITEMS = 10


class StepFailed(RuntimeError):
    """Raised when a named job step fails. The original exception is chained as ``__cause__``."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"{step} failed: {cause}")
        self.step = step


@contextmanager
def reported(step: str) -> Iterator[None]:
    """Log any exception raised in the block and re-raise it as :class:`StepFailed`."""
    try:
        yield
    except Exception as cause:
        error = StepFailed(step, cause)
        log.error("%s", error)
        raise error from cause


def show(title: str, df: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    """Log the first rows of a DataFrame as an aligned table."""
    preview_rows = df.limit(rows).select(*map(_preview_column, df.schema)).collect()
    cells = [df.columns, *([str(value) for value in row] for row in preview_rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ("  ".join(map(str.ljust, line, widths)).rstrip() for line in cells)
    log.info("%s\n%s", title, "\n".join(lines))


def _preview_column(field: StructField) -> Column:
    """Replace long arrays with their length to avoid collecting a hot key's array to the driver."""
    column = col(f"`{field.name}`")
    if not isinstance(field.dataType, ArrayType):
        return column
    size_label = format_string("(%d items)", size(column))
    return when(size(column) > _MAX_PREVIEW_ITEMS, size_label).otherwise(
        column.cast("string")
    )
