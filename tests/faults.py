"""Fault injection helpers for testing crash recovery and task retries."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from pathlib import Path
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame

from evenkeel.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_before_commit(number: int = 1) -> AbstractContextManager:
    """Fail the nth update in the ``with`` block after its rows are written, before the commit."""
    return _inject_crash(files, "publish_text", number)


def crash_while_publishing(file: int) -> AbstractContextManager:
    """Fail just before the nth file in the ``with`` block is published to a ``ManagedFolder``."""
    return _inject_crash(files.ManagedFolder, "publish_file", file)


def _inject_crash(
    target: object, function_name: str, number: int
) -> AbstractContextManager:
    publish = getattr(target, function_name)
    call_counter = count(1)

    def publish_or_crash(*args) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash("stopped before the commit")
        publish(*args)

    return mock.patch.object(target, function_name, publish_or_crash)


def remove_last_commit(checkpoint: str) -> None:
    """Delete a stopped stream's last commit to simulate a crash just after writing its output."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first task attempt of each even-numbered partition.

    The task fails after emitting all its rows, and its retry reverses the rows of each batch.
    """

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch[::-1] if task_context.attemptNumber() else batch
        if task_context.partitionId() % 2 == 0 and not task_context.attemptNumber():
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
