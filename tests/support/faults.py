"""Stopping a job at a chosen step, and making its tasks fail."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame


@contextmanager
def stopping_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Expect the block to fail just before, or just after, that call of the method."""
    original, calls = getattr(owner, method), count(1)

    def interrupted(*arguments, **options):
        if next(calls) != call:
            return original(*arguments, **options)
        if after:
            original(*arguments, **options)
        raise RuntimeError("planned stop")

    with patch.object(owner, method, interrupted), pytest.raises(
        Exception, match="planned stop"
    ):
        yield


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """The same rows, but each task's first attempt fails after it has handed on a part of them."""

    def relay(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("planned loss")

    return rows.mapInArrow(relay, rows.schema)
