"""Stopping a job just before one of its writes, as the loss of its machine would, and watching what it opens."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from arrival_stability.sources.daily_table import DailyTable
from arrival_stability.sources.warehouse import Warehouse

_WRITE_METHODS = (
    (Warehouse, "append"),
    (Warehouse, "replace"),
    (DailyTable, "replace_days"),
)


class Stopped(Exception):
    """The stop of a stream or job."""


class Killed(BaseException):
    """A stop that no job can handle. Never raise it in a stream, which would wait for its batch forever."""


@contextmanager
def stop_before_write(
    number: int, stop: type[BaseException] = Stopped
) -> Iterator[None]:
    """Let `number` table writes through, and expect the block to end with `stop` at the next."""
    writes = itertools.count()

    def guarded(write: Callable) -> Callable:
        def guard(*arguments, **keywords):
            if next(writes) >= number:
                raise stop
            return write(*arguments, **keywords)

        return guard

    with ExitStack() as patches:
        for owner, name in _WRITE_METHODS:
            patches.enter_context(
                mock.patch.object(owner, name, guarded(getattr(owner, name)))
            )
        with pytest.raises((stop, StreamingQueryException)) as raised:
            yield
        assert raised.type is stop or stop.__name__ in str(raised.value)


def list_partition_files(warehouse: Warehouse, day: str) -> list[Path]:
    """The data files that any table of the namespace has for a day."""
    return list(
        Path(warehouse.location.removeprefix("file:")).glob(f"*/*={day}/*.parquet")
    )


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Within the block, a job that opens one of these Parquet files fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)
