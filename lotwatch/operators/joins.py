"""Join helpers that keep the large side where it is.

A lookup side (a baseline of medians, a set of band bounds) is broadcast only after its
size has been measured. Above the limit the join stays a shuffle join, which adaptive
execution can still split when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that are still cheap to ship to every executor.
DEFAULT_BROADCAST_ROWS = 500_000

_held: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


@contextmanager
def releasing() -> Iterator[None]:
    """Release at the end of the block what ``hold`` kept in the cache during it.

    Jobs run in such a block and write their results before it ends. A report returns a
    DataFrame that is computed later, so its caller opens the block around the use of it.
    """
    token = _held.set([])
    try:
        yield
    finally:
        for df in _held.get():
            df.unpersist()
        _held.reset(token)


def hold(df: DataFrame) -> DataFrame:
    """``df`` kept in the cache until the surrounding ``releasing`` block ends, or else the session."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    held = _held.get()
    if held is not None:
        held.append(kept)
    return kept


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The side is persisted and counted first, so the count is exact and the join that
    follows reuses the materialised rows instead of computing them again. A side found
    too large is released at once and joined by shuffle, so at most ``max_rows`` rows
    are ever kept in the cache by one call.
    """
    kept = hold(small)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return small
