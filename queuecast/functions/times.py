"""``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_literal("1970-01-01"), timestamp)


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``2025-03-08`` or ``2025-03-08 12:30:00``."""
    return F.lit(text).cast("timestamp_ntz")
