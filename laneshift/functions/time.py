"""Event-time helpers on epoch-millisecond columns.

Windows are ``[start, start + size)`` with ``start`` a multiple of
``slide`` since the epoch. Window assignment is plain long arithmetic, so
it stays in generated code and needs no timestamp conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export time text: local wall-clock time in a fixed UTC offset.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def window_starts(ts_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ts_ms``.

    A row lies in ``ceil(size / slide)`` windows or one fewer when the
    slide does not divide the size; starts are listed in ascending order.
    """
    last = ts_ms - F.pmod(ts_ms, F.lit(slide_ms))
    n = -(-size_ms // slide_ms)
    candidates = F.array(*[last - F.lit((n - 1 - k) * slide_ms) for k in range(n)])
    return F.filter(candidates, lambda s: s > ts_ms - F.lit(size_ms))


def millis_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def ts_to_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def local_text_to_millis(text: Column, utc_offset: str = "+08:00") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` local text at a fixed UTC offset into
    epoch milliseconds; unparsable text gives null."""
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(" " + utc_offset)),
        F.lit(EXPORT_TIME_FORMAT + " XXX"),
    )
    return F.unix_millis(parsed)
