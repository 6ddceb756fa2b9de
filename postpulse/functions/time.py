"""Window arithmetic on the slide grid, written as plain column expressions.

Sliding windows are ``size`` long and end at every multiple of ``slide`` epoch seconds.  A post at
time ``ts`` lies in the windows whose end ``e`` satisfies ``ts < e <= ts + size``; these are exactly
the half-open windows ``[e - size, e)`` that ``F.window(ts, size, slide)`` produces.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_seconds(value: str | datetime | int) -> int:
    """Epoch seconds of a UTC time given as ``'yyyy-MM-dd HH:mm:ss'``, a datetime or seconds."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.strptime(value, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp())


def ts_literal(seconds: int) -> Column:
    """A TIMESTAMP literal that does not depend on the session time zone."""
    return F.timestamp_seconds(F.lit(seconds))


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((x - F.pmod(x, F.lit(d))) / d).cast("long")


def pane_index(ts: Column, slide_s: int) -> Column:
    """Index of the slide-long pane holding ``ts``: ``floor(ts / slide)``."""
    return floor_div(F.unix_micros(ts), slide_s * MICROS)


def pane_end(ts: Column, slide_s: int) -> Column:
    """End of the tumbling ``slide_s`` window holding ``ts``, as a TIMESTAMP."""
    return F.timestamp_seconds((pane_index(ts, slide_s) + 1) * slide_s)


def minute_start(ts: Column) -> Column:
    return F.timestamp_seconds(pane_index(ts, 60) * 60)


def latest_windows_weight(ts: Column, as_of_s: int, n_windows: int, size_s: int, slide_s: int) -> Column:
    """How many of the newest ``n_windows`` windows ending at or before ``as_of`` hold ``ts``.

    The selected windows end on the grid in ``(as_of - n*slide, as_of]``.  A post in pane ``p``
    lies in the windows ending at panes ``p+1 .. p+k`` with ``k = size/slide``, so summing this
    weight equals summing per-window counts over the selected windows, without building them.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a whole number of slides")
    k = size_s // slide_s
    last = as_of_s // slide_s
    first = last - n_windows + 1
    p = pane_index(ts, slide_s)
    hi = F.least(p + k, F.lit(last))
    lo = F.greatest(p + 1, F.lit(first))
    return F.greatest(hi - lo + 1, F.lit(0))


def latest_windows_span(as_of_s: int, n_windows: int, size_s: int, slide_s: int) -> tuple[int, int]:
    """Post times ``[lo, hi)`` (epoch seconds) that can lie in the newest ``n_windows`` windows."""
    last_end = (as_of_s // slide_s) * slide_s
    first_end = last_end - (n_windows - 1) * slide_s
    return first_end - size_s, last_end


def hms_label(ts: Column) -> Column:
    """``HH:mm:ss`` of a TIMESTAMP in UTC, whatever the session time zone."""
    s = F.pmod(floor_div(F.unix_micros(ts), MICROS), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), (F.pmod(s, F.lit(3600)) / 60).cast("int"), F.pmod(s, F.lit(60)))


def hour_key(ts: Column) -> Column:
    """``yyyyMMddHH`` of a TIMESTAMP in UTC: the partition value of window-hour layouts."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMddHH")


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
