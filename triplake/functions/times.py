"""Wall-clock trip durations and calendar parts, as Spark SQL expressions.

Trip times are ``timestamp_ntz``: the meter's local wall clock with no zone.
Durations are computed on that clock, so a trip over a daylight-saving change
lasts as long as its clock readings say, whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from triplake.schema import DROPOFF, PICKUP


def whole_seconds(ts: str) -> str:
    """Wall-clock seconds since 1970 of the time cut to the whole second (a floor).

    ``unix_timestamp`` takes the fields of a ``timestamp_ntz`` as they are, whatever the
    session time zone, but truncates toward zero. Before 1970 that is one second too late
    for a time with a fraction. (``timestampdiff`` and ``unix_micros`` would first convert
    to a zoned timestamp.)
    """
    ts = f"CAST({ts} AS TIMESTAMP_NTZ)"
    cut_up = f"{ts} < TIMESTAMP_NTZ'1970-01-01' AND second({ts}) <> pmod(unix_timestamp({ts}), 60)"
    return f"(unix_timestamp({ts}) - CAST({cut_up} AS INT))"


def event_time(ts: str) -> str:
    """A zoned timestamp whose UTC reading equals the wall clock, for watermarks
    and event-time windows (which need ``timestamp``, not ``timestamp_ntz``)."""
    return f"timestamp_seconds({whole_seconds(ts)})"


def wall_clock(epoch_seconds: str) -> str:
    """The ``timestamp_ntz`` whose wall-clock reading is the given UTC epoch second."""
    days = f"floor({epoch_seconds} / 86400)"
    secs = f"({epoch_seconds} - {days} * 86400)"
    day = f"date_add(DATE'1970-01-01', CAST({days} AS INT))"
    return (
        f"make_timestamp_ntz(year({day}), month({day}), day({day}), "
        f"CAST({secs} div 3600 AS INT), CAST(({secs} % 3600) div 60 AS INT), CAST({secs} % 60 AS INT))"
    )


def duration_minutes(pickup: str = PICKUP, dropoff: str = DROPOFF) -> str:
    """Minutes between two times, each cut to whole seconds first, to 2 decimals.

    From 00.9 s to 01.1 s is one second (0.02 min); within one second is 0. Whole seconds
    are never halfway between two hundredths of a minute, so the nearest one is the result.
    """
    return f"(floor(({whole_seconds(dropoff)} - {whole_seconds(pickup)}) / 0.6D + 0.5D) / 100D)"


def is_later(dropoff: str = DROPOFF, pickup: str = PICKUP) -> str:
    """True when the duration is positive: one second is 0.02 minutes already."""
    return f"{whole_seconds(dropoff)} > {whole_seconds(pickup)}"


def pickup_calendar(ts: str = PICKUP) -> dict[str, str]:
    """Calendar columns of a pickup time, in silver order."""
    return {
        "pickup_date": f"to_date({ts})",
        "pickup_year": f"year({ts})",
        "pickup_month": f"month({ts})",
        "pickup_day": f"dayofmonth({ts})",
        "pickup_hour": f"hour({ts})",
    }


def weekday(d: str) -> str:
    """Day of week with Monday = 0 through Sunday = 6."""
    return f"weekday({d})"


def month_start(d: str) -> str:
    return f"trunc({d}, 'MM')"


def week_start(d: str) -> str:
    """The Monday on or before the date."""
    return f"trunc({d}, 'WEEK')"


def month_label(ts: str) -> str:
    """'YYYY-MM' of a date or time."""
    return f"date_format({ts}, 'yyyy-MM')"


def date_in(d: str, start: str | None, end: str | None) -> str:
    """Inclusive date bounds; either side may be open."""
    parts = []
    if start is not None:
        parts.append(f"{d} >= DATE'{dt.date.fromisoformat(start)}'")
    if end is not None:
        parts.append(f"{d} <= DATE'{dt.date.fromisoformat(end)}'")
    return " AND ".join(parts) if parts else "TRUE"
