"""Wall-clock time arithmetic that is independent of the session time zone.

Pickup and drop-off times are local wall clock with no zone attached
(``TIMESTAMP_NTZ``).  Spark's ``date_trunc`` and casts between timestamp kinds
go through the session zone, which would move 02:30 on a daylight-saving night
to 03:00.  These helpers use only zone-free expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: str) -> Column:
    """A wall-clock literal such as ``"2024-01-01 00:00:00"`` as TIMESTAMP_NTZ."""
    return F.lit(text).cast("timestamp_ntz")


def floor_to_hour(c: Column | str) -> Column:
    """Floor a TIMESTAMP_NTZ to the start of its clock hour (00:59:59 -> 00:00)."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def wall_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, on the wall clock.

    ``timestamp_diff`` between two TIMESTAMP_NTZ values is calendar arithmetic,
    so no time zone is involved.
    """
    return F.timestamp_diff("MICROSECOND", wall_clock("1970-01-01 00:00:00"), _col(c))


def wall_from_micros(micros: Column | str) -> Column:
    """The TIMESTAMP_NTZ that lies so many microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", _col(micros), wall_clock("1970-01-01 00:00:00"))


def wall_to_instant(c: Column | str, utc_offset_hours: int) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as local time at a fixed UTC offset.

    Returns an instant (TIMESTAMP).  With ``utc_offset_hours=-5``,
    2024-01-01 00:00 local is 2024-01-01 05:00 UTC.
    """
    shift = -utc_offset_hours * _MICROS_PER_HOUR
    return F.timestamp_micros(wall_micros(c) + F.lit(shift))


def hour_end_instant(hour_start: Column | str, utc_offset_hours: int) -> Column:
    """The instant at which a wall-clock hour that starts at ``hour_start`` ends."""
    shift = (1 - utc_offset_hours) * _MICROS_PER_HOUR
    return F.timestamp_micros(wall_micros(hour_start) + F.lit(shift))


def instant_floor_hour(c: Column | str) -> Column:
    """Truncate an instant (TIMESTAMP) to its hour in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(
        F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("long") * F.lit(_MICROS_PER_HOUR)
    )


def wall_date(c: Column | str) -> Column:
    """The calendar date of a wall-clock TIMESTAMP_NTZ."""
    return F.to_date(_col(c))


def day_of_week(c: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6 (Spark's ``dayofweek`` would give Monday = 2)."""
    return F.weekday(_col(c))
