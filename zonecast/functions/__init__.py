"""Column expressions shared by the operators.

All time helpers work on the wall clock of ``TIMESTAMP_NTZ`` columns and never
consult the session time zone, so results are identical whatever
``spark.sql.session.timeZone`` is set to, daylight-saving dates included.
"""

from zonecast.functions.time import (
    wall_clock,
    floor_to_hour,
    wall_micros,
    wall_from_micros,
    wall_to_instant,
    instant_floor_hour,
    wall_date,
    day_of_week,
    hour_end_instant,
)
from zonecast.functions.text import trimmed_lower, nfc_trimmed

__all__ = [
    "wall_clock", "floor_to_hour", "wall_micros", "wall_from_micros", "wall_to_instant",
    "instant_floor_hour", "wall_date", "day_of_week", "hour_end_instant",
    "trimmed_lower", "nfc_trimmed",
]
