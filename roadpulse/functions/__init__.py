"""Column expressions shared by operators: heading, progress, event time, speed units."""

from roadpulse.functions.columns import (
    EPOCH_OFFSET_SECONDS,
    METRES_PER_SECOND_TO_MPH,
    east,
    event_time,
    mph,
    progress,
)

__all__ = [
    "EPOCH_OFFSET_SECONDS",
    "METRES_PER_SECOND_TO_MPH",
    "east",
    "event_time",
    "mph",
    "progress",
]
