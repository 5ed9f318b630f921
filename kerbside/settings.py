"""Tunable constants of the reliability model.

The defaults are the values the model is defined with: a seven-minute gap
ends a tracking session, a bus counts as arrived when its last ETA is at most
one minute after the next poll, and local time is UTC+8.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # A gap between two polls of a stop and service strictly above this ends a session.
    max_poll_gap_us: int = 7 * 60 * 1_000_000
    # A call's last ETA may be this much after the next poll and still count as arrived.
    arrival_tolerance_us: int = 60 * 1_000_000
    # Offset of the local wall clock from UTC, in hours.
    local_offset_hours: int = 8
    # A poll is on time when it follows the previous one within this gap.
    on_time_gap_us: int = 330 * 1_000_000
    # Nominal poll cadence.
    cadence_us: int = 5 * 60 * 1_000_000
    # A vanished bus is taken to have reappeared when a later call of its session first
    # shows an ETA at most this far from the vanished bus's last ETA.
    recovery_tolerance_us: int = 2 * 60 * 1_000_000
    # A headway at most this many minutes is a bunched bus.
    bunched_minutes: float = 2.0
    # Ordered windows over a key's history run per slice of this length, with values
    # carried across slice boundaries, so one busy key never lands in one task.
    # None runs each key's history as a single window.
    window_chunk_us: int | None = 86_400 * 1_000_000

    @property
    def local_offset_us(self) -> int:
        return self.local_offset_hours * 3600 * 1_000_000


DEFAULT_SETTINGS = Settings()

# Timetable periods by local time of day, bounds inclusive (start, end as HH:MM:SS).
# Anything outside all three, including the minute gaps between them, is 'PM off-peak'.
PERIODS = (
    ("AM peak", "06:30:00", "08:30:00"),
    ("AM off-peak", "08:31:00", "16:59:00"),
    ("PM peak", "17:00:00", "19:00:00"),
)
OTHER_PERIOD = "PM off-peak"

# Prediction horizons by rounded minutes away: label and exclusive upper bound.
HORIZONS = (
    ("0-3 min", 3),
    ("3-6 min", 6),
    ("6-10 min", 10),
    ("10-15 min", 15),
)
LAST_HORIZON = "15+ min"
