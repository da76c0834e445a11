"""Parameters shared by the operators, as frozen values turned into literals.

Capacity defaults are the clinic's planning rules: a 240-minute morning and afternoon, a 15-minute
consultation and exam slot, six surgeries and eight general visits per shift, Saturday off and an alert from
80% booked.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CapacityParams:
    morning_min: int = 240
    afternoon_min: int = 240
    consultation_min: int = 15
    exam_min: int = 15
    surgeries_per_shift: int = 6
    general_per_shift: int = 8
    include_saturday: bool = False
    alert_pct: int = 80


DEFAULT_CAPACITY = CapacityParams()

# Zone of the clinic's wall clock: dates and minutes of day are local, timestamps are UTC.
CLINIC_TIMEZONE = "America/Sao_Paulo"

# Reference instant of the scheduled jobs: "now" and "today" are always passed in, never read from the clock.
DEFAULT_AS_OF = dt.datetime(2026, 8, 19, 12, 0, 0)
DEFAULT_AS_OF_DATE = DEFAULT_AS_OF.date()

# Planning horizon that the whole-table reports run over: the two calendar years that the schedule spans.
HORIZON_START = dt.date(2025, 1, 1)
HORIZON_END = dt.date(2026, 12, 31)


def week_of(day: dt.date) -> tuple[dt.date, dt.date]:
    """Sunday-to-Saturday dashboard week containing ``day``."""
    start = day - dt.timedelta(days=(day.weekday() + 1) % 7)
    return start, start + dt.timedelta(days=6)
