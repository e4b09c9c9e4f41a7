"""Run parameters shared by the modelling, golden and certification steps."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CertifyParams:
    """Dates and thresholds of one certification run.

    ``calendar_end`` is exclusive. The as-of date is always explicit: freshness is
    never judged against today's date, so reruns of a past day are reproducible.
    """

    as_of: dt.date
    calendar_start: dt.date
    calendar_end: dt.date
    daily_lag_days: int = 2
    monthly_lag_days: int = 31
    tolerance: float = 1e-4

    @property
    def calendar_days(self) -> int:
        return (self.calendar_end - self.calendar_start).days

    @property
    def as_of_text(self) -> str:
        return self.as_of.isoformat()

