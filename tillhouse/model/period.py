"""Date ranges in whole UTC days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    def mondays(self) -> list[date]:
        """Return the start date of every ISO week that overlaps the period."""
        first_monday = self.start - timedelta(days=self.start.weekday())
        return [
            first_monday + timedelta(weeks=n)
            for n in range((self.end - first_monday).days // 7 + 1)
        ]
