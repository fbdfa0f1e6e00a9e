"""Job settings: the month being validated and the constants of the reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Period:
    """A half-open range of pickup times ``[start, end)`` at day resolution."""

    start: dt.date
    end: dt.date

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        nxt = dt.date(year + month // 12, month % 12 + 1, 1)
        return cls(dt.date(year, month, 1), nxt)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def label(self) -> str:
        """``YYYY-MM`` of the first day, the name a monthly load goes by."""
        return f"{self.start.year:04d}-{self.start.month:02d}"

    def weekday_counts(self) -> dict[int, int]:
        """Calendar dates per ISO weekday (Monday 1 .. Sunday 7) in the period."""
        full, rest = divmod(self.days, 7)
        first = self.start.isoweekday()
        return {d: full + (1 if (d - first) % 7 < rest else 0) for d in range(1, 8)}


# Payment codes of the trip records and their published labels.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
# Label for any other code, NULL included.
OTHER_PAYMENT_LABEL = "Undocumented code"

# The two main airport pickup zones.
AIRPORT_ZONES: tuple[int, ...] = (58, 211)


@dataclass(frozen=True)
class MonthConfig:
    """Everything a monthly run depends on; defaults describe January 2025."""

    period: Period = field(default_factory=lambda: Period.month(2025, 1))
    passengers: tuple[int, int] = (1, 6)
    location_ids: tuple[int, int] = (1, 263)
    cut_date: dt.date = dt.date(2025, 1, 5)
    before_label: str = "Before congestion pricing (Jan 1-4)"
    after_label: str = "After congestion pricing (Jan 5-31)"
    card_payment_type: int = 1
    card_min_trips: int = 5000
    top_k: int = 15
    top_k_per_borough: int = 3
    hour_band: tuple[int, int] = (15, 21)
    revenue_cuts: tuple[int, ...] = (5, 10, 20, 50, 100)
    zone_group: tuple[int, ...] = AIRPORT_ZONES

    def for_period(self, period: Period) -> "MonthConfig":
        """The same settings validated against another month."""
        from dataclasses import replace

        return replace(self, period=period)
