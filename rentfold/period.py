"""The reporting period and SQL expressions that map dates and date ranges to its months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month `num_months` after `month`."""
    year, month_of_year = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_of_year + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months, each represented by its first day."""

    first_month: date
    last_month: date

    def __post_init__(self):
        if self.first_month.day != 1 or self.last_month.day != 1:
            raise ValueError("Months are named by their first day.")
        if self.first_month > self.last_month:
            raise ValueError("The first month lies after the last.")

    @classmethod
    def of(cls, first: str, last: str) -> Period:
        """Create a period from its first and last months in `YYYY-MM` format."""
        return cls(
            datetime.strptime(first, "%Y-%m").date(),
            datetime.strptime(last, "%Y-%m").date(),
        )

    def __len__(self) -> int:
        first, last = self.first_month, self.last_month
        return (last.year - first.year) * 12 + last.month - first.month + 1

    @property
    def months(self) -> list[str]:
        """The months as ISO date strings, as used in partition directory names."""
        return [
            add_months(self.first_month, offset).isoformat()
            for offset in range(len(self))
        ]

    @property
    def first_day(self) -> str:
        """SQL literal of the period's first day."""
        return f"date'{self.first_month}'"

    @property
    def last_day(self) -> str:
        """SQL literal of the period's last day."""
        return f"date'{add_months(self.last_month, 1) - timedelta(days=1)}'"

    @property
    def month_array(self) -> str:
        """SQL array of all months. Explode it to build a month spine without a join."""
        return f"sequence({self.first_day}, date'{self.last_month}', interval 1 month)"

    def contains(self, date_expr: str) -> str:
        """Build a SQL predicate that checks whether a date falls within the period."""
        return f"({date_expr} >= {self.first_day} and {date_expr} <= {self.last_day})"

    def months_before(self, date_expr: str) -> str:
        """Build a SQL expression counting the period's months that end before a date, or all months if it is null."""
        offset = f"(year({date_expr}) - {self.first_month.year}) * 12 + month({date_expr}) - {self.first_month.month}"
        return f"greatest(least({offset}, {len(self)}), 0)"

    def month_slice(self, start: str, stop: str) -> str:
        """Build a SQL array of the months from zero-based index `start` (inclusive) to `stop` (exclusive)."""
        return f"slice({self.month_array}, {start} + 1, greatest({stop} - {start}, 0))"

    def months_ending_within(self, start: str, end: str) -> str:
        """Build a SQL array of the months whose last day is in an inclusive date range. A null `end` is open-ended."""
        return self.month_slice(
            self.months_before(start), self.months_before(f"date_add({end}, 1)")
        )

    def months_touching(self, start: str, end: str) -> str:
        """Build a SQL array of the months that overlap an inclusive date range. A null `end` is open-ended."""
        return self.months_ending_within(start, f"last_day({end})")


DEFAULT_PERIOD = Period.of("2026-01", "2026-06")
