from datetime import date, timedelta

import pytest

from rentfold.period import Period, add_months
from tests.support.results import collect_rows
from tests.support.tables import create_df

WINTER = Period.of("2023-12", "2024-02")


def test_months_span_year_boundary():
    assert WINTER.months == ["2023-12-01", "2024-01-01", "2024-02-01"]
    assert WINTER.last_day == "date'2024-02-29'"


@pytest.mark.parametrize(
    "first, last",
    [(date(2026, 2, 1), date(2026, 1, 1)), (date(2026, 1, 2), date(2026, 2, 1))],
)
def test_period_rejects_reversed_or_mid_month_bounds(first, last):
    with pytest.raises(ValueError):
        Period(first, last)


def test_date_ranges_map_to_covered_months(spark):
    days = [
        add_months(date(2023, 11, 1), month) + timedelta(offset)
        for month in range(6)
        for offset in (-2, -1, 0)
    ]
    ranges = [
        (start, end)
        for start in days
        for end in [*days, None]
        if end is None or start <= end
    ]
    month_ends = {
        month: add_months(month, 1) - timedelta(1)
        for month in map(date.fromisoformat, WINTER.months)
    }
    rows = collect_rows(
        create_df(spark, ranges, "first date, last date"),
        "*",
        f"{WINTER.months_ending_within('first', 'last')} as ending",
        f"{WINTER.months_touching('first', 'last')} as touching",
    )
    for start, end, ending_within, overlapping in rows:
        assert ending_within == [
            month
            for month, last in month_ends.items()
            if start <= last <= (end or date.max)
        ]
        assert overlapping == [
            month
            for month, last in month_ends.items()
            if start <= last and month <= (end or date.max)
        ]
