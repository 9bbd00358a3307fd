"""Date ranges and the dates used by the predefined queries. Jobs accept arbitrary dates."""

from datetime import date, timedelta


class EmptyRangeError(ValueError):
    """Raised when a date range ends before it starts."""


def day_range(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    if last < first:
        raise EmptyRangeError(f"the range ends on {last}, before its start on {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


FIRST_DAY = date(2026, 1, 1)
LAST_DAY = date(2026, 1, 5)
LOAD_DAYS = tuple(day_range(FIRST_DAY, LAST_DAY))
