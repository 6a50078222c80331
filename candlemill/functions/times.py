"""UTC time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE_MICROS = 60_000_000
MINUTE_MILLIS = 60_000
DAY_MINUTES = 1_440
DAY_MILLIS = 86_400_000

# Venues publish epochs in milliseconds or microseconds; in milliseconds this threshold is the year 2128.
MICROSECOND_EPOCHS_ABOVE = 5_000_000_000_000
# Lower bound on epoch milliseconds, to prevent timestamp overflow.
_MIN_EPOCH_MILLIS = -9_000_000_000_000_000

# Buckets are aligned to this Monday, so that weekly bars start on Mondays.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=UTC)

# Timestamps outside this range are treated as corrupt.
FIRST_VALID_TIME = datetime(1900, 1, 1, tzinfo=UTC)
LAST_VALID_TIME = datetime(9999, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
VALID_MILLIS = range(
    (FIRST_VALID_TIME - EPOCH).days * DAY_MILLIS,
    ((LAST_VALID_TIME - EPOCH).days + 1) * DAY_MILLIS,
)


def as_utc(value: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def day_number(day: date) -> int:
    """Return days since 1970-01-01. Calendars use epoch days because corrupt timestamps may overflow a Python date."""
    return (day - EPOCH.date()).days


def days_before(day: date, num_days: int) -> date:
    """Return the date ``num_days`` days before ``day``."""
    return day - timedelta(days=num_days)


def next_day(day: date) -> date:
    """Return the date after ``day``."""
    return day + timedelta(days=1)


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def date_sort_key(day: date | str) -> tuple[int, ...]:
    """Return a sort key for Spark-formatted dates, including signed years outside Python's date range."""
    return tuple(map(int, str(day).rsplit("-", 2)))


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def time_literal(value: date | datetime) -> str:
    """Format a date or datetime as a SQL timestamp literal with an explicit UTC offset."""
    return f"TIMESTAMP '{as_utc(value).isoformat()}'"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers, rounding towards negative infinity."""
    return f"(({dividend}) div {divisor} - if(({dividend}) % {divisor} < 0, 1, 0))"


def period_index(timestamp: str, minutes: int) -> str:
    """Return the number of whole ``minutes``-long periods from the epoch to a timestamp."""
    return floor_div(f"unix_micros({timestamp})", minutes * MINUTE_MICROS)


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(timestamp, DAY_MINUTES)}))"


def utc_midnight(day: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_millis(unix_date({day}) * {DAY_MILLIS}L)"


def bucket_start(timestamp: str, minutes: int | str) -> str:
    """Floor a timestamp to the start of its ``minutes``-wide bucket; the width may be a column."""
    micros = f"unix_micros({timestamp})"
    origin = f"unix_micros({time_literal(BUCKET_ORIGIN)})"
    return f"timestamp_micros({micros} - pmod({micros} - {origin}, {minutes} * {MINUTE_MICROS}L))"


def in_date_range(
    timestamp: str, first: date | None = None, last: date | None = None
) -> str:
    """Build a timestamp range filter for the UTC dates ``first`` through ``last`` that supports predicate pushdown."""
    predicates = [f"{timestamp} IS NOT NULL"]
    if first is not None:
        predicates.append(f"{timestamp} >= {time_literal(first)}")
    if last is not None:
        predicates.append(
            f"{timestamp} <= {time_literal(datetime.combine(last, time.max))}"
        )
    return f"({' AND '.join(predicates)})"


def time_span(first: int | None, last: int | None) -> tuple[str, str]:
    """Return inclusive timestamp bounds for the epoch days ``first`` through ``last``; None means unbounded."""
    day_micros = DAY_MINUTES * MINUTE_MICROS
    max_micros = 2**63 - 1
    start = -max_micros if first is None else max(first * day_micros, -max_micros)
    end = max_micros if last is None else min((last + 1) * day_micros - 1, max_micros)
    return f"timestamp_micros({start})", f"timestamp_micros({end})"


def in_dates(day: str, dates: Collection[date]) -> str:
    """Check whether a date is in ``dates``, which must not be empty."""
    return f"{day} IN ({', '.join(map(date_literal, dates))})"


def in_valid_years(timestamp: str) -> str:
    """Check whether a timestamp is within the years 1900 to 9999."""
    return in_date_range(timestamp, FIRST_VALID_TIME.date(), LAST_VALID_TIME.date())


def millis_in_valid_years(millis: str) -> str:
    """Check whether epoch milliseconds are within the years 1900 to 9999, avoiding a cast that could overflow."""
    min_millis, max_millis = (
        f"unix_millis({time_literal(bound)})"
        for bound in (FIRST_VALID_TIME, LAST_VALID_TIME)
    )
    return f"({millis} >= {min_millis} AND {millis} <= {max_millis})"


def normalize_epoch(epoch: str) -> str:
    """Convert epoch milliseconds or microseconds to a millisecond timestamp, inferring the unit from the magnitude."""
    return (
        f"timestamp_millis(CASE WHEN {epoch} > {MICROSECOND_EPOCHS_ABOVE} THEN {epoch} div 1000"
        f" WHEN {epoch} >= {_MIN_EPOCH_MILLIS} THEN {epoch} END)"
    )
