"""UTC date and time arithmetic, computed on epoch values to be independent of session settings."""

from datetime import UTC, datetime, timedelta

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# A timestamp is a 64-bit count of microseconds.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_datetime = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware_datetime - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )


def day_span(day: str) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of a day given as yyyy-mm-dd."""
    start = datetime.fromisoformat(day)
    return start, start + timedelta(days=1)


def month_span(yyyymm: int | str) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of a month."""
    year, month = divmod(int(yyyymm), 100)
    return datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)


def timestamp_literal(moment: datetime) -> str:
    """Convert a datetime to a constant SQL timestamp expression."""
    return f"timestamp_micros({epoch_micros(moment)})"


def utc_date(time: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({time}) / {SECONDS_PER_DAY})))"


def utc_month(time: str) -> str:
    """Return the UTC month of a timestamp as a yyyymm integer."""
    return f"(year({utc_date(time)}) * 100 + month({utc_date(time)}))"


def in_month(time: str, yyyymm: int) -> str:
    """Check whether a timestamp is in a UTC month, using a range predicate for data skipping."""
    start, end = month_span(yyyymm)
    return (
        f"({time} >= {timestamp_literal(start)} AND {time} < {timestamp_literal(end)})"
    )


def truncate_to_utc_hour(time: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = f"unix_seconds({time})"
    return f"timestamp_seconds({seconds} - pmod({seconds}, {SECONDS_PER_HOUR}))"


def truncate_to_millis(time: str) -> str:
    """Truncate a timestamp to milliseconds, the precision of Gold tables and marts."""
    return f"date_trunc('millisecond', {time})"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp; null on overflow (beyond about 290,000 years)."""
    in_range = f"{millis} >= {-_MAX_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}"
    return f"if({in_range}, timestamp_millis({millis}), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND})"


def format_iso_timestamp(time: str) -> str:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2025-01-02T03:04:05.120000Z``."""
    # Unlike date_format, the JSON writer takes its time zone as an option.
    options = """map('timeZone', 'UTC', 'timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")"""
    return f"get_json_object(to_json(named_struct('at', {time}), {options}), '$.at')"
