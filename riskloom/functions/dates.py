"""Date truncation in UTC, independent of the session time zone."""

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def utc_quarter(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC quarter."""
    return f"trunc({utc_day(timestamp)}, 'quarter')"
