"""UTC date and time expressions, independent of the session time zone."""

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / {HOUR_SECONDS}) * {HOUR_SECONDS})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY_SECONDS})))"
