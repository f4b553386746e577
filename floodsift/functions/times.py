"""UTC timestamp arithmetic that is independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def seconds_to_micros(seconds: float) -> int:
    """Convert seconds to the nearest whole number of microseconds."""
    return round(seconds * MICROS_PER_SECOND)


def floor_to_multiple(value: str, step: int) -> str:
    """Round the value down, toward negative infinity, to a multiple of ``step``."""
    return f"({value} - pmod({value}, {step}L))"


def minute_start_us(timestamp: str) -> str:
    """Truncate a timestamp to the minute and return it as epoch microseconds."""
    return floor_to_multiple(f"unix_micros({timestamp})", MICROS_PER_MINUTE)


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO-8601 in UTC with no zone suffix, omitting microseconds when zero."""
    return f"""replace(date_format({to_utc_ntz(timestamp)}, 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSS'), '.000000')"""
