"""UTC timestamp arithmetic, parsing and formatting, based on epoch time to avoid zone effects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def floor_time(timestamp: ColumnLike, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )


def utc_date(timestamp: ColumnLike) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_iso_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO-8601 timestamp ending in `Z` or an offset; return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def time_from_clock(text: ColumnLike) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a UTC timestamp; return null for any other input."""
    text = as_column(text)
    return F.when(
        text.rlike(_DATETIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_precise_timestamp(timestamp: ColumnLike) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` in UTC, plus fractional seconds without trailing zeros."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (
        epoch + F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    ).cast("string")


def format_timestamp(timestamp: ColumnLike) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    return F.substring_index(format_precise_timestamp(timestamp), ".", 1)


def format_http_date(timestamp: ColumnLike) -> Column:
    """UTC text such as `Mon, 01 Jan 2024 00:00:01 GMT`."""
    date_text = F.date_format(utc_date(timestamp), "EEE, dd MMM yyyy ")
    return F.concat(
        date_text,
        F.substring_index(format_timestamp(timestamp), " ", -1),
        F.lit(" GMT"),
    )
