"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

ORDER_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_order_date(text: Column) -> Column:
    """Parse `text` as a UTC timestamp in strict `yyyy-MM-dd HH:mm:ss` format. Return null if it is invalid."""
    return F.when(
        text.rlike(ORDER_DATE_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_order_date(timestamp: Column) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    return to_utc_ntz(timestamp).cast("string")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert `timestamp` to a UTC `timestamp_ntz`, truncated to the second."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def to_local_ntz(timestamp: Column, time_zone: Column) -> Column:
    """Convert `timestamp` to local time in the IANA `time_zone`, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), time_zone, to_utc_ntz(timestamp))


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS
    )


def floor_seconds(timestamp: Column, interval_seconds: int) -> Column:
    """Return `timestamp` in epoch seconds, rounded down to a multiple of `interval_seconds`."""
    seconds = F.unix_seconds(timestamp)
    return seconds - F.pmod(seconds, F.lit(interval_seconds))


def floor_time(timestamp: Column, interval_seconds: int) -> Column:
    """Round `timestamp` down to the start of its `interval_seconds` window."""
    return F.timestamp_seconds(floor_seconds(timestamp, interval_seconds))


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def day_start(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def week_start(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))
