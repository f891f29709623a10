"""Parse, format and truncate timestamps in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName

_STORED_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
# ISO 8601 timestamp with a zone, in extended or basic format. Seconds and fractions are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def parse_stored_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; null if invalid."""
    zoned = F.when(
        F.rlike(text, F.lit(_STORED_TIMESTAMP_PATTERN)), F.concat(text, F.lit("Z"))
    )
    return zoned.try_cast("timestamp")


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a required ``Z`` or offset; null if invalid."""
    extended = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    with_seconds = F.replace(extended, F.lit(":."), F.lit(":00."))
    return F.when(F.rlike(text, F.lit(_ISO_TIMESTAMP_PATTERN)), with_seconds).try_cast(
        "timestamp"
    )


def stored_time_text(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to seconds."""
    return F.substring_index(_to_utc_timestamp_ntz(ts).cast("string"), ".", 1)


def utc_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, 3600))


def utc_day(ts: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return _to_utc_timestamp_ntz(ts).cast("date")


def utc_week(ts: ColumnOrName) -> Column:
    """Return the first day (Monday) of the timestamp's UTC week."""
    return F.trunc(utc_day(ts), "week")


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(ts), "month")


def _to_utc_timestamp_ntz(ts: ColumnOrName) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
