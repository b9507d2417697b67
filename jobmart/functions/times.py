"""Helpers for timestamps, local dates and snapshot keys.

Results never depend on ``spark.sql.session.timeZone``: timestamps are parsed with their own UTC
offset and converted to dates by arithmetic on epoch seconds.
"""

from datetime import UTC, date, datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import as_column, parse_integer

SEOUL_TIMEZONE = "Asia/Seoul"

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:?\d\d)\z"
_RUN_STAMP_PATTERN = r"^(\d{4})(\d\d)(\d\d)(\d\d)\z"
_RUN_STAMP_FORMAT = "%Y%m%d%H"

# Minimum and maximum epoch seconds representable with a four-digit year.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


class Snapshot(NamedTuple):
    """The partition key (local date and hour) of one collection of postings."""

    day: date
    hour: int

    @property
    def number(self) -> int:
        """The value of ``snapshot_number`` for this snapshot's rows."""
        return (self.day - date(1970, 1, 1)).days * 24 + self.hour

    @classmethod
    def at(cls, timestamp: datetime, zone: str = SEOUL_TIMEZONE) -> "Snapshot":
        """Return the snapshot that contains a timezone-aware timestamp."""
        if timestamp.tzinfo is None:
            raise ValueError(f"The run time {timestamp} needs a UTC offset")
        local_time = timestamp.astimezone(ZoneInfo(zone))
        return cls(local_time.date(), local_time.hour)

    @classmethod
    def from_text(cls, day: str, hour: str) -> "Snapshot":
        """Parse a snapshot from partition values as they appear in directory names."""
        return cls(date.fromisoformat(day), int(hour))

    @classmethod
    def from_stamp(cls, run_stamp: str, zone: str = SEOUL_TIMEZONE) -> "Snapshot":
        """Parse a snapshot from a UTC ``yyyyMMddHH`` run stamp."""
        timestamp = datetime.strptime(run_stamp, _RUN_STAMP_FORMAT)
        if timestamp.strftime(_RUN_STAMP_FORMAT) != run_stamp:
            raise ValueError(
                f"The run stamp {run_stamp!r} is not of the form yyyyMMddHH"
            )
        return cls.at(timestamp.replace(tzinfo=UTC), zone)


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``±HHmm`` or ``±HH:mm`` as a timestamp; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_run_stamp(run_stamp: Column | str) -> Column:
    """Parse a UTC ``yyyyMMddHH`` run stamp as a timestamp; null if invalid."""
    run_stamp = as_column(run_stamp)
    iso_string = F.regexp_replace(run_stamp, _RUN_STAMP_PATTERN, "$1-$2-$3T$4:00:00Z")
    return F.when(run_stamp.rlike(_RUN_STAMP_PATTERN), iso_string.try_cast("timestamp"))


def epoch_to_text(seconds: Column | str) -> Column:
    """Epoch seconds, given as text, as UTC time text such as ``2025-03-10T23:30:00Z``."""
    seconds = parse_integer(seconds)
    utc_timestamp = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    iso_string = F.concat(
        F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")
    )
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), iso_string)


def to_snapshot_number(timestamp: Column | str, zone: str = SEOUL_TIMEZONE) -> Column:
    """Return the ``snapshot_number`` of the local hour that contains a timestamp."""
    return F.floor(F.unix_seconds(F.from_utc_timestamp(timestamp, zone)) / 3600)


def to_local_date(timestamp: Column | str, zone: str = SEOUL_TIMEZONE) -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    return day_of_snapshot(to_snapshot_number(timestamp, zone))


def day_of_text(text: Column | str, zone: str = SEOUL_TIMEZONE) -> Column:
    """Return the local date of a timestamp string, or null if it cannot be parsed."""
    return to_local_date(parse_time(text), zone)


def snapshot_keys(
    timestamp: Column | str, zone: str = SEOUL_TIMEZONE
) -> dict[str, Column]:
    """Return the ``snapshot_date`` and ``snapshot_hour`` of a timestamp as a mapping for ``withColumns``."""
    hours = to_snapshot_number(timestamp, zone)
    return {
        "snapshot_date": day_of_snapshot(hours),
        "snapshot_hour": hour_of_snapshot(hours),
    }


def snapshot_number() -> Column:
    """Combine ``snapshot_date`` and ``snapshot_hour`` into one number that sorts chronologically."""
    return F.unix_date("snapshot_date").cast("long") * 24 + F.col("snapshot_hour")


def day_of_snapshot(number: Column | str) -> Column:
    """Extract the date from a ``snapshot_number``."""
    return F.date_from_unix_date(F.floor(as_column(number) / 24).cast("int"))


def hour_of_snapshot(number: Column | str) -> Column:
    """Extract the hour from a ``snapshot_number``."""
    return F.pmod(number, F.lit(24)).cast("int")


def period_start(day: Column | str, grain: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week`` (starting Monday) or ``month``."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"Unknown grain {grain!r}")
    return as_column(day) if grain == "day" else F.trunc(day, grain)
