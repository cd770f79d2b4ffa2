"""UTC calendar arithmetic that is independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    to_timestamp_ntz,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column, integer_divide

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Start of years 0 and 10000, in microseconds since the epoch.
_YEAR_0_MICROS = -62_167_219_200 * 10**6
_YEAR_10000_MICROS = 253_402_300_800 * 10**6

_RFC3339_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"


def utc(year: int, month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def first_of_month(moment: datetime, month_offset: int = 0) -> datetime:
    moment = as_utc(moment)
    year, month = divmod(moment.year * 12 + moment.month - 1 + month_offset, 12)
    return utc(year, month + 1)


def month_before(moment: datetime) -> datetime:
    """Return the same day and time one month earlier, clamped to the end of that month."""
    current_month_start = first_of_month(moment)
    return min(
        first_of_month(moment, -1) + (as_utc(moment) - current_month_start),
        current_month_start,
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(moment) - EPOCH)))


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration. Adding an interval would follow DST changes in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def floor_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Round `timestamp` down to an epoch-aligned multiple of `duration`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def ceil_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Round `timestamp` up to an epoch-aligned multiple of `duration`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(to_micros(duration)))
    )


def interval_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the epoch-based index of the interval of length `duration` containing `timestamp`."""
    return integer_divide(
        unix_micros(floor_time(timestamp, duration)), lit(to_micros(duration))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(interval_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return pmod(interval_number(timestamp, HOUR), lit(24)).cast("int")


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of `date`."""
    return timestamp_micros(unix_date(date).cast("bigint") * to_micros(DAY))


def month_start(timestamp: ColumnOrName) -> Column:
    return utc_midnight(trunc(utc_date(timestamp), "month"))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string into a timestamp truncated to microseconds; null if invalid.

    The offset is applied manually because RFC 3339 allows up to 23:59, but Spark only 18:00.
    """
    is_utc = text.endswith("Z")
    local_text = left(text, length(text) - when(is_utc, 1).otherwise(6))
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = substring(text, -5, 2).try_cast("bigint") * 60
    offset_minutes += substring(text, -2, 2).try_cast("bigint")
    offset_micros = when(is_utc, 0).otherwise(sign * offset_minutes * to_micros(MINUTE))
    local_micros = unix_micros(concat(local_text, lit("Z")).try_cast("timestamp_ltz"))
    return when(
        text.rlike(_RFC3339_PATTERN), timestamp_micros(local_micros - offset_micros)
    )


def format_rfc3339(timestamp: ColumnOrName) -> Column:
    """Format a timestamp to round-trip through `parse_rfc3339`; null if it is not representable.

    The output is in UTC unless an offset is needed to keep the year within 0000 to 9999.
    """
    epoch_micros = unix_micros(timestamp)
    max_offset = to_micros(DAY - MINUTE)

    def select_by_range(below: object, within: object, above: object) -> Column:
        return (
            when(epoch_micros < _YEAR_0_MICROS, below)
            .when(epoch_micros >= _YEAR_10000_MICROS, above)
            .otherwise(within)
        )

    # Use TIMESTAMP_NTZ, because formatting a regular timestamp would apply the session time zone.
    local_micros = epoch_micros + select_by_range(max_offset, 0, -max_offset)
    local_timestamp = timestamp_add(
        "MICROSECOND", local_micros, to_timestamp_ntz(lit("1970"))
    )
    local_text = replace(local_timestamp.cast("string"), lit(" "), lit("T"))
    text = concat(local_text, select_by_range("+23:59", "Z", "-23:59"))
    return when(
        epoch_micros.between(
            _YEAR_0_MICROS - max_offset, _YEAR_10000_MICROS + max_offset - 1
        ),
        text,
    )


@dataclass(frozen=True)
class Period:
    """A half-open time range, [start, end)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))
        if self.end < self.start:
            raise ValueError(
                f"The period ends at {self.end}, before its start {self.start}."
            )

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        start = utc(year, month)
        return cls(start, first_of_month(start, 1))

    @classmethod
    def month_to_date(cls, as_of: datetime) -> "Period":
        return cls(first_of_month(as_of), as_of)

    @classmethod
    def before(cls, end: datetime) -> "Period":
        """Return the period covering all time before `end`."""
        return cls(datetime.min, end)

    def contains(self, timestamp: ColumnOrName) -> Column:
        timestamp = as_column(timestamp)
        return (timestamp >= instant(self.start)) & (timestamp < instant(self.end))

    def count(self, duration: timedelta) -> int:
        """Return the number of whole intervals of length `duration` that fit in the period."""
        return (self.end - self.start) // duration

    def whole_days(self) -> "Period":
        """Return the period expanded to UTC day boundaries."""
        return Period(
            self.start - (self.start - EPOCH) % DAY, self.end + (EPOCH - self.end) % DAY
        )

    def whole_months(self) -> "Period":
        """Return the period expanded to calendar month boundaries."""
        starts = self.month_starts()
        return Period(starts[0], first_of_month(starts[-1], 1))

    def month_starts(self) -> list[datetime]:
        """Return the start of each month that overlaps the period."""
        starts = [first_of_month(self.start)]
        while first_of_month(starts[-1], 1) < self.end:
            starts.append(first_of_month(starts[-1], 1))
        return starts
