"""Date and time expressions for local (wall-clock) timestamps.

All timestamps are timezone-naive. ``date_trunc``, ``date_format``, ``timestamp_diff`` and
``to_timestamp`` convert such values through the session time zone, which shifts times in the
spring daylight saving time (DST) gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when, year

from spokecast.functions.literals import sql_string, sql_string_array

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SHORT_WEEKDAYS = tuple(name[:3] for name in WEEKDAYS)
SHORT_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
HOURS_PER_WEEK = 168
ISO_8601 = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

_YEAR = r"(?!0000)\d{4}"
_ISO_TRIP_TIME = rf"^{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
_SLASHED_TRIP_TIME = rf"^\d\d?/\d\d?/{_YEAR} \d\d?:\d\d(:\d\d)?\z"
_WEATHER_TIME = rf"^{_YEAR}-\d\d-\d\dT\d\d:\d\d\z"


def timestamp_at_hour(date: str, hour: str) -> Column:
    """Return the timestamp at the start of ``hour`` on ``date``."""
    return expr(f"CAST({date} AS TIMESTAMP_NTZ) + {hour} * INTERVAL 1 HOUR")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_at_hour(f"CAST({timestamp} AS DATE)", f"hour({timestamp})")


def to_epoch_hour(timestamp: str) -> Column:
    """Return whole hours since 1970-01-01 00:00, treating every day as 24 hours."""
    return expr(f"unix_date(CAST({timestamp} AS DATE)) * 24L + hour({timestamp})")


def from_epoch_hour(epoch_hour: str) -> Column:
    """Convert an epoch hour to a timestamp; the inverse of :func:`to_epoch_hour`."""
    return timestamp_at_hour("DATE '1970-01-01'", epoch_hour)


def hour_of_week(timestamp: str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return expr(f"weekday(CAST({timestamp} AS DATE)) * 24 + hour({timestamp})")


def label_at(index: str, labels: Sequence[str]) -> Column:
    """Return the label at a zero-based index."""
    return expr(f"get({sql_string_array(labels)}, CAST({index} AS INT))")


def weekday_name(dow: str) -> Column:
    """Return the full English name for a weekday number, where 0 is Monday."""
    return label_at(dow, WEEKDAYS)


def parse_trip_time(text: str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a trip timestamp, returning null if no format matches.

    Accepts ``yyyy-MM-dd HH:mm:ss[.ffffff]``, ``M/d/yyyy H:mm[:ss]`` and any ``extra_formats``,
    which are Spark datetime patterns without a time zone. The regexes validate the format, and
    the cast rejects invalid dates and times.
    """
    default_parsed = expr(rf"""try_cast(CASE
            WHEN {text} RLIKE r'{_ISO_TRIP_TIME}' THEN {text}
            WHEN {text} RLIKE r'{_SLASHED_TRIP_TIME}'
                THEN regexp_replace({text}, r'^(\d+)/(\d+)/(\d+)', '$3-$1-$2')
        END AS TIMESTAMP_NTZ)""")
    return coalesce(
        default_parsed,
        *(_parse_local_timestamp(text, pattern) for pattern in extra_formats),
    )


def _parse_local_timestamp(text: str, pattern: str) -> Column:
    """Parse to ``TIMESTAMP_NTZ`` via UTC, as Spark's null-on-error parser only returns instants."""
    instant = f"try_to_timestamp(concat({text}, ' Z'), {sql_string(f'{pattern} X')})"
    time = expr(
        f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({instant}) * INTERVAL 0.000001 SECOND"
    )
    return when(year(time).between(1, 9999), time)


def parse_weather_time(text: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm``, returning null for any other input."""
    return expr(
        f"try_cast(IF({text} RLIKE r'{_WEATHER_TIME}', {text}, NULL) AS TIMESTAMP_NTZ)"
    )
