"""Reading reading-time texts as UTC instants, and their UTC calendar dates.

Accepted texts: ``yyyy-MM-dd``, optionally followed by ``T`` or one space and
``HH:mm``, optional ``:ss`` with an optional 1-9 digit fraction (cut to
microseconds), then optionally ``Z`` or ``±HH:MM``. No zone means UTC and a
bare date is midnight UTC. Anything else, impossible dates and times
included, gives null -- never "today at noon" for a bare time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogline.functions.jsonvalue import set_apart

INSTANT_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:[.]([0-9]{1,9}))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# The usual form, date, time to the second and zone, which a plain cast reads alike at a fraction of the cost.
_FULL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
_MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """The UTC instant a reading-time text names, or null when it names none."""
    return F.when(text.rlike(_FULL_TEXT), text.try_cast("timestamp")).otherwise(set_apart(text, parse_any_instant))


def parse_any_instant(text: Column) -> Column:
    """As :func:`parse_instant`, part by part, for every accepted form."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, INSTANT_TEXT, i)

    hour_minute = F.when(part(2) == "", F.lit("00:00")).otherwise(part(2))
    seconds = F.when(part(3) == "", F.lit("00")).otherwise(part(3))
    micros = F.rpad(F.substring(part(4), 1, 6), 6, "0")
    zone = F.when(part(5).isin("", "Z"), F.lit("+00:00")).otherwise(part(5))
    canonical = F.concat(part(1), F.lit(" "), hour_minute, F.lit(":"), seconds, F.lit("."), micros, zone)
    return F.when(text.rlike(INSTANT_TEXT), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_text(instant: Column) -> Column:
    """The UTC calendar date of an instant as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_date(instant), "yyyy-MM-dd")


def instant_literal(value) -> Column:
    """A fixed instant from ISO-8601 text (``2024-04-01T00:00:00Z``) or an aware datetime."""
    if hasattr(value, "isoformat"):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp")


def lookback_cutoff(as_of, days: int = 7) -> Column:
    """``as_of`` minus ``days`` as ISO-8601 UTC text (``yyyy-MM-ddTHH:mm:ss.SSSSSSZ``),
    the lower bound of a history request; independent of the session time zone."""
    start = instant_literal(as_of) - F.make_dt_interval(F.lit(days))
    micros = F.unix_micros(start)
    days_since_epoch = F.floor(micros / F.lit(_MICROS_PER_DAY))
    of_day = micros - days_since_epoch * F.lit(_MICROS_PER_DAY)
    clock = F.format_string(
        "%02d:%02d:%02d.%06d",
        (of_day / 3_600_000_000).cast("int"),
        (of_day / 60_000_000 % 60).cast("int"),
        (of_day / 1_000_000 % 60).cast("int"),
        (of_day % 1_000_000).cast("int"),
    )
    day = F.date_from_unix_date(days_since_epoch.cast("int"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock, F.lit("Z"))
