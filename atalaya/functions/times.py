"""Event-time parsing and time arithmetic as built-in column expressions.

All results are instants (``TimestampType``); jobs run with the session clock in UTC so
that ``to_date`` of an instant is its UTC calendar date.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local wall-clock text written by the relational feed and the log writer.
LOCAL_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
LOCAL_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Zone of the machines that write local time (UTC-5, no daylight saving).
SOURCE_ZONE = "America/Guayaquil"
# ISO-8601 instant: date, 'T', time, optional fraction, optional 'Z' or +hh:mm offset.
ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
ISO_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(text: Column | str, zone: str = SOURCE_ZONE) -> Column:
    """Instant of strict ``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``zone``; null otherwise.

    The shape check rejects zero dates, 'T' separators, extra digits and trailing text;
    the parser rejects impossible calendar dates.  The zone id is parsed with the text so
    the result does not depend on the session clock.
    """
    text = _col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" " + zone)),
                                F.lit(LOCAL_TIME_PATTERN + " VV"))
    return F.when(text.rlike(LOCAL_TIME_SHAPE), parsed)


def parse_iso_instant(text: Column | str) -> Column:
    """Instant of ISO-8601 text with a 'Z' or +hh:mm/-hh:mm offset; no offset means UTC."""
    text = _col(text)
    with_zone = F.when(text.rlike(ISO_OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_SHAPE), F.try_to_timestamp(with_zone))


def local_text_lower_bound(instant: datetime, zone: str = SOURCE_ZONE) -> str:
    """Wall-clock text in ``zone`` at or below that of every instant from ``instant`` on.

    Strict ``yyyy-MM-dd HH:mm:ss`` text sorts like its wall-clock times, so comparing the
    raw text with this bound is a scan-pushable superset of ``event_ts >= instant`` (the
    exact test follows the parse).  Where the zone keeps one offset around the instant the
    bound is exact; near an offset change it steps back a day, since clocks may go back.
    """
    from zoneinfo import ZoneInfo
    tz = ZoneInfo(zone)
    instant = to_utc_datetime(instant)
    day = timedelta(days=1)
    steady = tz.utcoffset(instant - day) == tz.utcoffset(instant) == tz.utcoffset(instant + day)
    start = instant if steady else instant - day
    return start.astimezone(tz).strftime("%Y-%m-%d %H:%M:%S")


def local_text_upper_bound(instant: datetime, zone: str = SOURCE_ZONE) -> str:
    """Wall-clock text in ``zone`` at or above that of every instant before ``instant``."""
    from zoneinfo import ZoneInfo
    tz = ZoneInfo(zone)
    instant = to_utc_datetime(instant)
    day = timedelta(days=1)
    steady = tz.utcoffset(instant - day) == tz.utcoffset(instant) == tz.utcoffset(instant + day)
    end = instant if steady else instant + day
    return end.astimezone(tz).strftime("%Y-%m-%d %H:%M:%S")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (the session clock is UTC)."""
    return F.to_date(_col(ts))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in minutes as a double (negative when ``later`` is earlier)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros.cast("double") / F.lit(60_000_000.0)


def minutes_between_rounded(later: Column | str, earlier: Column | str, scale: int = 1) -> Column:
    """Difference in minutes rounded half up on its exact decimal value."""
    micros = (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("decimal(20,0)")
    exact = micros / F.lit(60_000_000).cast("decimal(20,0)")
    return F.round(exact, scale).cast("double")


def floor_to_minutes(ts: Column | str, minutes: int) -> Column:
    """Instant floored to a multiple of ``minutes`` from the epoch."""
    step = minutes * 60_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def to_utc_datetime(value: str | datetime) -> datetime:
    """Parse a run instant given as text or datetime; naive values are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def utc_instant(micros: int | None) -> datetime | None:
    """The UTC instant of a count of microseconds from the epoch (``unix_micros``).

    Instants are collected as such counts: Spark hands timestamps to Python in the machine's own zone.
    """
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def instant_literal(value: datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session clock."""
    return F.timestamp_micros(F.lit((to_utc_datetime(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))
