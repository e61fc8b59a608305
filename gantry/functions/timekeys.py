"""Time grouping keys derived from a TIMESTAMP_NTZ column.

All keys are computed from the wall-clock fields of the timestamp, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(ts: Column | str, fmt: str, parts: str) -> Column:
    # Formatted from the timestamp's own fields: Spark's date_format on
    # TIMESTAMP_NTZ shifts times that fall in a daylight-saving gap of the
    # session time zone.
    t = col_(ts)
    getters = {"y": F.year, "M": F.month, "d": F.dayofmonth, "H": F.hour, "m": F.minute, "s": F.second}
    return F.format_string(fmt, *[getters[p](t) for p in parts])


def date_hour(ts: Column | str) -> Column:
    """``yyyy-MM-dd_HH`` of the timestamp."""
    return _fields(ts, "%04d-%02d-%02d_%02d", "yMdH")


def day_text(ts: Column | str) -> Column:
    return _fields(ts, "%04d-%02d-%02d", "yMd")


def second_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, fractions dropped."""
    return _fields(ts, "%04d-%02d-%02d %02d:%02d:%02d", "yMdHms")


def date_key(ts: Column | str) -> Column:
    return _fields(ts, "%04d%02d%02d", "yMd")


def minute_key(ts: Column | str) -> Column:
    return _fields(ts, "%04d%02d%02d%02d%02d", "yMdHm")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, kept as TIMESTAMP_NTZ."""
    t = col_(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of the wall-clock time (fractions dropped)."""
    t = col_(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * SECONDS_PER_DAY
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of the wall-clock time.

    Built from the timestamp's fields, because Spark's ``timestamp_diff``
    on TIMESTAMP_NTZ follows the session time zone's daylight-saving jumps.
    """
    t = col_(ts)
    whole_minutes = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    seconds = F.date_part(F.lit("SECOND"), t)
    return whole_minutes * 60_000_000 + (seconds * F.lit(1_000_000)).cast("long")


def from_epoch_micros(micros: Column | str) -> Column:
    """TIMESTAMP_NTZ of a count of microseconds since 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", col_(micros), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def whole_seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (truncated toward zero), independent of time zones."""
    diff = epoch_micros(later) - epoch_micros(earlier)
    return F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(-F.floor(-diff / F.lit(1_000_000))).cast("long")


def slot_label(ts: Column | str, minutes: int = 5) -> Column:
    """Label of the ``minutes``-long slot holding ``ts``: ``yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm``.

    Slots start at whole multiples of ``minutes`` after midnight and are
    half-open. A day's last slot ends at ``24:00`` on the same date.
    """
    t = col_(ts)
    day = day_text(t)
    of_day = F.hour(t) * 60 + F.minute(t)
    start = of_day - F.pmod(of_day, F.lit(minutes))
    end = start + minutes
    return F.format_string(
        "%s %02d:%02d~%s %02d:%02d",
        day,
        F.floor(start / 60).cast("int"),
        F.pmod(start, F.lit(60)),
        day,
        F.floor(end / 60).cast("int"),
        F.pmod(end, F.lit(60)),
    )
