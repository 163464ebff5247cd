"""Time parsing and formatting expressions, independent of the session time zone.

Stored times are wall-clock times of one zone (``TIMESTAMP_NTZ``). An ISO time
with an offset is turned into that zone's wall clock by reading its local
part, subtracting the offset to get UTC and converting UTC to the zone, so the
result never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Amsterdam"

# Whole-second ISO time followed by 'Z', '+HH:MM' or '+HHMM' (either sign).
ISO_WITH_OFFSET = (r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})"
                   r"(Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])\z")

# Dutch weekday names, Monday first, and month names, January first.
DUTCH_WEEKDAYS = ["maandag", "dinsdag", "woensdag", "donderdag", "vrijdag", "zaterdag",
                  "zondag"]
DUTCH_MONTHS = ["januari", "februari", "maart", "april", "mei", "juni", "juli", "augustus",
                "september", "oktober", "november", "december"]


def iso_to_local(raw: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an ISO time with offset; NULL when it does not parse."""
    ok = F.coalesce(raw.rlike(ISO_WITH_OFFSET), F.lit(False))
    local = F.concat_ws(" ", F.regexp_extract(raw, ISO_WITH_OFFSET, 1),
                        F.regexp_extract(raw, ISO_WITH_OFFSET, 2)).try_cast("timestamp_ntz")
    off = F.regexp_extract(raw, ISO_WITH_OFFSET, 3)
    digits = F.regexp_replace(off, r"[^0-9]", "")
    minutes = (F.substring(digits, 1, 2).cast("int") * 60
               + F.substring(digits, 3, 2).cast("int"))
    signed = F.when(off == "Z", F.lit(0)).when(off.startswith("-"), -minutes).otherwise(minutes)
    utc = F.timestamp_add("MINUTE", -signed, local)
    return F.when(ok & local.isNotNull(), F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def dutch_datetime(ts: Column) -> Column:
    """``<weekday> <dd> <month>, <yyyy> <HH:mm>`` in lower-case Dutch."""
    weekday = F.element_at(F.array(*[F.lit(d) for d in DUTCH_WEEKDAYS]),
                           F.weekday(ts) + 1)
    month = F.element_at(F.array(*[F.lit(m) for m in DUTCH_MONTHS]), F.month(ts))
    return F.concat(weekday, F.lit(" "), F.date_format(ts, "dd"), F.lit(" "), month,
                    F.lit(", "), F.date_format(ts, "yyyy"), F.lit(" "),
                    F.date_format(ts, "HH:mm"))


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, read without any zone."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
            + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def ntz_to_event_time(ts: Column) -> Column:
    """A ``TIMESTAMP`` carrying the same clock reading in UTC.

    Watermarks need ``TIMESTAMP``; going through microseconds keeps the
    conversion exact in every session time zone, daylight-saving gaps included.
    """
    return F.timestamp_micros(ntz_micros(ts))


def event_time_to_ntz(ts: Column) -> Column:
    """Inverse of ``ntz_to_event_time``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))
