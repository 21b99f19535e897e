"""Time expressions that do not depend on the session time zone.

Feeds carry their reading time as text ``YYYY-MM-DD HH:MM:SS`` in UTC.
``parse_utc`` turns it into an instant (``TimestampType``); text that does
not have exactly that form or names no real calendar time (30 February,
hour 24, day-first text, empty text) becomes NULL instead of failing.

Calendar parts are always taken from a ``TIMESTAMP_NTZ`` wall clock, built
from the instant through its epoch microseconds, so results are the same
under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exported reading-time layout.
TIME_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """UTC instant named by exported time text, else NULL (never raises).

    The regular expression fixes the layout; the cast to ``TIMESTAMP_NTZ``
    (Spark's own date parser, several times faster than a pattern-based
    parse) rejects dates and times that do not exist.
    """
    text = _col(text)
    return F.when(text.rlike(TIME_TEXT_REGEX), utc_instant(text.try_cast("timestamp_ntz")))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    return _micros_to_ntz(F.unix_micros(_col(ts)))


def _micros_to_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of an instant in an IANA zone, honouring its DST rules.

    NULL when the instant or the zone is NULL. The two instants of a repeated
    autumn hour map to the same local time and stay separate rows.
    """
    return F.convert_timezone(F.lit("UTC"), _col(zone), utc_wall_clock(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def hour_slot(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour, as ``TimestampType``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_start(hours: Column) -> Column:
    """The instant that starts an hour counted since the epoch."""
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed, fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def utc_instant(wall: Column | str) -> Column:
    """The instant whose UTC wall clock is the given ``TIMESTAMP_NTZ``."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(wall))
    )


def zone_of(city: Column | str, zones: dict[str, str]) -> Column:
    """Zone of a city from a literal ``{city: zone}`` mapping, NULL when absent.

    For small fixed lookups; a zone table is joined instead (see
    ``operators.stations.attach_zone``).
    """
    pairs = []
    for name, zone in sorted(zones.items()):
        pairs += [F.lit(name), F.lit(zone)]
    return F.try_element_at(F.create_map(*pairs), _col(city))
