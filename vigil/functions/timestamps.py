"""Parsing of the many spellings a check time arrives in.

Accepted, after trimming blanks:
  * ISO date-time: ``yyyy-MM-dd`` then ``T`` or a blank, ``HH:mm:ss``, an
    optional fraction and an optional zone (``Z``, ``+HH:mm`` or ``-HH:mm``);
    no zone means UTC;
  * ``MM/dd/yyyy HH:mm`` in UTC;
  * ``yyyyMMdd`` at midnight UTC.
Anything else, and impossible dates such as month 13, parse to NULL. The text
is first rewritten into one canonical form with an explicit offset, so the
result never depends on the session time zone. The fraction is dropped, which
truncates the instant to the second.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
US_MINUTE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
COMPACT_DATE_PATTERN = r"^(\d{4})(\d{2})(\d{2})$"
_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
_TRIM_PATTERN = r"^\s+|\s+$"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def parse_check_timestamp(text: Column) -> Column:
    """Timestamp (an instant) of a raw check-time text, or NULL."""
    t = F.regexp_replace(text, _TRIM_PATTERN, "")
    iso_zone = _group(t, ISO_PATTERN, 4)
    canonical = (
        F.when(
            t.rlike(ISO_PATTERN),
            F.concat(
                _group(t, ISO_PATTERN, 1),
                F.lit("T"),
                _group(t, ISO_PATTERN, 2),
                F.when(iso_zone == "", F.lit("Z")).otherwise(iso_zone),
            ),
        )
        .when(
            t.rlike(US_MINUTE_PATTERN),
            F.concat(
                _group(t, US_MINUTE_PATTERN, 3),
                F.lit("-"),
                _group(t, US_MINUTE_PATTERN, 1),
                F.lit("-"),
                _group(t, US_MINUTE_PATTERN, 2),
                F.lit("T"),
                _group(t, US_MINUTE_PATTERN, 4),
                F.lit(":"),
                _group(t, US_MINUTE_PATTERN, 5),
                F.lit(":00Z"),
            ),
        )
        .when(
            t.rlike(COMPACT_DATE_PATTERN),
            F.concat(
                _group(t, COMPACT_DATE_PATTERN, 1),
                F.lit("-"),
                _group(t, COMPACT_DATE_PATTERN, 2),
                F.lit("-"),
                _group(t, COMPACT_DATE_PATTERN, 3),
                F.lit("T00:00:00Z"),
            ),
        )
    )
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def normalize_as_of(as_of: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime from a datetime (naive = UTC) or ISO text."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def as_of_literal(as_of: dt.datetime | str) -> Column:
    """Timestamp literal of ``as_of``, independent of the session time zone."""
    moment = normalize_as_of(as_of)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def as_of_date(as_of: dt.datetime | str) -> dt.date:
    """UTC calendar date of ``as_of``."""
    return normalize_as_of(as_of).date()
