"""Parsing of the tracker's date and instant text.

Due dates arrive as `yyyy-MM-dd` text that may be null, empty or written
with one-digit month or day (`2026-7-1`).  Instants arrive as ISO-8601 text
ending in `Z` or a `+hh:mm` / `-hh:mm` offset, with or without a fraction.

Every function here is independent of the session time zone: instants are
absolute, and calendar days of instants are taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written as year-month-day, month and day with one or two digits.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_PADDED_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 instant with a zone designator.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def due_date_of(text: Column | str) -> Column:
    """Calendar date of a due-date text; null, empty and invalid text give null.

    Unpadded month and day are accepted.  Text that is not a real calendar
    date (`2026-02-30`, `nope`, blanks) gives null here; the conformance
    check reports it separately.
    """
    t = _col(text)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-M-d"))


def due_date_form(text: Column | str) -> Column:
    """Classify a due-date text: null, empty, iso, unpadded or invalid."""
    t = _col(text)
    parsed = F.try_to_date(t, "yyyy-M-d")
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(t.rlike(_PADDED_DATE_TEXT) & parsed.isNotNull(), F.lit("iso"))
        .when(t.rlike(_DATE_TEXT) & parsed.isNotNull(), F.lit("unpadded"))
        .otherwise(F.lit("invalid"))
    )


def is_iso_instant(text: Column | str) -> Column:
    """True when the text is an ISO-8601 instant that names a real time."""
    t = _col(text)
    return F.coalesce(t.rlike(_ISO_INSTANT) & t.try_cast("timestamp").isNotNull(), F.lit(False))


def instant_of(text: Column | str) -> Column:
    """The instant of ISO-8601 text, offsets applied; text without a zone is UTC.

    Invalid text gives null rather than failing the job.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return zoned.try_cast("timestamp")


def whole_seconds(ts: Column | str) -> Column:
    """Drop the fraction of a second, as the stored tables keep whole seconds."""
    return F.date_trunc("second", _col(ts))


def utc_date_of(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant 00:00 UTC of a calendar day."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86400))


def due_date_sql(column: str) -> str:
    """DuckDB twin of `due_date_of`, for check SQL in tests."""
    return (
        f"(CASE WHEN regexp_full_match({column}, '[0-9][0-9][0-9][0-9]-[0-9][0-9]?-[0-9][0-9]?') "
        f"THEN try_strptime({column}, '%Y-%m-%d')::DATE END)"
    )


def instant_sql(column: str) -> str:
    """DuckDB twin of `instant_of` for zoned ISO-8601 text."""
    return f"TRY_CAST({column} AS TIMESTAMPTZ)"
