"""Date handling for the raw text dates and run scheduling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date spellings the source sends, each with the regular expression that
# must match the whole text before it is parsed strictly.
DATE_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
)

SCHEDULE_ZONE = "America/Vancouver"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str) -> Column:
    """Date of a text written YYYY-MM-DD, YYYYMMDD or MM/DD/YYYY that names a
    real calendar day; NULL otherwise."""
    c = _col(c)
    return F.coalesce(
        *[F.when(c.rlike(rx), F.try_to_date(c, fmt)) for rx, fmt in DATE_FORMATS]
    )


def parse_iso_date(c: Column | str) -> Column:
    """Date of a valid YYYY-MM-DD text, else NULL."""
    c = _col(c)
    rx, fmt = DATE_FORMATS[0]
    return F.when(c.rlike(rx), F.try_to_date(c, fmt))


def is_valid_date_text(c: Column | str) -> Column:
    """NULL or a parseable date text (never NULL itself)."""
    c = _col(c)
    return c.isNull() | parse_date_text(c).isNotNull()


def month_start(c: Column | str) -> Column:
    """First day of the month as a date (Spark's date_trunc gives a timestamp)."""
    return F.trunc(_col(c), "month")


_MICROS_PER_DAY = 86_400_000_000


def local_date(ts: Column | str, zone: str = SCHEDULE_ZONE) -> Column:
    """Calendar date of an instant in the given zone (with its DST rules).

    The instant is shifted by the zone's offset and the day is counted from
    the shifted epoch microseconds, so the result does not depend on the
    session time zone."""
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def previous_local_day(ts: Column | str, zone: str = SCHEDULE_ZONE) -> Column:
    """The day before the instant's local date, as YYYY-MM-DD text: the issue
    day a scheduled run asks the source for."""
    return F.date_format(F.date_sub(local_date(ts, zone), 1), "yyyy-MM-dd")
