"""Column functions for days, calendar parts and elapsed time.

They are built from JVM expressions only, so they stay inside whole-stage
code generation.  Day functions work from the instant's epoch microseconds,
which makes a UTC day independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Day names for day_of_week 0..6, Sunday first (the calendar's numbering).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (NULL stays NULL)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def local_date(ts: Column | str, zone: str) -> Column:
    """The calendar date of an instant as seen on a wall clock in ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, so the shifted epoch day is the local date, whatever the
    session's own zone is.
    """
    if zone.upper() == "UTC":
        return utc_date(ts)
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def day_of_week(d: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def day_name(d: Column | str) -> Column:
    """Full English day name."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return day_of_week(d).isin(0, 6)


def half_start(d: Column | str) -> Column:
    """First day of the date's half-year: January 1 or July 1."""
    d = _col(d)
    return F.add_months(F.trunc(d, "year"), F.when(F.month(d) <= 6, 0).otherwise(6))


def period_start(d: Column | str, period: str) -> Column:
    """First day of the date's month, quarter, half-year or year."""
    if period == "month":
        return F.trunc(_col(d), "month")
    if period == "quarter":
        return F.trunc(_col(d), "quarter")
    if period == "half":
        return half_start(d)
    if period == "year":
        return F.trunc(_col(d), "year")
    raise ValueError(f"period must be 'month', 'quarter', 'half' or 'year', not {period!r}")


def elapsed_micros(later: Column | str, earlier: Column | str) -> Column:
    """Exact microseconds between two instants; NULL if either is NULL."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def micros_to_days(micros: Column) -> Column:
    """Microseconds as fractional days."""
    return micros.cast("double") / float(MICROS_PER_DAY)


def utc_label(ts: Column | str) -> Column:
    """A display label such as 'January 01, 2027 07:59 UTC'.

    Seconds are dropped, not rounded.  The session time zone must be UTC
    (``starmetrics.session.pin_session``) for the rendered clock to be UTC.
    """
    return F.concat(F.date_format(_col(ts), "MMMM dd, yyyy HH:mm"), F.lit(" UTC"))
