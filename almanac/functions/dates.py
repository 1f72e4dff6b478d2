"""Date helpers for labels and chart axes.  Month and weekday names are English."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Label styles: short day label, day label with year, long month name, ISO text.
LABEL_PATTERNS = {
    "short": "MMM dd",
    "year": "MMM dd, yyyy",
    "long": "MMMM dd, yyyy",
    "iso": "yyyy-MM-dd",
}

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_label(d: Column | str, style: str = "short") -> Column:
    """Format a date as 'Jan 05', 'Jan 05, 2024', 'January 05, 2024' or '2024-01-05'."""
    return F.date_format(_col(d), LABEL_PATTERNS[style])


def date_list(dates: Column | str, style: str = "short") -> Column:
    """An array of dates as labels joined by ', '; NULL for a NULL or empty array."""
    arr = _col(dates)
    joined = F.array_join(F.transform(arr, lambda d: date_label(d, style)), ", ")
    return F.when(F.size(arr) > 0, joined)


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number as text without a leading zero ('1'..'53')."""
    return F.weekofyear(_col(d)).cast("string")


def weekday(d: Column | str) -> Column:
    """Short English weekday name, 'Mon'..'Sun'."""
    return F.date_format(_col(d), "EEE")


def epoch_ms(d: Column | str) -> Column:
    """Midnight UTC of a date in milliseconds since 1970-01-01."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MILLIS_PER_DAY)


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / 86_400).cast("int"))


def years_before(days: np.ndarray, years: int) -> np.ndarray:
    """Dates moved back by whole years; 29 February becomes 28 February where the year has none."""
    month = days.astype("datetime64[M]")
    moved = month - 12 * years
    last = (moved + 1).astype("datetime64[D]") - 1
    return np.minimum(moved.astype("datetime64[D]") + (days - month.astype("datetime64[D]")), last)
