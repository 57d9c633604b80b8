"""Time parsing that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_utc(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Read text with ``pattern`` exactly, as a UTC instant; NULL when it does not match.

    The zone is appended to the text and to the pattern, so the result is the
    same whatever ``spark.sql.session.timeZone`` is, and no input raises an
    error under ANSI mode.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(pattern + " Z"))


def _plausible_millis(c) -> Column:
    """Epoch milliseconds from year 1 to 9999; NULL for others, such as a time given in nanoseconds."""
    return F.when(_col(c).between(F.lit(-62_135_596_800_000), F.lit(253_402_300_799_999)), _col(c))


def epoch_millis_to_timestamp(c) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside years 1 to 9999."""
    return F.timestamp_millis(_plausible_millis(c))


def epoch_millis_to_date(c) -> Column:
    """The UTC calendar date of epoch milliseconds, whatever the session time zone; NULL outside years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_plausible_millis(c) / F.lit(86_400_000)).cast("int"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month_start(date_col) -> Column:
    """The first day of the calendar month of a date."""
    return F.trunc(_col(date_col), "month")
