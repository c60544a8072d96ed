"""Date helpers. Periods are integers (``yyyymm`` months, ``yyyymmdd`` days); log timestamps are strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAP_DATE_FORMAT = "yyyy/MM/dd"


def shift_months(month: int, months: int) -> int:
    """Add ``months`` to a ``yyyymm`` month."""
    year, month_index = divmod(month // 100 * 12 + month % 100 - 1 + months, 12)
    return year * 100 + month_index + 1


def month_range(first: int, last: int, step: int = 1) -> tuple[int, ...]:
    """Return every ``step``-th month from ``first`` to ``last``, inclusive."""
    span = (last // 100 - first // 100) * 12 + last % 100 - first % 100
    return tuple(shift_months(first, offset) for offset in range(0, span + 1, step))


def month_start(month: Column) -> Column:
    """Return the first day of a ``yyyymm`` month."""
    return F.make_date((month / 100).cast("int"), month % 100, F.lit(1))


def month_end(month: Column) -> Column:
    """Return the last day of a ``yyyymm`` month, which is the snapshot date of that month's lists."""
    return F.last_day(month_start(month))


def day_date(day: Column) -> Column:
    """Convert a ``yyyymmdd`` integer to a date."""
    return F.make_date(
        (day / 10_000).cast("int"), (day / 100).cast("int") % 100, day % 100
    )


def previous_month_end(date: Column) -> Column:
    """Return the last day of the month before ``date``."""
    return F.date_sub(F.trunc(date, "month"), 1)


def format_snap_date(date: Column) -> Column:
    """Format a date in the snapshot date format used by run records."""
    return F.date_format(date, SNAP_DATE_FORMAT)


def parse_snap_text(text: Column) -> Column:
    """Parse a run record's snapshot date, returning null if it is malformed."""
    return F.when(
        text.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
        F.try_to_date(text, SNAP_DATE_FORMAT),
    )


def log_minute(text: Column) -> Column:
    """Parse a ``yyyyMMdd HH:mm`` log timestamp to epoch minutes, ignoring time zones; null if malformed."""
    epoch_day = F.unix_date(F.try_to_date(text.substr(1, 8), "yyyyMMdd")).cast("long")
    epoch_minute = (
        epoch_day * 24 + text.substr(10, 2).try_cast("int")
    ) * 60 + text.substr(13, 2).try_cast("int")
    return F.when(
        text.rlike(r"\A[0-9]{8} ([01][0-9]|2[0-3]):[0-5][0-9]\z"), epoch_minute
    )
