"""Column expressions for constructing, parsing and formatting dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_PADDED_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_LOOSE_DATE = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_CTIME_PATTERN = (
    r"\A *\S+ +([A-Za-z]{3}) +(\d\d?) +(\d\d?:\d\d:\d\d) +(?!0000)(\d{4}) *\z"
)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date from its parts. Returns null if the date is invalid or outside years 1 to 9999."""
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    in_range = year.between(1, 9999) & month.between(1, 12) & (day >= 1)
    return F.when(
        in_range,
        F.when((day <= 28) | (day <= days_in_month), F.make_date(year, month, day)),
    )


def parse_date(text: Column, *, padded: bool = True) -> Column:
    """Parse ``YYYY-MM-DD`` with no surrounding characters; ``padded=False`` also accepts ``2025-3-7``."""
    return F.when(
        text.rlike(_PADDED_DATE if padded else _LOOSE_DATE), text.try_cast("date")
    )


def parse_clock_text(text: Column) -> Column:
    """Read ``Mon Mar  3 09:05:07 2025`` as a timestamp without zone. The weekday is not checked."""
    month = F.array_position(
        F.lit(list(MONTH_NAMES)), F.regexp_extract(text, _CTIME_PATTERN, 1)
    )
    iso = F.replace(
        F.regexp_replace(text, _CTIME_PATTERN, "$4-MM-$2 $3"),
        F.lit("MM"),
        month.cast("string"),
    )
    return F.when(text.rlike(_CTIME_PATTERN), iso.try_cast("timestamp_ntz"))


def year_month(date: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``YYYY-MM``."""
    return F.substring(date.cast("date").cast("string"), 1, 7)


def week_end(date: Column) -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week."""
    return F.date_add(date, 6 - F.weekday(date))


def date_spine(start: Column, end: Column, step_days: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return F.when(
        start <= end, F.sequence(start, end, F.make_interval(days=F.lit(step_days)))
    )
