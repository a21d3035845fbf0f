"""Parse and format period labels such as ``1T2024`` and date stamps in file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that make invalid period labels sort last.
INVALID_YEAR = 9999
INVALID_QUARTER = 9

# Two-digit years at or above the pivot map to the 1900s.
CENTURY_PIVOT = 80

DATE_STAMP_FORMAT = "dd_MM_yyyy"


def period_of_path(archive_path: Column) -> Column:
    """``1T2024`` for ``2024/1T2024.zip``; null for a path of any other form."""
    return F.when(
        archive_path.rlike(r"^([0-9]{4})/[1-4]T\1\.zip\z"),
        F.substring(archive_path, 6, 6),
    )


def extract_year(period: Column) -> Column:
    """Extract the year from a valid period label."""
    return F.substring(period, 3, 4).cast("int")


def extract_quarter(period: Column) -> Column:
    """Extract the quarter (1-4) from a valid period label."""
    return F.substring(period, 1, 1).cast("int")


def quarter_index(period: Column) -> Column:
    """Count quarters since year 0, so that periods sort chronologically and consecutive ones differ by one."""
    return extract_year(period) * 4 + extract_quarter(period) - 1


def format_period(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a period label."""
    return F.concat(
        quarter.cast("string"), F.lit("T"), F.lpad(year.cast("string"), 4, "0")
    )


def period_from_index(index: Column) -> Column:
    """Convert a :func:`quarter_index` value back to a period label."""
    return format_period(F.shiftright(index, 2), index % 4 + 1)


def last_day_of(period: Column) -> Column:
    """Return the quarter-end date for a valid period label."""
    return F.last_day(
        F.make_date(extract_year(period), extract_quarter(period) * 3, F.lit(1))
    )


def parse_year_and_quarter(label: Column) -> tuple[Column, Column]:
    """Parse a manually entered, uppercase label with a two- or four-digit year into a (year, quarter) sort key."""
    is_long_form = label.rlike(r"^[1-4]T[0-9]{4}\z")
    is_short_form = label.rlike(r"^[1-4]T[0-9]{2}\z")
    raw_year = F.substring(label, 3, 4).try_cast("int")
    century = F.when(raw_year < CENTURY_PIVOT, 2000).otherwise(1900)
    year = (
        F.when(is_long_form, raw_year)
        .when(is_short_form, century + raw_year)
        .otherwise(INVALID_YEAR)
    )
    return year, F.when(is_long_form | is_short_form, extract_quarter(label)).otherwise(
        INVALID_QUARTER
    )


def date_in_name(file_name: Column) -> Column:
    """Parse the first ``DD_MM_YYYY`` in a file name. Return null if it is missing or not a valid date."""
    stamp = F.regexp_extract(file_name, "[0-9]{2}_[0-9]{2}_[0-9]{4}", 0)
    day = F.substring(stamp, 1, 2)
    month = F.substring(stamp, 4, 2)
    year = F.substring(stamp, 7, 4)
    return F.when(year > "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def format_date_stamp(date_col: Column) -> Column:
    """Format a date as the ``DD_MM_YYYY`` stamp used in file names."""
    return F.date_format(date_col, DATE_STAMP_FORMAT)
