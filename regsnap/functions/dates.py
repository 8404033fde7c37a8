"""Date conversions between the register's texts, spreadsheet serial numbers and dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial day numbers count from this date (day 1 is 1899-12-31).
SERIAL_EPOCH = "1899-12-30"
# Releases are dated on this day of the month.
RELEASE_DAY = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(c) -> Column:
    """Day.month.year text (one or two digit day and month) as a date, NULL when unreadable."""
    return F.try_to_date(_col(c), "d.M.yyyy")


def format_dmy(c) -> Column:
    """A date as zero-padded dd.MM.yyyy text."""
    return F.date_format(_col(c), "dd.MM.yyyy")


def serial_to_date(c) -> Column:
    """Spreadsheet serial number (days since 1899-12-30, fraction dropped) as a date."""
    days = F.floor(_col(c).cast("double")).cast("int")
    return F.date_add(F.to_date(F.lit(SERIAL_EPOCH)), days)


def date_to_serial(c) -> Column:
    """A date as its spreadsheet serial day number."""
    return F.datediff(_col(c), F.to_date(F.lit(SERIAL_EPOCH)))


def expected_release_date(today) -> Column:
    """The release expected in today's month: the 10th, also on days 1 to 9."""
    d = _col(today) if not isinstance(today, (_dt.date, str)) else F.to_date(F.lit(str(today)))
    return F.make_date(F.year(d), F.month(d), F.lit(RELEASE_DAY))


def sheet_date(c) -> Column:
    """A spreadsheet date cell: a serial number, or d.M.yyyy text; anything else NULL."""
    text = _col(c)
    numeric = text.rlike(r"^\s*[0-9]+(\.[0-9]+)?\s*\z")
    return F.when(numeric, serial_to_date(F.trim(text))).otherwise(parse_dmy(text))


def date_text_form(c) -> Column:
    """How a date text is written: 'dd.MM.yyyy', 'short' (one-digit day or month),
    'no_such_day' (digits fit either form but name no real date) or 'other'."""
    text = _col(c)
    full = text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z")
    short = text.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z")
    real = parse_dmy(text).isNotNull()
    return (F.when(full & real, "dd.MM.yyyy")
            .when(short & real, "short")
            .when(short, "no_such_day")
            .otherwise("other"))
