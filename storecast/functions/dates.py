"""Date parsing and formatting.

Sales systems deliver the business date as text in two layouts, ISO
``yyyy-MM-dd`` and US ``M/d/yyyy``.  Parsing is strict: the text must have one
of those shapes exactly (no spaces, no other separators) and name a real
calendar day.  Anything else is not a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes accepted for a business date: ISO and US month/day/year.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_business_date(c: Column | str) -> Column:
    """Text in ``yyyy-MM-dd`` or ``M/d/yyyy`` to a date; null for anything else."""
    s = _col(c)
    return (F.when(s.rlike(ISO_DATE_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))
            .when(s.rlike(US_DATE_SHAPE), F.try_to_date(s, "M/d/yyyy")))


def is_invalid_date_text(c: Column | str) -> Column:
    """True when the text is present but is not a valid business date."""
    s = _col(c)
    return s.isNotNull() & parse_business_date(s).isNull()


def parse_us_date(c: Column | str) -> Column:
    """Promotion calendar dates, ``M/d/yyyy``; null when missing or malformed."""
    s = _col(c)
    return F.when(s.rlike(US_DATE_SHAPE), F.try_to_date(s, "M/d/yyyy"))


def format_date(c: Column | str) -> Column:
    """ISO text for a date, as the forecast table prints it."""
    return F.date_format(_col(c), "yyyy-MM-dd")
