"""Calendar functions: strict date parsing and the date dimension's attributes.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale date must be written exactly as yyyy-MM-dd: four-digit year, two-digit
# month and day, hyphens, nothing else.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date, or null unless the text is exactly a real calendar date.

    ``2017-02-30``, ``2016-6-7``, ``n/a``, empty text and a trailing space all
    give null.  Any other format made of ``yyyy``, ``MM``, ``dd`` and signs is
    taken as strictly; formats with names or single letters are left to Spark.
    """
    value = _col(text)
    if fmt == "yyyy-MM-dd":
        # Once the shape is checked, a plain cast parses the text and turns
        # impossible dates into null; it is far cheaper than a pattern parse.
        return F.when(value.rlike(ISO_DATE_TEXT), value.try_cast("date"))
    fields = [(fmt.find(name), len(name)) for name in ("yyyy", "MM", "dd")]
    signs = re.sub("yyyy|MM|dd", "", fmt)
    if min(fields)[0] < 0 or len(signs) != len(fmt) - 8 or re.search("[A-Za-z']", signs):
        return F.try_to_date(value, fmt)
    shape = re.sub("yyyy|MM|dd", lambda m: f"[0-9]{{{len(m[0])}}}", re.escape(fmt))
    iso = F.concat_ws("-", *(F.substring(value, at + 1, width) for at, width in fields))
    return F.when(value.rlike(rf"^{shape}\z"), iso.try_cast("date"))


def day_of_week(date: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(date))


def day_name(date: Column | str) -> Column:
    """Full English day name, such as Saturday."""
    return F.date_format(_col(date), "EEEE")


def month_name(date: Column | str) -> Column:
    """Full English month name, such as December."""
    return F.date_format(_col(date), "MMMM")


def day_type(date: Column | str) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(F.weekday(_col(date)) >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def season(month: Column | str) -> Column:
    """Meteorological season of a month number; December is Winter of its year."""
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), F.lit("Winter"))
            .when(m.isin(3, 4, 5), F.lit("Spring"))
            .when(m.isin(6, 7, 8), F.lit("Summer"))
            .otherwise(F.lit("Fall")))


def half_year(month: Column | str) -> Column:
    """'H1' for months 1 to 6, else 'H2'."""
    return F.when(_col(month).between(1, 6), F.lit("H1")).otherwise(F.lit("H2"))


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """The date dimension's attributes of a date column, in table order."""
    d = _col(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
        "day_of_week": day_of_week(d),
        "day_name": day_name(d),
        "day_type": day_type(d),
        "month_name": month_name(d),
    }
