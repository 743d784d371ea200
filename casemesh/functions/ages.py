"""Age in completed years, from a resident ID number or a birth date text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completed_years(birth: Column, as_of: dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of``; a birth after ``as_of`` gives -1.

    With dates as numbers yyyyMMdd, a year is a difference of 10000, so
    2000-02-29 is 22 on 2023-02-28.
    """
    born = F.replace(birth.cast("string"), F.lit("-"), F.lit("")).cast("int")
    years = F.floor((int(f"{as_of:%Y%m%d}") - born) / 10000).cast("int")
    return F.when(birth.isNotNull(), F.greatest(years, F.lit(-1)))


def birth_from_id(c) -> Column:
    """Birth date inside an ID number, or NULL when it has none.

    ASCII spaces are removed.  18 characters: year 7-10, month 11-12, day
    13-14.  15 characters: year ``19`` + 7-8, month 9-10, day 11-12.  The
    date is 1 January of the year plus month-1 months plus day-1 days, so
    month 13 rolls into the next year as the upstream system did.
    """
    # Spark evaluates an expression anew wherever it is used, so each part is used as rarely as possible
    s = F.replace(_col(c), F.lit(" "), F.lit(""))
    n = F.length(s)
    digits = (
        F.when(n == 18, F.substring(s, 7, 8))
        .when(n == 15, F.concat(F.lit("19"), F.substring(s, 7, 6)))
    )
    part = lambda at, size: F.substring(digits, at, size).cast("int")
    lenient = F.date_add(F.add_months(F.make_date(part(1, 4), F.lit(1), F.lit(1)), part(5, 2) - 1), part(7, 2) - 1)
    return F.when(digits.rlike("^(?!0000)[0-9]{8}$"), lenient)


def age_from_id(c, as_of: dt.date) -> Column:
    """Completed years from the birth date in an ID number; -1 when unreadable; NULL in, NULL out."""
    c = _col(c)
    birth = birth_from_id(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.coalesce(completed_years(birth, as_of), F.lit(-1)))


def age_from_birthdate_text(name: str, as_of: dt.date) -> Column:
    """Completed years from a ``yyyy-MM-dd`` birth date; other text -1; NULL stays NULL."""
    from casemesh.functions.times import parse_date_text

    c = F.col(name)
    birth = parse_date_text(name)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.coalesce(completed_years(birth, as_of), F.lit(-1)))
