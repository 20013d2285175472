"""Date parsing and calendar fields.

Dates arrive as text. Only the strict ISO form ``yyyy-MM-dd`` naming a real day is accepted: the shape is checked
with a regular expression, and the day by a ``try_cast`` to DATE, which yields NULL for impossible days such as
2023-02-31. Behind the shape check the cast means exactly the strict format, and it avoids the pattern-based
formatter, which is about three times slower. Everything is a built-in expression inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date_text(text: str | Column) -> Column:
    """True when the text is exactly yyyy-MM-dd naming a real day, false otherwise, NULL for NULL text."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(parse_iso_date(t).isNotNull())


def parse_date(text: str | Column, pattern: str | None = None) -> Column:
    """The DATE that text names in a datetime ``pattern`` such as ``dd/MM/yyyy``, strict ISO text without one.

    NULL for NULL text and for text that is not exactly what the pattern writes for a real day.
    """
    if pattern is None:
        return parse_iso_date(text)
    t = _col(text)
    day = F.try_to_date(t, pattern)
    return F.when(F.date_format(day, pattern) == t, day)


def parse_iso_date(text: str | Column) -> Column:
    """The DATE named by strict ISO text, NULL for NULL or malformed text."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def day_of_week(date: str | Column) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6 (not Spark's ``dayofweek``, where Sunday = 1)."""
    return F.weekday(_col(date))


def weekend_flag(date: str | Column) -> Column:
    """1 on Saturday and Sunday, 0 on other days and for a missing date."""
    return F.when(day_of_week(date).isin(5, 6), F.lit(1)).otherwise(F.lit(0))


def calendar_columns(date: str | Column, names: dict[str, str] | None = None) -> dict[str, Column]:
    """Calendar-year, month, ISO week, Monday-based weekday and quarter of a date.

    ``week`` is the ISO-8601 week, whose year can differ from ``year`` near 1 January (2021-01-03 is week 53 of
    2020 but year 2021). ``names`` renames any of the default output names.
    """
    d = _col(date)
    cols = {
        "year": F.year(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day_of_week": day_of_week(d),
        "quarter": F.quarter(d),
    }
    names = names or {}
    return {names.get(k, k): v for k, v in cols.items()}


def cyclical_columns(column: str | Column, period: int, prefix: str) -> dict[str, Column]:
    """Sine and cosine of ``2 * pi * value / period``: a cyclic feature as a point on the unit circle."""
    c = _col(column).cast("double")
    angle = F.lit(2.0 * math.pi) * c / F.lit(float(period))
    return {f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)}


def seasonal_columns(date: str | Column) -> dict[str, Column]:
    """Day of the year, and month and weekday as points on the unit circle."""
    d = _col(date)
    return {"day_of_year": F.dayofyear(d), **cyclical_columns(F.month(d), 12, "month"),
            **cyclical_columns(day_of_week(d), 7, "day_of_week")}
