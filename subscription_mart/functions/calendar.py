"""Calendar attributes of a date, as the date dimension carries them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Three-letter English month names, January first, and day names, Sunday first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def month_name(d: Column) -> Column:
    """Three-letter English month name of a date (Jan); NULL for NULL."""
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d)))


def day_name(d: Column) -> Column:
    """Three-letter English day name of a date (Sun); NULL for NULL."""
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(d)))


def quarter_label(d: Column) -> Column:
    """'Q' + quarter + '-' + year, such as 'Q1-2020'; NULL for a NULL date."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), F.year(d).cast("string"))


def calendar_columns(d: Column) -> dict[str, Column]:
    """Year, quarter, month, weekday and labels of a date column.

    Sunday is day 1 and Saturday day 7; day 1 and day 7 are the weekend.
    Month and day names are three-letter English names (Jan, Sun).
    """
    dow = F.dayofweek(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month_number": F.month(d),
        "month_name": month_name(d),
        "day_of_week": dow,
        "day_name": day_name(d),
        "day_type": F.when(dow.isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday")),
        "quarter_label": quarter_label(d),
    }
