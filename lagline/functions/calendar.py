"""Calendar features for dates and timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    hour,
    least,
    minute,
    month,
    weekday,
    year,
)

from lagline.functions.arrays import one_hot
from lagline.functions.values import ColumnOrName, as_column

# One-hot size of each calendar field: month, day of month, weekday, hour, ten-minute slot.
CALENDAR_FIELD_SIZES = (12, 31, 7, 24, 6)


def date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract the year, month, day and weekday (Monday is 0)."""
    date = as_column(timestamp).cast("date")
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "weekday": weekday(date),
    }


def payday_distance(date: ColumnOrName) -> Column:
    """Return the distance in days to the nearest of the 1st, 15th and 31st, regardless of month length."""
    day = dayofmonth(date)
    return least(day - 1, F.abs(15 - day), 31 - day)


def calendar_indices(timestamp: ColumnOrName) -> list[Column]:
    """Return the 0-based index of ``timestamp`` for each field in ``CALENDAR_FIELD_SIZES``."""
    parts = date_parts(timestamp)
    ten_minute_slot = (minute(timestamp) / 10).cast("int")
    return [
        parts["month"] - 1,
        parts["day"] - 1,
        parts["weekday"],
        hour(timestamp),
        ten_minute_slot,
    ]


def calendar_vector(timestamp: ColumnOrName) -> Column:
    """One-hot encode the calendar fields of ``timestamp`` into a single 80-element vector."""
    return concat(
        *[
            one_hot(index, size)
            for index, size in zip(calendar_indices(timestamp), CALENDAR_FIELD_SIZES)
        ]
    )
