"""Date and time expressions that are independent of the session's time zone and locale."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the attribute columns of the date dimension."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "quarter": F.quarter(date),
        "year": F.year(date),
        "day_of_week": F.date_format(date, "EEEE"),
        "is_weekend": F.weekday(date) >= 5,
    }


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def try_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null if invalid. A plain cast also accepts ``2024-1``."""
    return F.when(text.rlike(rf"\A(?!0000){_ISO_DATE}\z"), text.try_cast("date"))


def parse_date(value: dt.date | str) -> dt.date:
    """Parse a job's date argument; raise `ValueError` unless it is a valid ``yyyy-MM-dd`` date."""
    if isinstance(value, dt.date):
        return value
    if not re.fullmatch(_ISO_DATE, value):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    return dt.date.fromisoformat(value)
