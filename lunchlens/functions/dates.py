"""Calendar columns taken in UTC.

Buckets must not move with the session time zone, so the day is computed from the
instant's microseconds since the epoch rather than with ``to_date``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a ``timestamp`` column, as a ``date``."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def calendar_parts(day: Column) -> list[Column]:
    """Year, month and day of month of a ``date`` column, as ``int`` columns."""
    return [F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")]
