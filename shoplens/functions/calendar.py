"""Calendar fields of epoch milliseconds, always in UTC.

The fields are computed from the epoch by integer arithmetic, so they do not
depend on the session time zone; the results equal what a UTC session gives.
Milliseconds are cut, never rounded, and negative epochs floor correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_DAY = 86_400_000

# Format of readable date-time strings.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _ms(ts_ms: Column | str) -> Column:
    return F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms


# SQL text of the calendar fields of a named epoch column. Named columns are
# turned into one SQL expression each, which builds the same plan with far
# fewer calls into the JVM than composing column objects.

def _day_sql(name: str) -> str:
    return f"date_from_unix_date(CAST(floor(`{name}` / {MS_PER_DAY}) AS INT))"


def epoch_day(ts_ms: Column | str) -> Column:
    """Days since 1970-01-01 of an epoch in ms (floor division)."""
    if isinstance(ts_ms, str):
        return F.expr(f"CAST(floor(`{ts_ms}` / {MS_PER_DAY}) AS INT)")
    return F.floor(ts_ms / F.lit(MS_PER_DAY)).cast("int")


def utc_date(ts_ms: Column | str) -> Column:
    """The UTC calendar day of an epoch in ms, as DATE."""
    if isinstance(ts_ms, str):
        return F.expr(_day_sql(ts_ms))
    return F.date_from_unix_date(epoch_day(ts_ms))


def utc_month(ts_ms: Column | str) -> Column:
    """First day of the UTC calendar month of an epoch in ms."""
    if isinstance(ts_ms, str):
        return F.expr(f"trunc({_day_sql(ts_ms)}, 'month')")
    return F.trunc(utc_date(ts_ms), "month")


def month_label(month: Column | str) -> Column:
    """English month name and year of a DATE, such as ``Jun 2015``."""
    if isinstance(month, str):
        return F.expr(f"date_format(`{month}`, 'MMM yyyy')")
    return F.date_format(month, "MMM yyyy")


def iso_weekday(day: Column | str) -> Column:
    """Day of the week of a DATE, Monday 1 to Sunday 7."""
    if isinstance(day, str):
        return F.expr(f"CAST(weekday(`{day}`) + 1 AS INT)")
    return (F.weekday(day) + F.lit(1)).cast("int")


def weekday_name(day: Column | str) -> Column:
    """English name of the day of the week of a DATE, such as ``Monday``."""
    if isinstance(day, str):
        return F.expr(f"date_format(`{day}`, 'EEEE')")
    return F.date_format(day, "EEEE")


def utc_datetime_string(ts_ms: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch in ms in UTC; milliseconds are cut.

    The date comes from :func:`utc_date` and the time of day from the
    millisecond remainder of that day, so no time zone enters. Null stays null.
    """
    if isinstance(ts_ms, str):
        secs = f"CAST(floor(pmod(`{ts_ms}`, {MS_PER_DAY}) / {MS_PER_SECOND}) AS INT)"
        return F.expr(
            f"CASE WHEN `{ts_ms}` IS NOT NULL THEN format_string('%s %02d:%02d:%02d', "
            f"date_format({_day_sql(ts_ms)}, 'yyyy-MM-dd'), CAST(floor({secs} / 3600) AS INT), "
            f"CAST(floor(pmod({secs}, 3600) / 60) AS INT), pmod({secs}, 60)) END")
    ms = ts_ms
    ms_of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    seconds_of_day = F.floor(ms_of_day / F.lit(MS_PER_SECOND)).cast("int")
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(utc_date(ms), "yyyy-MM-dd"),
        F.floor(seconds_of_day / F.lit(3600)).cast("int"),
        F.floor(F.pmod(seconds_of_day, F.lit(3600)) / F.lit(60)).cast("int"),
        F.pmod(seconds_of_day, F.lit(60)),
    )
    return F.when(ms.isNotNull(), text)
