"""Calendar trends of the event log: counts per month, day and day of the week.

Calendar fields are UTC. Series are plain grouped counts with no gap filling,
sorted in calendar order (by date or weekday number, never by label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import (
    iso_weekday,
    month_label,
    utc_date,
    utc_datetime_string,
    utc_month,
    weekday_name,
)
from shoplens.functions.kinds import VIEW


def events_with_date(events: DataFrame) -> DataFrame:
    """The events with ``date`` (UTC ``yyyy-MM-dd HH:mm:ss``) in place of ``ts_ms``."""
    return events.select(utc_datetime_string("ts_ms").alias("date"),
                         *[c for c in events.columns if c != "ts_ms"])


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts_ms").isNotNull())


def monthly_event_counts(events: DataFrame) -> DataFrame:
    """Per UTC month and raw kind: events; ordered by month, then kind (null first)."""
    counts = (_timed(events).groupBy(utc_month("ts_ms").alias("month"), "event")
              .agg(F.expr("count(1) AS events")))
    return (counts.select("month", month_label("month").alias("month_label"), "event", "events")
            .orderBy("month", F.col("event").asc_nulls_first()))


def monthly_totals(events: DataFrame) -> DataFrame:
    """Per UTC month: all events, also in thousands; in calendar order."""
    counts = _timed(events).groupBy(utc_month("ts_ms").alias("month")).agg(
        F.expr("count(1) AS events"))
    return (counts.select("month", month_label("month").alias("month_label"), "events",
                          F.expr("events / CAST(1000 AS DOUBLE) AS events_thousands"))
            .orderBy("month"))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per UTC day and raw kind: events; ordered by day, then kind (null first)."""
    return (_timed(events).groupBy(utc_date("ts_ms").alias("day"), "event")
            .agg(F.expr("count(1) AS events"))
            .orderBy("day", F.col("event").asc_nulls_first()))


def months_of_days(daily: DataFrame) -> DataFrame:
    """The monthly counts per kind, summed from the daily ones."""
    counts = daily.groupBy(F.expr("trunc(day, 'month') AS month"), "event").agg(
        F.expr("sum(events) AS events"))
    return (counts.select("month", month_label("month").alias("month_label"), "event", "events")
            .orderBy("month", F.col("event").asc_nulls_first()))


def totals_of_months(monthly: DataFrame) -> DataFrame:
    """The monthly totals, summed from the monthly counts per kind."""
    return (monthly.groupBy("month", "month_label").agg(F.expr("sum(events) AS events"))
            .selectExpr("month", "month_label", "events", "events / CAST(1000 AS DOUBLE) AS events_thousands")
            .orderBy("month"))


def weekday_event_counts(events: DataFrame) -> DataFrame:
    """Per UTC day of the week, Monday 1 to Sunday 7: events, also in thousands."""
    counts = (_timed(events).withColumn("day", utc_date("ts_ms"))
              .groupBy(iso_weekday("day").alias("weekday"), weekday_name("day").alias("weekday_name"))
              .agg(F.expr("count(1) AS events")))
    return (counts.select("weekday", "weekday_name", "events",
                          F.expr("events / CAST(1000 AS DOUBLE) AS events_thousands"))
            .orderBy("weekday"))


def non_view_counts(counts: DataFrame, exclude: tuple[str, ...] = (VIEW,)) -> DataFrame:
    """Rows of a per-kind series whose kind is not null and not exactly one of ``exclude``.

    Variants such as ``View`` are other kinds and stay. Row order is kept.
    """
    if not exclude:
        return counts.where("event IS NOT NULL")
    listed = ", ".join(f"'{k}'" for k in exclude)
    return counts.where(f"event IS NOT NULL AND event NOT IN ({listed})")


# DuckDB spelling of the UTC calendar fields of ts_ms.
_UTC_TS = "make_timestamp(CAST(floor(ts_ms / 1000) AS BIGINT) * 1000000)"

EVENTS_WITH_DATE_SQL = f"""
SELECT strftime({_UTC_TS}, '%Y-%m-%d %H:%M:%S') AS date, visitorid, event, itemid, transactionid
FROM clickstream
"""

MONTHLY_EVENT_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', {_UTC_TS}) AS DATE) AS month,
       strftime(date_trunc('month', {_UTC_TS}), '%b %Y') AS month_label,
       event, CAST(count(*) AS BIGINT) AS events
FROM clickstream WHERE ts_ms IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY month, event NULLS FIRST
"""

MONTHLY_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', {_UTC_TS}) AS DATE) AS month,
       strftime(date_trunc('month', {_UTC_TS}), '%b %Y') AS month_label,
       CAST(count(*) AS BIGINT) AS events, count(*) / 1000.0 AS events_thousands
FROM clickstream WHERE ts_ms IS NOT NULL
GROUP BY 1, 2 ORDER BY month
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST({_UTC_TS} AS DATE) AS day, event, CAST(count(*) AS BIGINT) AS events
FROM clickstream WHERE ts_ms IS NOT NULL
GROUP BY 1, 2 ORDER BY day, event NULLS FIRST
"""

NON_VIEW_DAILY_COUNTS_SQL = f"""
SELECT * FROM ({DAILY_EVENT_COUNTS_SQL}) WHERE event IS NOT NULL AND event <> 'view'
ORDER BY day, event
"""

NON_VIEW_MONTHLY_COUNTS_SQL = f"""
SELECT * FROM ({MONTHLY_EVENT_COUNTS_SQL}) WHERE event IS NOT NULL AND event <> 'view'
ORDER BY month, event
"""

WEEKDAY_EVENT_COUNTS_SQL = f"""
SELECT CAST(isodow({_UTC_TS}) AS INTEGER) AS weekday, dayname({_UTC_TS}) AS weekday_name,
       CAST(count(*) AS BIGINT) AS events, count(*) / 1000.0 AS events_thousands
FROM clickstream WHERE ts_ms IS NOT NULL
GROUP BY 1, 2 ORDER BY weekday
"""
