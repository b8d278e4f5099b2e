"""Calendar jobs: events per month, day and weekday, and validation of kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.kinds import is_known_kind
from shoplens.operators import timeline
from shoplens.plans.delivery import deliver_counted, deliver_tables
from shoplens.session import new_work_dir
from shoplens.sources.tables import load_clickstream


def monthly_event_report(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Events per month and kind in calendar order.

    The monthly totals, the daily series per kind and the daily series without
    views are delivered as side tables. The log is read once, for the daily
    series; everything else is summed from that.
    """
    out_dir = out_dir or new_work_dir(spark, "monthly_event_report")
    path, _ = deliver_counted(timeline.daily_event_counts(load_clickstream(spark, data_dir)), out_dir,
                              "daily_event_counts")
    daily = spark.read.parquet(path)
    monthly = timeline.months_of_days(daily)
    deliver_tables({"monthly_totals": timeline.totals_of_months(monthly),
                    "non_view_daily_counts": timeline.non_view_counts(daily).orderBy("day", "event")}, out_dir)
    return monthly


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events per calendar month, also in thousands."""
    return timeline.monthly_totals(load_clickstream(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per calendar day and kind."""
    return timeline.daily_event_counts(load_clickstream(spark, data_dir))


def non_view_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series per kind without views."""
    return timeline.non_view_counts(timeline.daily_event_counts(load_clickstream(spark, data_dir)))


def non_view_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series per kind without views."""
    return timeline.non_view_counts(
        timeline.monthly_event_counts(load_clickstream(spark, data_dir)))


def weekday_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day of the week, Monday first."""
    return timeline.weekday_event_counts(load_clickstream(spark, data_dir))


def events_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with a readable UTC date-time in place of the epoch."""
    return timeline.events_with_date(load_clickstream(spark, data_dir))


def event_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw event kind, and whether the kind is one of the three known ones."""
    events = load_clickstream(spark, data_dir)
    return (events.groupBy("event").agg(F.count(F.lit(1)).alias("events"))
            .select("event", is_known_kind("event").alias("known"), "events"))


EVENT_KIND_COUNTS_SQL = """
SELECT event, coalesce(event IN ('view', 'addtocart', 'transaction'), false) AS known,
       CAST(count(*) AS BIGINT) AS events
FROM clickstream GROUP BY event
"""
