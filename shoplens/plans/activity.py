"""Activity jobs: how many events visitors have, and how that is distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity, timeline
from shoplens.plans.delivery import deliver_tables
from shoplens.session import materialize, new_work_dir
from shoplens.sources.catalog import cached_views
from shoplens.sources.tables import load_clickstream


def visitor_activity_report(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """One row profiling the log and the events per visitor.

    The event table is named ``clickstream`` for SQL and cached while the
    statistics run, then released; the histogram of activity z-scores and the
    events per weekday are delivered as side tables. The returned row is read
    back from the delivered copy, so it does not depend on the cache.
    """
    events = load_clickstream(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "visitor_activity_report")
    with cached_views(spark, {"clickstream": events}, cache=["clickstream"]):
        cached = spark.table("clickstream")
        per_visitor = materialize(activity.events_per_visitor(cached), "events_per_visitor")
        paths = deliver_tables({
            "summary": activity.visitor_activity(cached, per_visitor),
            "activity_histogram": activity.activity_histogram(activity.standard_units(per_visitor)),
            "weekday_event_counts": timeline.weekday_event_counts(cached),
        }, out_dir)
    return spark.read.parquet(paths["summary"])


def events_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per visitor, the null visitor as one group."""
    return activity.events_per_visitor(load_clickstream(spark, data_dir))


def activity_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's event count in standard units."""
    return activity.activity_zscores(load_clickstream(spark, data_dir))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of activity z-scores in bins of width 0.5."""
    return activity.activity_histogram(activity.activity_zscores(load_clickstream(spark, data_dir)))


def approx_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact event count with sketched distinct visitors and items."""
    return activity.approx_event_profile(load_clickstream(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of events per visitor."""
    return activity.approx_activity_quantiles(load_clickstream(spark, data_dir))
