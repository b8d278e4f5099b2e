"""Visitor activity: how many events each visitor has, and how that count is distributed.

The per-visitor counts are one hash aggregation. Whole-population statistics
(mean, standard deviation) are attached to every visitor through a scalar
subquery, never through an unpartitioned window that would pull all visitors
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketches; it keeps
# estimates well inside a 5% error.
APPROX_DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most 1 / accuracy of the rows.
APPROX_PERCENTILE_ACCURACY = 10_000


def events_per_visitor(events: DataFrame) -> DataFrame:
    """Per visitor (null visitor as one group): counted_events."""
    return events.groupBy("visitorid").agg(F.expr("count(1) AS counted_events"))


def event_profile(events: DataFrame) -> DataFrame:
    """One row: events, distinct non-null visitors, distinct non-null items."""
    return events.agg(F.expr("count(1) AS events"),
                      F.expr("count(DISTINCT visitorid) AS visitors"),
                      F.expr("count(DISTINCT itemid) AS items"))


def _summary_columns(above: tuple[int, ...]) -> list:
    return [F.expr(e) for e in (
        "avg(counted_events) AS avg_events",
        "max(counted_events) AS max_events",
        "stddev_samp(counted_events) AS sd_events",
        "CAST(median(counted_events) AS DOUBLE) AS median_events",
        *[f"count_if(counted_events > {t}) AS above_{t}" for t in above],
    )]


def activity_summary(per_visitor: DataFrame, above: tuple[int, ...] = (1, 10)) -> DataFrame:
    """One row over per-visitor counts: avg, max, sample sd, exact median, and
    for each threshold N the groups with more than N events (``above_N``).

    The exact median keeps one counter per distinct count value, and there are
    at most about sqrt(2 x events) of those, so it stays small at any scale.
    """
    return per_visitor.agg(*_summary_columns(above))


def activity_thresholds(per_visitor: DataFrame, above: tuple[int, ...] = (1, 10)) -> DataFrame:
    """One row per threshold N: the number of groups with more than N events."""
    counts = per_visitor.agg(*[F.count_if(F.col("counted_events") > F.lit(t)).alias(str(t))
                               for t in above])
    return counts.unpivot([], [str(t) for t in above], "threshold", "visitors").select(
        F.col("threshold").cast("int").alias("threshold"), "visitors")


def visitor_activity(events: DataFrame, per_visitor: DataFrame | None = None) -> DataFrame:
    """One row: the event profile with the summary of events per visitor.

    Events and visitors come from the per-visitor counts themselves; distinct
    items come from a second aggregation attached as a scalar subquery. Counts
    that are there already can be passed as ``per_visitor``.
    """
    per_visitor = events_per_visitor(events) if per_visitor is None else per_visitor
    items = events.agg(F.expr("count(DISTINCT itemid)")).scalar()
    return per_visitor.agg(
        F.expr("CAST(coalesce(sum(counted_events), 0) AS BIGINT) AS events"),
        F.expr("count(visitorid) AS visitors"),
        *_summary_columns((1, 10)),
    ).select("events", "visitors", items.alias("items"), "avg_events", "max_events",
             "sd_events", "median_events", "above_1", "above_10")


def activity_zscores(events: DataFrame) -> DataFrame:
    """Per visitor: counted_events and standard_units = (count - mean) / sample sd.

    Null for every row when there are fewer than two groups or the sd is 0.
    """
    return standard_units(events_per_visitor(events))


def standard_units(per_visitor: DataFrame) -> DataFrame:
    """Per-visitor counts with their distance from the mean in standard deviations."""
    stats = per_visitor.agg(F.expr(
        "named_struct('mean', avg(counted_events), 'sd', stddev_samp(counted_events))")).scalar()
    with_stats = per_visitor.select("visitorid", "counted_events", stats.alias("stats"))
    return with_stats.selectExpr(
        "visitorid", "counted_events",
        "CASE WHEN stats.sd <> 0 THEN (counted_events - stats.mean) / stats.sd END"
        " AS standard_units")


def activity_histogram(zscores: DataFrame, width: float = 0.5) -> DataFrame:
    """Fixed-width histogram of standard units: right-closed bins centred on
    multiples of ``width``; empty bins give no row and outliers are kept."""
    w = f"CAST({float(width)!r} AS DOUBLE)"
    return (zscores.where("standard_units IS NOT NULL")
            .groupBy(F.expr(f"CAST(ceil(standard_units / {w} - 0.5) AS BIGINT) AS bin"))
            .agg(F.expr("count(1) AS visitors"))
            .selectExpr("bin", f"bin * {w} AS center", "visitors"))


def approx_event_profile(events: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """One row: exact event count with sketched distinct visitors and items."""
    return events.agg(F.count(F.lit(1)).alias("events"),
                      F.approx_count_distinct("visitorid", rsd).alias("visitors"),
                      F.approx_count_distinct("itemid", rsd).alias("items"))


def approx_activity_quantiles(events: DataFrame,
                              accuracy: int = APPROX_PERCENTILE_ACCURACY) -> DataFrame:
    """One row: exact group count and maximum, approximate p50, p90 and p99 of events per visitor."""
    per_visitor = events_per_visitor(events)
    q = F.percentile_approx("counted_events", [0.5, 0.9, 0.99], accuracy)
    return per_visitor.agg(F.count(F.lit(1)).alias("visitors"),
                           F.max("counted_events").alias("max_events"),
                           q.alias("q")).select(
        "visitors", "max_events",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


def approx_property_profile(props: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """One row: exact record count with sketched distinct items, property names and triples.

    Triples are sketched as structs that carry a null flag per field, so nulls
    equal each other and a null never collides with a neighbouring field.
    """
    triple = F.struct(*[x for c in ("itemid", "property", "value")
                        for x in (F.col(c), F.col(c).isNull())])
    return props.agg(F.count(F.lit(1)).alias("records"),
                     F.approx_count_distinct(triple, rsd).alias("distinct_values"),
                     F.approx_count_distinct("itemid", rsd).alias("items"),
                     F.approx_count_distinct("property", rsd).alias("properties"))


_PER_VISITOR_SQL = "SELECT visitorid, count(*) AS counted_events FROM clickstream GROUP BY visitorid"

EVENTS_PER_VISITOR_SQL = """
SELECT visitorid, CAST(count(*) AS BIGINT) AS counted_events FROM clickstream GROUP BY visitorid
"""

VISITOR_ACTIVITY_SQL = f"""
WITH pv AS ({_PER_VISITOR_SQL})
SELECT CAST(sum(counted_events) AS BIGINT) AS events,
       CAST(count(visitorid) AS BIGINT) AS visitors,
       CAST((SELECT count(DISTINCT itemid) FROM clickstream) AS BIGINT) AS items,
       avg(counted_events) AS avg_events,
       CAST(max(counted_events) AS BIGINT) AS max_events,
       stddev_samp(counted_events) AS sd_events,
       CAST(median(counted_events) AS DOUBLE) AS median_events,
       CAST(count(*) FILTER (WHERE counted_events > 1) AS BIGINT) AS above_1,
       CAST(count(*) FILTER (WHERE counted_events > 10) AS BIGINT) AS above_10
FROM pv
"""

ACTIVITY_ZSCORES_SQL = f"""
WITH pv AS ({_PER_VISITOR_SQL}),
s AS (SELECT avg(counted_events) AS m, stddev_samp(counted_events) AS sd FROM pv)
SELECT pv.visitorid, CAST(pv.counted_events AS BIGINT) AS counted_events,
       CASE WHEN s.sd <> 0 THEN (pv.counted_events - s.m) / s.sd END AS standard_units
FROM pv, s
"""

ACTIVITY_HISTOGRAM_SQL = f"""
SELECT bin, bin * 0.5 AS center, CAST(count(*) AS BIGINT) AS visitors
FROM (SELECT CAST(ceil(standard_units / 0.5 - 0.5) AS BIGINT) AS bin
      FROM ({ACTIVITY_ZSCORES_SQL}) WHERE standard_units IS NOT NULL)
GROUP BY bin
"""
