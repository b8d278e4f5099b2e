"""Interactive session support: named, cached tables for repeated ad-hoc statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.activity import events_per_visitor
from shoplens.plans.delivery import deliver_tables
from shoplens.session import new_work_dir
from shoplens.sources.catalog import cached_views
from shoplens.sources.tables import load_clickstream, load_item_properties

# View names under which the session's tables are registered.
EVENTS_VIEW = "clickstream"
VISITOR_EVENTS_VIEW = "visitor_events"
PROPERTIES_VIEW = "item_properties"

# Statistics an analyst runs repeatedly over the named views; each scans a
# cached view rather than the files.
SESSION_STATISTICS_SQL = f"""
SELECT 'events' AS statistic, CAST(count(*) AS DOUBLE) AS value FROM {EVENTS_VIEW}
UNION ALL SELECT 'visitors', CAST(count(DISTINCT visitorid) AS DOUBLE) FROM {EVENTS_VIEW}
UNION ALL SELECT 'items', CAST(count(DISTINCT itemid) AS DOUBLE) FROM {EVENTS_VIEW}
UNION ALL SELECT 'visitor_groups', CAST(count(*) AS DOUBLE) FROM {VISITOR_EVENTS_VIEW}
UNION ALL SELECT 'avg_events', CAST(avg(counted_events) AS DOUBLE) FROM {VISITOR_EVENTS_VIEW}
UNION ALL SELECT 'max_events', CAST(max(counted_events) AS DOUBLE) FROM {VISITOR_EVENTS_VIEW}
UNION ALL SELECT 'median_events', CAST(median(counted_events) AS DOUBLE) FROM {VISITOR_EVENTS_VIEW}
UNION ALL SELECT 'property_records', CAST(count(*) AS DOUBLE) FROM {PROPERTIES_VIEW}
UNION ALL SELECT 'property_items', CAST(count(DISTINCT itemid) AS DOUBLE) FROM {PROPERTIES_VIEW}
"""


def cached_event_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the event, per-visitor and property tables as views, cache them
    while the session statistics run, then release them.

    Returns the statistics (statistic, value), read back from where they were
    delivered so that the result does not depend on the released caches.
    """
    events = load_clickstream(spark, data_dir)
    tables = {EVENTS_VIEW: events, VISITOR_EVENTS_VIEW: events_per_visitor(events),
              PROPERTIES_VIEW: load_item_properties(spark, data_dir)}
    out_dir = out_dir or new_work_dir(spark, "cached_event_views")
    with cached_views(spark, tables, cache=list(tables)):
        paths = deliver_tables({"statistics": spark.sql(SESSION_STATISTICS_SQL)}, out_dir)
    return spark.read.parquet(paths["statistics"])


# The same statistics over the tables as stored, for checking.
CACHED_EVENT_VIEWS_SQL = SESSION_STATISTICS_SQL.replace(
    f"FROM {VISITOR_EVENTS_VIEW}",
    "FROM (SELECT visitorid, count(*) AS counted_events FROM clickstream GROUP BY visitorid)"
).replace(f"FROM {PROPERTIES_VIEW}",
          "FROM (SELECT * FROM item_properties_1 UNION ALL SELECT * FROM item_properties_2)")
