"""The item property history: a timestamped entity-attribute-value log.

It is kept long (one row per record) because a map per item would lose the
history. ``categoryid`` and ``available`` are special properties; every other
property is descriptive and its values are opaque text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import utc_datetime_string
from shoplens.functions.parse import strict_long

CATEGORY_PROPERTY = "categoryid"
AVAILABLE_PROPERTY = "available"
SPECIAL_PROPERTIES = (CATEGORY_PROPERTY, AVAILABLE_PROPERTY)


def properties_with_time(props: DataFrame) -> DataFrame:
    """Adds ``ts``, the UTC date-time string of ``ts_ms``, beside the epoch."""
    return props.withColumn("ts", utc_datetime_string("ts_ms"))


def item_categories(props: DataFrame) -> DataFrame:
    """(itemid, categoryid) for every ``categoryid`` record, repeats kept.

    The value is trimmed of spaces and read as a base-10 integer; anything else
    gives a null categoryid and the row stays.
    """
    return (props.where(F.col("property") == F.lit(CATEGORY_PROPERTY))
            .select("itemid", strict_long(F.trim(F.col("value"))).alias("categoryid")))


def descriptive_properties(props: DataFrame,
                           exclude: tuple[str, ...] = SPECIAL_PROPERTIES) -> DataFrame:
    """Records of named properties other than ``exclude``; all columns unchanged."""
    if not exclude:
        return props.where("property IS NOT NULL")
    listed = ", ".join(f"'{p}'" for p in exclude)
    return props.where(f"property IS NOT NULL AND property NOT IN ({listed})")


def distinct_property_values(props: DataFrame) -> DataFrame:
    """Distinct (itemid, property, value) triples over the whole history."""
    return props.select("itemid", "property", "value").distinct()


def property_profile(props: DataFrame) -> DataFrame:
    """One row: records, distinct_values (triples), items and properties among the triples.

    Records are counted per triple first (one shuffle with map-side combine);
    the profile is then a single aggregation over the triples.
    """
    triples = props.groupBy("itemid", "property", "value").agg(F.expr("count(1) AS n"))
    return triples.agg(*[F.expr(e) for e in (
        "CAST(coalesce(sum(n), 0) AS BIGINT) AS records",
        "count(1) AS distinct_values",
        "count(DISTINCT itemid) AS items",
        "count(DISTINCT property) AS properties",
    )])


def latest_properties(props: DataFrame, at_ms: int) -> DataFrame:
    """Each item's value of every property as of ``at_ms``, with the time it was recorded.

    A record at exactly ``at_ms`` counts. A null value is a value and no older one takes its
    place. Of several values recorded at the same time the greatest text is taken, null being
    the smallest. Records without a time, item or property name are left out.
    """
    return (props.where(f"ts_ms <= {at_ms} AND itemid IS NOT NULL AND property IS NOT NULL")
            .groupBy("itemid", "property").agg(F.expr("max(struct(ts_ms, value)) AS latest"))
            .selectExpr("itemid", "property", "latest.value AS value", "latest.ts_ms AS ts_ms"))


def property_periods(props: DataFrame) -> DataFrame:
    """From when until when each item had each value of a property; the last period has no end.

    Recording a value again unchanged starts no new period. Ties and null values are treated
    as in :func:`latest_properties`.
    """
    recorded = (props.where("ts_ms IS NOT NULL AND itemid IS NOT NULL AND property IS NOT NULL")
                .groupBy("itemid", "property", "ts_ms").agg(F.expr("max(struct(value)) AS recorded")))
    # Before an item's first record there is no struct at all, which differs from a struct that holds null.
    changed = recorded.selectExpr(
        "*", "lag(recorded) OVER (PARTITION BY itemid, property ORDER BY ts_ms) AS before").where("NOT recorded <=> before")
    return changed.selectExpr("itemid", "property", "recorded.value AS value", "ts_ms AS from_ms",
                              "lead(ts_ms) OVER (PARTITION BY itemid, property ORDER BY ts_ms) AS until_ms")


def properties_per_item(props: DataFrame) -> DataFrame:
    """Per item (null item as one group): distinct non-null property names, in item order."""
    return (props.groupBy("itemid").agg(F.expr("count(DISTINCT property) AS properties"))
            .orderBy(F.col("itemid").asc_nulls_first()))


def active_items(events: DataFrame) -> DataFrame:
    """Distinct items with at least one event (one null row if an event has no item)."""
    return events.select("itemid").distinct()


# Both parts of the property history together, every row kept.
ALL_PROPERTIES_SQL = "(SELECT * FROM item_properties_1 UNION ALL SELECT * FROM item_properties_2)"

PROPERTIES_WITH_TIME_SQL = f"""
SELECT ts_ms, itemid, property, value,
       strftime(make_timestamp(CAST(floor(ts_ms / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS ts
FROM {ALL_PROPERTIES_SQL}
"""

ITEM_CATEGORIES_SQL = f"""
SELECT itemid,
       CASE WHEN regexp_full_match(trim(value, ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(value, ' ') AS BIGINT) END AS categoryid
FROM {ALL_PROPERTIES_SQL}
WHERE property = 'categoryid'
"""

DESCRIPTIVE_PROPERTIES_SQL = f"""
SELECT ts_ms, itemid, property, value FROM {ALL_PROPERTIES_SQL}
WHERE property IS NOT NULL AND property NOT IN ('categoryid', 'available')
"""

DISTINCT_PROPERTY_VALUES_SQL = f"""
SELECT DISTINCT itemid, property, value FROM {ALL_PROPERTIES_SQL}
"""

PROPERTY_PROFILE_SQL = f"""
SELECT CAST((SELECT count(*) FROM {ALL_PROPERTIES_SQL}) AS BIGINT) AS records,
       CAST(count(*) AS BIGINT) AS distinct_values,
       CAST(count(DISTINCT itemid) AS BIGINT) AS items,
       CAST(count(DISTINCT property) AS BIGINT) AS properties
FROM (SELECT DISTINCT itemid, property, value FROM {ALL_PROPERTIES_SQL})
"""

PROPERTIES_PER_ITEM_SQL = f"""
SELECT itemid, CAST(count(DISTINCT property) AS BIGINT) AS properties
FROM {ALL_PROPERTIES_SQL} GROUP BY itemid ORDER BY itemid NULLS FIRST
"""

ACTIVE_ITEMS_SQL = "SELECT DISTINCT itemid FROM clickstream"

# The records of the latest time, by a plain comparison with the maximum.
_RECORDED_SQL = f"""(SELECT * FROM {ALL_PROPERTIES_SQL}
                     WHERE ts_ms IS NOT NULL AND itemid IS NOT NULL AND property IS NOT NULL)"""


def latest_properties_sql(at_ms: int) -> str:
    return f"""
WITH r AS (SELECT * FROM {_RECORDED_SQL} WHERE ts_ms <= {at_ms}),
latest AS (SELECT itemid, property, max(ts_ms) AS ts_ms FROM r GROUP BY itemid, property)
SELECT r.itemid, r.property, max(r.value) AS value, r.ts_ms
FROM r JOIN latest USING (itemid, property, ts_ms) GROUP BY r.itemid, r.property, r.ts_ms
"""


PROPERTY_PERIODS_SQL = f"""
WITH r AS (SELECT itemid, property, ts_ms, max(value) AS value FROM {_RECORDED_SQL} GROUP BY ALL),
changed AS (SELECT * FROM r WHERE NOT EXISTS (
    SELECT 1 FROM r b WHERE b.itemid = r.itemid AND b.property = r.property AND b.value IS NOT DISTINCT FROM r.value
    AND b.ts_ms = (SELECT max(p.ts_ms) FROM r p WHERE p.itemid = r.itemid AND p.property = r.property AND p.ts_ms < r.ts_ms)))
SELECT itemid, property, value, ts_ms AS from_ms,
       lead(ts_ms) OVER (PARTITION BY itemid, property ORDER BY ts_ms) AS until_ms
FROM changed
"""
