"""Events enriched with the item property history and the category forest.

Joins here meet two kinds of skew: a few very popular items hold a large share
of all events, and one crawler visitor holds many more. Aggregations are
therefore pre-aggregated per item before they meet the category side, and joins
on the item are left to adaptive execution, which splits popular items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import MS_PER_DAY
from shoplens.functions.parse import strict_long
from shoplens.operators.funnel import item_funnel
from shoplens.operators.hierarchy import root_categories
from shoplens.operators.properties import (
    ALL_PROPERTIES_SQL,
    AVAILABLE_PROPERTY,
    CATEGORY_PROPERTY,
    ITEM_CATEGORIES_SQL,
    descriptive_properties,
    item_categories,
)


def active_item_categories(events: DataFrame, props: DataFrame) -> DataFrame:
    """Distinct (itemid, categoryid) of every category record of items that have events.

    An item that moved keeps every category it had; a category value that is
    not a number stays as a null categoryid.
    """
    items = events.where(F.col("itemid").isNotNull()).select("itemid").distinct()
    return (item_categories(props).where(F.col("itemid").isNotNull())
            .join(items, "itemid", "left_semi").distinct())


def root_level_items(events: DataFrame, props: DataFrame, tree: DataFrame) -> DataFrame:
    """Rows of :func:`active_item_categories` filed directly under a root category."""
    return (active_item_categories(events, props)
            .join(root_categories(tree), "categoryid", "left_semi")
            .select("itemid", "categoryid"))


def item_root_records(props: DataFrame, ancestors: DataFrame) -> DataFrame:
    """(itemid, ancestorid) for every category record whose category resolves; repeats kept."""
    return (item_categories(props).where(F.col("categoryid").isNotNull())
            .join(ancestors.select("categoryid", "ancestorid"), "categoryid")
            .select("itemid", "ancestorid"))


def event_root_categories(events: DataFrame, props: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Each event meets the root of every category record its item ever had.

    There is no time condition, so rows are not a count of events. The small
    category side is joined to the roots first; the event side is then joined
    once on itemid, where adaptive execution splits hot items.
    """
    roots = item_root_records(props, ancestors)
    return (events.where(F.col("itemid").isNotNull()).select("itemid", "ts_ms")
            .join(roots, "itemid").select("itemid", "ts_ms", "ancestorid"))


def category_funnel(events: DataFrame, props: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Per root category: events, views, add_to_cart, transactions.

    Each event counts once under every distinct root of its item. Events are
    counted per item first, so the join to roots moves one row per item rather
    than one per event.
    """
    per_item = item_funnel(events.where(F.col("itemid").isNotNull()))
    roots = item_root_records(props, ancestors).distinct()
    return per_item.join(roots, "itemid").groupBy("ancestorid").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("events", "views", "add_to_cart", "transactions")])


def property_recency_weights(events: DataFrame, props: DataFrame) -> DataFrame:
    """For each event and each descriptive property of its item, 1 / days since the
    latest record of that property strictly before the event.

    An event is a distinct (ts_ms, itemid, visitorid). A record is the latest one
    from just after its own time up to the time of the next record of the same item
    and property, so events meet these intervals in one join on the item. At most
    one interval of a property holds an event, and the join has no hints, so
    adaptive execution can split popular items. Repeated records get an empty
    interval, all but one of them.
    """
    ev = (events.where("ts_ms IS NOT NULL AND itemid IS NOT NULL")
          .select("ts_ms", "itemid", "visitorid").distinct())
    records = (descriptive_properties(props).where("ts_ms IS NOT NULL AND itemid IS NOT NULL")
               .selectExpr("itemid", "property", "ts_ms AS since",
                           "lead(ts_ms) OVER (PARTITION BY itemid, property ORDER BY ts_ms) AS until")
               .where("until IS NULL OR until > since"))
    return (ev.join(records, "itemid").where("ts_ms > since AND (until IS NULL OR ts_ms <= until)")
            .selectExpr("ts_ms", "itemid", "visitorid", "property",
                        f"CAST({MS_PER_DAY} AS DOUBLE) / (ts_ms - since) AS weight"))


def item_states(props: DataFrame, names: dict[str, str]) -> DataFrame:
    """What was known of each item over time: itemid, since, until and one column for each property.

    ``names`` maps property names to columns. A state is known just after ``since`` up to and
    including ``until`` (null for the last). A null value is a value; of several values recorded
    at once the greatest text is taken. Every column is a struct of one value, which is null
    itself until the property is first recorded.
    """
    listed = ", ".join(f"'{n}'" for n in names)
    recorded = (props.where(f"ts_ms IS NOT NULL AND itemid IS NOT NULL AND property IN ({listed})")
                .groupBy("itemid", "ts_ms").agg(*[
                    F.expr(f"max(CASE WHEN property = '{n}' THEN struct(value) END) AS `{c}`") for n, c in names.items()]))
    over = "OVER (PARTITION BY itemid ORDER BY ts_ms)"
    return recorded.selectExpr("itemid", "ts_ms AS since", f"lead(ts_ms) {over} AS until",
                               *[f"last_value(`{c}`, true) {over} AS `{c}`" for c in names.values()])


def events_in_state(events: DataFrame, states: DataFrame) -> DataFrame:
    """Every event with the columns of ``states`` as they were known just before it, null where nothing was.

    A state is looked up by its item alone and at most one holds an event, so this is a plain
    outer join, in which adaptive execution splits the events of popular items.
    """
    keyed = states.withColumnRenamed("itemid", "state_itemid")
    return events.join(keyed, F.expr("itemid = state_itemid AND ts_ms > since AND (until IS NULL OR ts_ms <= until)"),
                       "left").drop("state_itemid", "since", "until")


def events_with_item_state(events: DataFrame, props: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Every event, repeated rows kept, with its item's category, root category and availability just before it."""
    states = item_states(props, {CATEGORY_PROPERTY: "category", AVAILABLE_PROPERTY: "availability"})
    states = (states.withColumn("categoryid", strict_long(F.trim("category.value")))
              .join(ancestors.select("categoryid", "ancestorid"), "categoryid", "left")
              .selectExpr("itemid", "since", "until", "categoryid", "ancestorid", "availability.value AS available"))
    return events_in_state(events, states)


def category_item_counts(events: DataFrame, props: DataFrame, branches: DataFrame) -> DataFrame:
    """Per resolved category the items ever filed in its branch (itself and all categories below), and their events.

    ``branches`` comes from :func:`~shoplens.operators.hierarchy.category_branches`. Events are counted
    per item, and items that were filed under the same categories are then counted together, so neither
    meets the categories above one by one. A set of categories counts once in each branch that holds any of it.
    """
    known = branches.where("categoryid = branchid").select("categoryid")
    filed = (item_categories(props).where("itemid IS NOT NULL").join(known, "categoryid", "left_semi")
             .groupBy("itemid").agg(F.expr("array_sort(collect_set(categoryid)) AS categories")))
    per_item = events.where("itemid IS NOT NULL").groupBy("itemid").agg(F.expr("count(1) AS events"))
    alike = filed.join(per_item, "itemid", "left").groupBy("categories").agg(
        F.expr("count(1) AS items"), F.expr("coalesce(sum(events), 0) AS events"))
    once = (alike.selectExpr("*", "explode(categories) AS categoryid").join(branches, "categoryid")
            .groupBy("branchid", "categories").agg(F.expr("max(items) AS items"), F.expr("max(events) AS events")))
    counts = once.groupBy("branchid").agg(F.expr("sum(items) AS items"), F.expr("sum(events) AS events"))
    return known.join(counts, F.expr("categoryid = branchid"), "left").selectExpr(
        "categoryid", "coalesce(items, 0) AS items", "coalesce(events, 0) AS events")


def category_top_items(events: DataFrame, props: DataFrame, ancestors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most different visitors under every root category, ties by smaller item id.

    An item competes under each root it was ever filed below. Spark keeps the best ``k`` of each root in
    every task before it shuffles them.
    """
    visitors = (events.where("itemid IS NOT NULL AND visitorid IS NOT NULL").groupBy("itemid")
                .agg(F.expr("count(DISTINCT visitorid) AS visitors")))
    return (item_root_records(props, ancestors).distinct().join(visitors, "itemid")
            .selectExpr("ancestorid", "CAST(row_number() OVER (PARTITION BY ancestorid ORDER BY visitors DESC, itemid)"
                        " AS INT) AS rank", "itemid", "visitors").where(F.col("rank") <= k))


ACTIVE_ITEM_CATEGORIES_SQL = f"""
SELECT DISTINCT c.itemid, c.categoryid FROM ({ITEM_CATEGORIES_SQL}) c
WHERE c.itemid IN (SELECT itemid FROM clickstream WHERE itemid IS NOT NULL)
"""

ROOT_LEVEL_ITEMS_SQL = f"""
SELECT * FROM ({ACTIVE_ITEM_CATEGORIES_SQL})
WHERE categoryid IN (SELECT categoryid FROM category_tree WHERE parentid IS NULL)
"""

# Plain inequality join: every event meets every earlier record of its item.
PROPERTY_RECENCY_WEIGHTS_SQL = f"""
WITH ev AS (SELECT DISTINCT ts_ms, itemid, visitorid FROM clickstream
            WHERE ts_ms IS NOT NULL AND itemid IS NOT NULL),
recs AS (SELECT ts_ms, itemid, property FROM {ALL_PROPERTIES_SQL}
         WHERE property IS NOT NULL AND property NOT IN ('categoryid', 'available')
           AND ts_ms IS NOT NULL)
SELECT e.ts_ms, e.itemid, e.visitorid, r.property,
       86400000.0 / (e.ts_ms - max(r.ts_ms)) AS weight
FROM ev e JOIN recs r ON r.itemid = e.itemid AND r.ts_ms < e.ts_ms
GROUP BY e.ts_ms, e.itemid, e.visitorid, r.property
"""


def event_root_categories_sql(ancestors_sql: str) -> str:
    """Plain three-way join of events, category records and a category map given as SQL."""
    return f"""
SELECT e.itemid, e.ts_ms, a.ancestorid
FROM clickstream e
JOIN ({ITEM_CATEGORIES_SQL}) c ON c.itemid = e.itemid AND c.categoryid IS NOT NULL
JOIN ({ancestors_sql}) a ON a.categoryid = c.categoryid
WHERE e.itemid IS NOT NULL
"""


def category_funnel_sql(ancestors_sql: str) -> str:
    """Per-root counts, each event once under every distinct root of its item."""
    return f"""
WITH roots AS (
    SELECT DISTINCT c.itemid, a.ancestorid
    FROM ({ITEM_CATEGORIES_SQL}) c JOIN ({ancestors_sql}) a ON a.categoryid = c.categoryid)
SELECT r.ancestorid,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE e.event = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE e.event = 'addtocart') AS BIGINT) AS add_to_cart,
       CAST(count(*) FILTER (WHERE e.event = 'transaction') AS BIGINT) AS transactions
FROM clickstream e JOIN roots r ON r.itemid = e.itemid
GROUP BY r.ancestorid
"""


def events_with_item_state_sql(ancestors_sql: str) -> str:
    """For each event the latest earlier records of its item, looked up one event at a time."""
    def known(name: str) -> str:
        return f"""(SELECT max(p.value) FROM p WHERE p.itemid = e.itemid AND p.property = '{name}' AND p.ts_ms = (
                    SELECT max(q.ts_ms) FROM p q WHERE q.itemid = e.itemid AND q.property = '{name}' AND q.ts_ms < e.ts_ms))"""
    return f"""
WITH p AS (SELECT * FROM {ALL_PROPERTIES_SQL}),
e AS (SELECT DISTINCT itemid, ts_ms FROM clickstream),
found AS (SELECT e.*, trim({known('categoryid')}, ' ') AS category, {known('available')} AS available FROM e),
typed AS (SELECT *, CASE WHEN regexp_full_match(category, '-?[0-9]+') THEN TRY_CAST(category AS BIGINT) END AS categoryid FROM found)
SELECT c.*, t.categoryid, a.ancestorid, t.available
FROM clickstream c JOIN typed t ON t.itemid IS NOT DISTINCT FROM c.itemid AND t.ts_ms IS NOT DISTINCT FROM c.ts_ms
LEFT JOIN ({ancestors_sql}) a ON a.categoryid = t.categoryid
"""


def category_item_counts_sql(branches_sql: str) -> str:
    """Every item in every branch, then its events, without any counting in between."""
    return f"""
WITH b AS ({branches_sql}),
filed AS (SELECT DISTINCT b.branchid, c.itemid FROM ({ITEM_CATEGORIES_SQL}) c JOIN b USING (categoryid) WHERE c.itemid IS NOT NULL),
n AS (SELECT itemid, count(*) AS events FROM clickstream GROUP BY itemid)
SELECT r.branchid AS categoryid, count(f.itemid) AS items, CAST(coalesce(sum(n.events), 0) AS BIGINT) AS events
FROM (SELECT DISTINCT branchid FROM b) r LEFT JOIN filed f USING (branchid) LEFT JOIN n USING (itemid) GROUP BY r.branchid
"""


def category_top_items_sql(ancestors_sql: str) -> str:
    return f"""
WITH v AS (SELECT itemid, count(DISTINCT visitorid) AS visitors FROM clickstream WHERE visitorid IS NOT NULL GROUP BY itemid),
r AS (SELECT DISTINCT a.ancestorid, c.itemid FROM ({ITEM_CATEGORIES_SQL}) c JOIN ({ancestors_sql}) a USING (categoryid))
SELECT ancestorid, CAST(row_number() OVER (PARTITION BY ancestorid ORDER BY visitors DESC, itemid) AS INTEGER) AS rank,
       itemid, visitors
FROM r JOIN v USING (itemid) QUALIFY rank <= 10
"""
