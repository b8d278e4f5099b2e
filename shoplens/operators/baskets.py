"""Items that are bought together, and what purchases were worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import utc_month
from shoplens.functions.kinds import TRANSACTION
from shoplens.functions.parse import strict_long
from shoplens.operators.enrich import events_in_state, item_states
from shoplens.operators.properties import ALL_PROPERTIES_SQL, CATEGORY_PROPERTY
from shoplens.session import materialize

# The property that carries prices, such as ``n1236.000``.
PRICE_PROPERTY = "145"


def bought_together(events: DataFrame) -> DataFrame:
    """Pairs of items that share a purchase: item_a < item_b, baskets, a_to_b, b_to_a, lift.

    A basket is the set of different items of one transaction id. ``a_to_b`` is the share of
    the baskets with item_a that also hold item_b; ``lift`` says how much more often the two
    meet than they would by chance. Pairs are made within baskets only and counted before the
    shuffle; adaptive execution splits a basket that is very large.
    """
    baskets = materialize(
        events.where(f"event = '{TRANSACTION}' AND transactionid IS NOT NULL AND itemid IS NOT NULL")
        .select("transactionid", "itemid").distinct(), "baskets")
    total = baskets.select("transactionid").distinct().count()
    held = baskets.groupBy("itemid").agg(F.expr("count(1) AS held"))
    pairs = (baskets.withColumnRenamed("itemid", "item_a")
             .join(baskets.withColumnRenamed("itemid", "item_b"), "transactionid").where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.expr("count(1) AS baskets")))
    return (pairs.join(held.toDF("item_a", "with_a"), "item_a").join(held.toDF("item_b", "with_b"), "item_b")
            .selectExpr("item_a", "item_b", "baskets", "baskets / with_a AS a_to_b", "baskets / with_b AS b_to_a",
                        f"CAST(baskets AS DOUBLE) * {total} / with_a / with_b AS lift"))


def priced_purchases(events: DataFrame, props: DataFrame, ancestors: DataFrame,
                     price_property: str = PRICE_PROPERTY) -> DataFrame:
    """Every different purchase row with its item's root category and price as known just before it.

    The price is null where none was recorded or the latest value isn't one; no older price takes its place.
    """
    states = item_states(props, {CATEGORY_PROPERTY: "category", price_property: "price"})
    states = (states.withColumn("categoryid", strict_long(F.trim("category.value")))
              .join(ancestors.select("categoryid", "ancestorid"), "categoryid", "left")
              .selectExpr("itemid", "since", "until", "ancestorid", "trim(price.value) AS price"))
    bought = events.where(f"ts_ms IS NOT NULL AND event = '{TRANSACTION}'").distinct()
    return events_in_state(bought, states).withColumn("price", F.expr(
        r"CASE WHEN price RLIKE '^n[0-9]+\\.[0-9]+\\z' THEN CAST(substring(price, 2) AS DOUBLE) END"))


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Per month and root category (null as one group): purchases, orders, unpriced purchases and revenue."""
    return purchases.groupBy(utc_month("ts_ms").alias("month"), "ancestorid").agg(*[F.expr(e) for e in (
        "count(1) AS purchases", "count(DISTINCT transactionid) AS orders", "count_if(price IS NULL) AS unpriced",
        "coalesce(sum(price), 0D) AS revenue")])


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT transactionid, itemid FROM clickstream
           WHERE event = 'transaction' AND transactionid IS NOT NULL AND itemid IS NOT NULL),
n AS (SELECT itemid, count(*) AS held FROM b GROUP BY itemid)
SELECT x.itemid AS item_a, y.itemid AS item_b, count(*) AS baskets, count(*) / max(p.held) AS a_to_b,
       count(*) / max(q.held) AS b_to_a,
       count(*) * (SELECT count(DISTINCT transactionid) FROM b) / (max(p.held) * max(q.held)) AS lift
FROM b x JOIN b y ON x.transactionid = y.transactionid AND x.itemid < y.itemid
JOIN n p ON p.itemid = x.itemid JOIN n q ON q.itemid = y.itemid GROUP BY x.itemid, y.itemid
"""


def monthly_revenue_sql(ancestors_sql: str) -> str:
    """For each purchase the latest earlier records of its item, looked up one purchase at a time."""
    def known(name: str) -> str:
        return f"""trim((SELECT max(p.value) FROM p WHERE p.itemid = e.itemid AND p.property = '{name}' AND p.ts_ms = (
                   SELECT max(q.ts_ms) FROM p q WHERE q.itemid = e.itemid AND q.property = '{name}' AND q.ts_ms < e.ts_ms)), ' ')"""
    return f"""
WITH p AS (SELECT * FROM {ALL_PROPERTIES_SQL}),
e AS (SELECT DISTINCT * FROM clickstream WHERE event = 'transaction' AND ts_ms IS NOT NULL),
f AS (SELECT e.*, {known('categoryid')} AS category, {known(PRICE_PROPERTY)} AS value FROM e),
t AS (SELECT *, CASE WHEN regexp_full_match(category, '-?[0-9]+') THEN TRY_CAST(category AS BIGINT) END AS categoryid,
             CASE WHEN regexp_full_match(value, 'n[0-9]+\\.[0-9]+') THEN CAST(value[2:] AS DOUBLE) END AS price FROM f)
SELECT CAST(date_trunc('month', make_timestamp(t.ts_ms * 1000)) AS DATE) AS month, a.ancestorid, count(*) AS purchases,
       count(DISTINCT transactionid) AS orders, count(*) FILTER (WHERE price IS NULL) AS unpriced,
       coalesce(sum(price), 0) AS revenue
FROM t LEFT JOIN ({ancestors_sql}) a ON a.categoryid = t.categoryid GROUP BY 1, 2
"""
