"""Purchase funnel: how often visitors view, add to cart and buy.

Every count runs as one hash aggregation with map-side partial counts, so a
visitor holding a large share of the log (a crawler) costs one partial row per
map task, not a hot reduce task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.kinds import ADD_TO_CART, TRANSACTION, VIEW, count_kind

FUNNEL_COLUMNS = ("visitorid", "total", "views", "add_to_cart", "transactions",
                  "transactions_to_total", "transactions_to_add_to_cart")


def kind_counts() -> list:
    return [
        count_kind("event", VIEW).alias("views"),
        count_kind("event", ADD_TO_CART).alias("add_to_cart"),
        count_kind("event", TRANSACTION).alias("transactions"),
    ]


def action_counts(events: DataFrame) -> DataFrame:
    """One row: all events, views, cart adds and purchases (rows, not distinct purchases)."""
    return events.agg(F.expr("count(1) AS total_actions"), *kind_counts())


def visitor_funnel(events: DataFrame) -> DataFrame:
    """Per visitor (null visitor as one group): total, views, add_to_cart, transactions."""
    return events.groupBy("visitorid").agg(F.expr("count(1) AS total"), *kind_counts())


def item_funnel(events: DataFrame) -> DataFrame:
    """Per item (null item as one group): events, views, add_to_cart, transactions.

    Combined map-side like the visitor funnel, so a very popular item costs one
    partial row per map task.
    """
    return events.groupBy("itemid").agg(F.expr("count(1) AS events"), *kind_counts())


def item_conversion(events: DataFrame) -> DataFrame:
    """The per-item funnel with cart adds per view and purchases per view (null
    without views), ordered by purchases, then item id."""
    return item_funnel(events).select(
        "*",
        F.try_divide(F.col("add_to_cart").cast("double"), F.col("views")).alias("add_to_cart_per_view"),
        F.try_divide(F.col("transactions").cast("double"), F.col("views")).alias("transactions_per_view"),
    ).orderBy(F.col("transactions").desc(), F.col("itemid").asc_nulls_first())


def with_conversion(funnel: DataFrame) -> DataFrame:
    """Adds purchases over all events, and over cart adds (null without cart adds)."""
    return funnel.selectExpr(
        "*",
        "CAST(transactions AS DOUBLE) / total AS transactions_to_total",
        "try_divide(CAST(transactions AS DOUBLE), add_to_cart) AS transactions_to_add_to_cart",
    )


def purchase_order() -> list:
    """Sort order of funnel rows: most purchases first, then visitor, null visitor first."""
    return [F.col("transactions").desc(), F.col("visitorid").asc_nulls_first()]


def visitor_conversion(events: DataFrame) -> DataFrame:
    """The per-visitor funnel with both purchase ratios, ordered by purchases."""
    return with_conversion(visitor_funnel(events)).orderBy(*purchase_order())


def visitor_count(events: DataFrame) -> DataFrame:
    """One row: distinct visitors, the null visitor counting as one."""
    return events.agg(F.expr(
        "count(DISTINCT visitorid) + coalesce(max(CAST(visitorid IS NULL AS BIGINT)), 0)"
        " AS visitors"))


def funnel_totals(funnel: DataFrame) -> DataFrame:
    """One row from the per-visitor funnel: the action counts and the number of visitors."""
    return funnel.selectExpr("coalesce(sum(total), 0) AS total_actions", "coalesce(sum(views), 0) AS views",
                             "coalesce(sum(add_to_cart), 0) AS add_to_cart",
                             "coalesce(sum(transactions), 0) AS transactions", "count(1) AS visitors")


def high_value_visitors(conversion: DataFrame, ratio_above: float = 0.5,
                        transactions_above: int = 10) -> DataFrame:
    """Visitors whose purchase share exceeds ``ratio_above`` (rule ``ratio``) and,
    separately, those with more than ``transactions_above`` purchases (rule ``count``).
    A visitor passing both appears once per rule."""
    rules = (f"filter(array(IF(transactions_to_total > CAST({ratio_above} AS DOUBLE), 'ratio', NULL),"
             f" IF(transactions > {transactions_above}, 'count', NULL)), r -> r IS NOT NULL)")
    return conversion.selectExpr(f"explode({rules}) AS rule", "visitorid", "total", "transactions",
                                 "transactions_to_total")


def top_buyers(conversion: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` visitors with most purchases, ranked 1..k (ties by visitor id).

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    per partition; the rank is numbered over those k rows only.
    """
    top = conversion.orderBy(*purchase_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*purchase_order())).cast("int")
    return top.select(rank.alias("rank"), *FUNNEL_COLUMNS)


VISITOR_FUNNEL_SQL = """
SELECT visitorid,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS add_to_cart,
       CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE event = 'transaction') AS DOUBLE) / count(*)
           AS transactions_to_total,
       CAST(count(*) FILTER (WHERE event = 'transaction') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE event = 'addtocart'), 0) AS transactions_to_add_to_cart
FROM clickstream
GROUP BY visitorid
ORDER BY transactions DESC, visitorid ASC NULLS FIRST
"""

ACTION_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_actions,
       CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS add_to_cart,
       CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions
FROM clickstream
"""

VISITOR_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS visitors FROM (SELECT DISTINCT visitorid FROM clickstream)
"""

HIGH_VALUE_VISITORS_SQL = f"""
WITH f AS ({VISITOR_FUNNEL_SQL})
SELECT 'ratio' AS rule, visitorid, total, transactions, transactions_to_total
FROM f WHERE transactions_to_total > 0.5
UNION ALL
SELECT 'count' AS rule, visitorid, total, transactions, transactions_to_total
FROM f WHERE transactions > 10
"""

ITEM_CONVERSION_SQL = """
SELECT itemid,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS add_to_cart,
       CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE event = 'addtocart') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE event = 'view'), 0) AS add_to_cart_per_view,
       CAST(count(*) FILTER (WHERE event = 'transaction') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE event = 'view'), 0) AS transactions_per_view
FROM clickstream
GROUP BY itemid
ORDER BY transactions DESC, itemid ASC NULLS FIRST
"""

TOP_BUYERS_SQL = f"""
WITH f AS ({VISITOR_FUNNEL_SQL})
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, visitorid ASC NULLS FIRST) AS INTEGER)
           AS rank, *
FROM f
ORDER BY transactions DESC, visitorid ASC NULLS FIRST
LIMIT 20
"""
