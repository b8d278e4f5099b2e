"""What visitors do over time: visits, monthly visit figures, paths to a purchase, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import utc_date, utc_month
from shoplens.functions.kinds import ADD_TO_CART, KNOWN_KINDS, TRANSACTION, VIEW
from shoplens.operators.funnel import kind_counts

# A visit ends after this much time without an event: 30 minutes.
VISIT_GAP_MS = 1_800_000
#: About as many events go to one task when the events of a visitor and item are brought together.
TASK_EVENTS = 250_000


def visit_sessions(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """One row per visit: visitorid, start_ms, end_ms, events, views, add_to_cart, transactions.

    An event belongs to the visit of the visitor's previous event if it comes at most
    ``gap_ms`` after it. Events without a time or a visitor are left out.

    All events of a visitor within one time slot of length ``gap_ms`` belong together, so
    they are first added up by slot, which Spark combines before the shuffle. Only slots are
    put in order for each visitor, and these are limited by the time that the log covers:
    however busy a crawler is, a day of it is 48 rows.
    """
    slots = (events.where("ts_ms IS NOT NULL AND visitorid IS NOT NULL")
             .groupBy("visitorid", F.expr(f"ts_ms - pmod(ts_ms, {gap_ms}) AS slot"))
             .agg(F.expr("min(ts_ms) AS start_ms"), F.expr("max(ts_ms) AS end_ms"),
                  F.expr("count(1) AS events"), *kind_counts()))
    starts = slots.selectExpr(
        "*", f"""CAST(coalesce(start_ms - lag(end_ms) OVER (PARTITION BY visitorid ORDER BY slot)
                               > {gap_ms}, true) AS INT) AS starts""")
    visits = starts.selectExpr("*", "sum(starts) OVER (PARTITION BY visitorid ORDER BY slot) AS visit")
    sums = [F.expr(f"sum({c}) AS {c}") for c in ("events", "views", "add_to_cart", "transactions")]
    return visits.groupBy("visitorid", "visit").agg(
        F.expr("min(start_ms) AS start_ms"), F.expr("max(end_ms) AS end_ms"), *sums).drop("visit")


def monthly_visits(visits: DataFrame) -> DataFrame:
    """Figures of the visits that start in each month, in order of months."""
    return (visits.groupBy(utc_month("start_ms").alias("month")).agg(*[F.expr(e) for e in (
        "count(1) AS visits",
        "count(DISTINCT visitorid) AS visitors",
        "count_if(events = 1) AS single_event_visits",
        "count_if(transactions > 0) AS buying_visits",
        "avg(events) AS events_per_visit",
        "avg((end_ms - start_ms) / 60000D) AS mean_minutes",
        "count_if(transactions > 0) / count(1) AS conversion_rate",
    )]).orderBy("month"))


def conversion_paths(events: DataFrame) -> DataFrame:
    """Per visitor and item: when it was first viewed, put in the cart and bought, whether a
    purchase came at or after the first cart add, and the time from the first view to the first
    purchase at or after it.

    Few events repeat a pair, so adding them up before the shuffle would fill the memory of a task for
    little gain. Pairs are dealt over the more tasks the more events there are. There, only the first
    view and the first cart add of a pair matter, and only its purchases stay one by one.
    """
    known = ", ".join(f"'{k}'" for k in KNOWN_KINDS)
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-events.count() // TASK_EVENTS))
    steps = (events.where(f"ts_ms IS NOT NULL AND visitorid IS NOT NULL AND itemid IS NOT NULL AND event IN ({known})")
             .select("visitorid", "itemid", "event", "ts_ms").repartition(tasks, "visitorid", "itemid")
             .groupBy("visitorid", "itemid", "event", F.expr(f"CASE WHEN event = '{TRANSACTION}' THEN ts_ms END AS bought_ms"))
             .agg(F.expr("min(ts_ms) AS ts_ms")))
    # The default frame holds all rows up to the same time, so a view counts for a purchase in the same millisecond.
    viewed = steps.selectExpr("*", f"""min(CASE WHEN event = '{VIEW}' THEN ts_ms END)
                                       OVER (PARTITION BY visitorid, itemid ORDER BY ts_ms) AS viewed_ms""")
    return viewed.groupBy("visitorid", "itemid").agg(*[F.expr(e) for e in (
        f"min(CASE WHEN event = '{VIEW}' THEN ts_ms END) AS first_view_ms",
        f"min(CASE WHEN event = '{ADD_TO_CART}' THEN ts_ms END) AS first_cart_ms",
        "min(bought_ms) AS first_purchase_ms",
        f"coalesce(max(bought_ms) >= min(CASE WHEN event = '{ADD_TO_CART}' THEN ts_ms END), false) AS purchase_after_cart",
        "min(bought_ms - viewed_ms) AS view_to_purchase_ms",
    )])


def visitor_retention(events: DataFrame) -> DataFrame:
    """Per month of first visit and number of months later: how many of its visitors were active, and their share.

    Each visitor is reduced to the set of months with an event, which Spark builds before the shuffle.
    """
    day = utc_date("ts_ms")
    active = (events.where("ts_ms IS NOT NULL AND visitorid IS NOT NULL")
              .select("visitorid", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
              .groupBy("visitorid").agg(F.expr("collect_set(month) AS months")))
    counts = (active.selectExpr("array_min(months) AS cohort", "explode(months) AS month")
              .groupBy("cohort", "month").agg(F.expr("count(1) AS visitors")))
    return counts.selectExpr("make_date(cohort div 12, cohort % 12 + 1, 1) AS cohort_month",
                             "month - cohort AS months_later", "visitors",
                             "visitors / max(CASE WHEN month = cohort THEN visitors END) OVER (PARTITION BY cohort) AS retention")


# Event by event, in time order: a gap starts a new visit.
VISIT_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > {VISIT_GAP_MS}, true) AS starts
    FROM clickstream WHERE ts_ms IS NOT NULL AND visitorid IS NOT NULL
    WINDOW w AS (PARTITION BY visitorid ORDER BY ts_ms)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY visitorid ORDER BY ts_ms) AS visit FROM gaps)
SELECT visitorid, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS events,
       count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'addtocart') AS add_to_cart,
       count(*) FILTER (WHERE event = 'transaction') AS transactions
FROM numbered GROUP BY visitorid, visit
"""

MONTHLY_VISITS_SQL = f"""
SELECT CAST(date_trunc('month', make_timestamp(start_ms * 1000)) AS DATE) AS month, count(*) AS visits,
       count(DISTINCT visitorid) AS visitors, count(*) FILTER (WHERE events = 1) AS single_event_visits,
       count(*) FILTER (WHERE transactions > 0) AS buying_visits, avg(events) AS events_per_visit,
       avg((end_ms - start_ms) / 60000.0) AS mean_minutes,
       count(*) FILTER (WHERE transactions > 0) / count(*) AS conversion_rate
FROM ({VISIT_SESSIONS_SQL}) GROUP BY 1 ORDER BY 1
"""

CONVERSION_PATHS_SQL = """
WITH e AS (SELECT * FROM clickstream WHERE ts_ms IS NOT NULL AND visitorid IS NOT NULL AND itemid IS NOT NULL
           AND event IN ('view', 'addtocart', 'transaction')),
firsts AS (
    SELECT visitorid, itemid, min(ts_ms) FILTER (WHERE event = 'view') AS first_view_ms,
           min(ts_ms) FILTER (WHERE event = 'addtocart') AS first_cart_ms,
           min(ts_ms) FILTER (WHERE event = 'transaction') AS first_purchase_ms
    FROM e GROUP BY visitorid, itemid)
SELECT f.*,
       EXISTS (SELECT 1 FROM e WHERE e.visitorid = f.visitorid AND e.itemid = f.itemid AND e.event = 'transaction'
               AND e.ts_ms >= f.first_cart_ms) AS purchase_after_cart,
       (SELECT min(ts_ms) FROM e WHERE e.visitorid = f.visitorid AND e.itemid = f.itemid AND e.event = 'transaction'
        AND e.ts_ms >= f.first_view_ms) - f.first_view_ms AS view_to_purchase_ms
FROM firsts f
"""

VISITOR_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT visitorid, date_trunc('month', make_timestamp(ts_ms * 1000)) AS month
                FROM clickstream WHERE ts_ms IS NOT NULL AND visitorid IS NOT NULL),
cohorts AS (SELECT visitorid, min(month) AS cohort FROM active GROUP BY visitorid),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_later,
       count(*) AS visitors, count(*) / max(s.n) AS retention
FROM active a JOIN cohorts c USING (visitorid) JOIN sizes s USING (cohort) GROUP BY 1, 2
"""
