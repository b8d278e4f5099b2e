"""Ratings derived from behaviour: event scores and per visitor-item means.

Scores depend on the exact event kind; anything that is not a view or a cart
add (purchases, null and unknown kinds alike) gets the default score. The
visitor-item aggregation is one hash aggregation with partial means, so a
visitor or item holding a large share of the log is combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import MS_PER_DAY
from shoplens.functions.kinds import (
    EVENT_SCORE_DEFAULT,
    EVENT_SCORE_WEIGHTS,
    UNIT_RATING_DEFAULT,
    UNIT_RATING_WEIGHTS,
    kind_weight,
)
from shoplens.functions.parse import narrow_to_int


def event_scores(events: DataFrame, weights: Mapping[str, int] = EVENT_SCORE_WEIGHTS,
                 default: int = EVENT_SCORE_DEFAULT) -> DataFrame:
    """visitorid, itemid and an INT score per event row, repeats kept."""
    return events.select("visitorid", "itemid",
                         kind_weight("event", weights, default).cast("int").alias("score"))


def events_with_ratings(events: DataFrame, weights: Mapping[str, float] = UNIT_RATING_WEIGHTS,
                        default: float = UNIT_RATING_DEFAULT) -> DataFrame:
    """The events with ``event_rating`` on the unit scale, each row rated on its own kind."""
    return events.withColumn("event_rating",
                             kind_weight("event", weights, default).cast("double"))


def _rated(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("visitorid").isNotNull() & F.col("itemid").isNotNull())


def mean_ratings(events: DataFrame) -> DataFrame:
    """(visitorid, itemid, rating): the mean event score; the recommender's input."""
    return (_rated(event_scores(events)).groupBy("visitorid", "itemid")
            .agg(F.avg("score").alias("rating")))


def summed_ratings(events: DataFrame) -> DataFrame:
    """(visitorid, itemid, rating): the sum of event scores, as a double."""
    return (_rated(event_scores(events)).groupBy("visitorid", "itemid")
            .agg(F.sum("score").cast("double").alias("rating")))


def unit_rating_means(events: DataFrame) -> DataFrame:
    """(visitorid, itemid, rating): the mean of the unit-scale event ratings."""
    return (_rated(events_with_ratings(events)).groupBy("visitorid", "itemid")
            .agg(F.avg("event_rating").alias("rating")))


def recency_ratings(events: DataFrame, at_ms: int) -> DataFrame:
    """(visitorid, itemid, rating, weight): the mean event score as of ``at_ms``, each event weighted by
    1 / its age in days. ``weight`` adds up the weights, by which old pairs can be discounted. Events at
    or after ``at_ms`` are left out."""
    scored = (_rated(events.where(f"ts_ms < {at_ms}"))
              .select("visitorid", "itemid", kind_weight("event", EVENT_SCORE_WEIGHTS, EVENT_SCORE_DEFAULT).alias("score"),
                      F.expr(f"{MS_PER_DAY}D / ({at_ms} - ts_ms) AS weight")))
    return scored.groupBy("visitorid", "itemid").agg(
        F.expr("sum(weight * score) / sum(weight) AS rating"), F.expr("sum(weight) AS weight"))


def split_ratings(events: DataFrame, at_ms: int) -> tuple[DataFrame, DataFrame]:
    """Rating triples of the events before ``at_ms``, and those of later events for pairs that have no earlier one."""
    before = rating_triples(mean_ratings(events.where(f"ts_ms < {at_ms}")))
    after = rating_triples(mean_ratings(events.where(f"ts_ms >= {at_ms}")))
    return before, after.join(before, ["visitorid", "itemid"], "left_anti")


def rating_triples(ratings: DataFrame) -> DataFrame:
    """Ratings with ids narrowed to INT for the factor model; overflow fails the job."""
    return ratings.select(narrow_to_int("visitorid", "visitorid").alias("visitorid"),
                          narrow_to_int("itemid", "itemid").alias("itemid"),
                          F.col("rating").cast("double").alias("rating"))


def preview(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows, in no defined order unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


EVENT_SCORES_SQL = """
SELECT visitorid, itemid,
       CAST(CASE WHEN event = 'view' THEN 3 WHEN event = 'addtocart' THEN 7 ELSE 10 END AS INTEGER)
           AS score
FROM clickstream
"""

EVENTS_WITH_RATINGS_SQL = """
SELECT ts_ms, visitorid, event, itemid, transactionid,
       CAST(CASE WHEN event = 'view' THEN 0.3 WHEN event = 'addtocart' THEN 0.7 ELSE 1.0 END AS DOUBLE)
           AS event_rating
FROM clickstream
"""

MEAN_RATINGS_SQL = f"""
SELECT visitorid, itemid, avg(score) AS rating FROM ({EVENT_SCORES_SQL})
WHERE visitorid IS NOT NULL AND itemid IS NOT NULL GROUP BY visitorid, itemid
"""

SUMMED_RATINGS_SQL = f"""
SELECT visitorid, itemid, CAST(sum(score) AS DOUBLE) AS rating FROM ({EVENT_SCORES_SQL})
WHERE visitorid IS NOT NULL AND itemid IS NOT NULL GROUP BY visitorid, itemid
"""

UNIT_RATING_MEANS_SQL = f"""
SELECT visitorid, itemid, avg(event_rating) AS rating FROM ({EVENTS_WITH_RATINGS_SQL})
WHERE visitorid IS NOT NULL AND itemid IS NOT NULL GROUP BY visitorid, itemid
"""

RATING_TRIPLES_SQL = f"""
SELECT CAST(visitorid AS INTEGER) AS visitorid, CAST(itemid AS INTEGER) AS itemid, rating
FROM ({MEAN_RATINGS_SQL})
"""


def recency_ratings_sql(at_ms: int) -> str:
    return f"""
WITH s AS (SELECT visitorid, itemid, 86400000.0::DOUBLE / ({at_ms} - ts_ms) AS weight,
                  CASE WHEN event = 'view' THEN 3 WHEN event = 'addtocart' THEN 7 ELSE 10 END AS score
           FROM clickstream WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND ts_ms < {at_ms})
SELECT visitorid, itemid, sum(weight * score) / sum(weight) AS rating, sum(weight) AS weight FROM s GROUP BY ALL
"""
