"""Visitor jobs: visits, the monthly visit report, paths to a purchase, retention, and likely buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import audience, visits
from shoplens.plans.delivery import deliver_counted
from shoplens.session import new_work_dir
from shoplens.sources.tables import load_clickstream

# Starts of the month to learn buyers from, of the month to predict, and its end: August to October 2015 (UTC).
BUYER_MONTHS = (1438387200000, 1441065600000, 1443657600000)


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with its length and funnel counts; 30 minutes without an event end a visit."""
    return visits.visit_sessions(load_clickstream(spark, data_dir))


def monthly_visit_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visits per month: how many, how long, and how many held a purchase.

    The visits themselves are delivered as the side table ``visits``, from which the report is drawn.
    """
    out_dir = out_dir or new_work_dir(spark, "monthly_visit_report")
    path, _ = deliver_counted(visit_sessions(spark, data_dir), out_dir, "visits")
    return visits.monthly_visits(spark.read.parquet(path))


def event_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and item, the way from the first view over the cart to a purchase."""
    return visits.conversion_paths(load_clickstream(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month of first visit, the share of its visitors active in each later month."""
    return visits.visitor_retention(load_clickstream(spark, data_dir))


def predict_buyers(spark: SparkSession, data_dir: str, months: tuple[int, int, int] = BUYER_MONTHS) -> DataFrame:
    """Every earlier visitor's probability of buying in a month, learnt from the month before it, and whether they did."""
    return audience.buyer_probabilities(load_clickstream(spark, data_dir), *months)
