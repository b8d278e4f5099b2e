"""Funnel jobs: who views, adds to cart and buys, and at what rate."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import funnel, hierarchy
from shoplens.plans.delivery import deliver_counted, log, report_row
from shoplens.session import new_work_dir
from shoplens.sources.files import write_csv
from shoplens.sources.tables import load_category_tree, load_clickstream


def funnel_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-visitor funnel with purchase ratios, ordered by purchases.

    Alongside it, the job reports the overall action counts and the number of
    visitors, lists the non-root category edges in parent order, and writes the
    root categories as one headered CSV file (replacing an earlier one). The log is
    read once: totals and result come from the delivered counts per visitor.
    """
    tree = load_category_tree(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "funnel_report")
    path, _ = deliver_counted(funnel.visitor_funnel(load_clickstream(spark, data_dir)), out_dir, "visitor_funnel")
    visitors = spark.read.parquet(path)
    report_row("action counts and visitors", funnel.funnel_totals(visitors))
    edges = hierarchy.categories_by_parent(tree)
    edges.write.mode("overwrite").parquet(posixpath.join(out_dir, "categories_by_parent"))
    roots_csv = write_csv(hierarchy.root_categories(tree),
                          posixpath.join(out_dir, "root_categories"), mode="overwrite",
                          single_file=True)
    log.info("root categories written to %s", roots_csv)
    return funnel.with_conversion(visitors).orderBy(*funnel.purchase_order())


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all events, views, cart adds and purchases."""
    return funnel.action_counts(load_clickstream(spark, data_dir))


def visitor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: visitors in the funnel, the null visitor counting as one."""
    return funnel.visitor_count(load_clickstream(spark, data_dir))


def high_value_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors whose purchases exceed half their events, and those with over ten purchases."""
    events = load_clickstream(spark, data_dir)
    return funnel.high_value_visitors(funnel.with_conversion(funnel.visitor_funnel(events)))


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty visitors with the most purchases, ranked."""
    events = load_clickstream(spark, data_dir)
    return funnel.top_buyers(funnel.with_conversion(funnel.visitor_funnel(events)))


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: views, cart adds and purchases with conversion per view, by purchases."""
    return funnel.item_conversion(load_clickstream(spark, data_dir))
