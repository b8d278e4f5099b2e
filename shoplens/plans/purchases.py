"""Purchase jobs: items bought together, and revenue by month and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, hierarchy
from shoplens.plans.delivery import deliver_counted
from shoplens.session import new_work_dir
from shoplens.sources.tables import load_category_tree, load_clickstream, load_item_properties


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items bought in the same purchase, and how much more often than by chance."""
    return baskets.bought_together(load_clickstream(spark, data_dir))


def revenue_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   price_property: str = baskets.PRICE_PROPERTY) -> DataFrame:
    """Revenue per month and root category, every purchase valued at its item's price at that time.

    The purchases with their prices are delivered as the side table ``purchases``.
    """
    out_dir = out_dir or new_work_dir(spark, "revenue_report")
    ancestors = hierarchy.category_ancestors(load_category_tree(spark, data_dir))
    purchases = baskets.priced_purchases(load_clickstream(spark, data_dir), load_item_properties(spark, data_dir),
                                         ancestors, price_property)
    path, _ = deliver_counted(purchases, out_dir, "purchases")
    return baskets.monthly_revenue(spark.read.parquet(path))
