"""Enrichment jobs: events joined with item categories, category roots and property history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import enrich, hierarchy, properties
from shoplens.sources.tables import load_category_tree, load_clickstream, load_item_properties


def active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least one event."""
    return properties.active_items(load_clickstream(spark, data_dir))


def active_item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category ever recorded for items with events, as distinct pairs."""
    return enrich.active_item_categories(load_clickstream(spark, data_dir),
                                         load_item_properties(spark, data_dir))


def root_level_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with events filed directly under a root category."""
    return enrich.root_level_items(load_clickstream(spark, data_dir),
                                   load_item_properties(spark, data_dir),
                                   load_category_tree(spark, data_dir))


def event_root_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event paired with the root of every category its item was ever recorded under."""
    ancestors = hierarchy.category_ancestors(load_category_tree(spark, data_dir))
    return enrich.event_root_categories(load_clickstream(spark, data_dir),
                                        load_item_properties(spark, data_dir), ancestors)


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart adds and purchases per root category."""
    ancestors = hierarchy.category_ancestors(load_category_tree(spark, data_dir))
    return enrich.category_funnel(load_clickstream(spark, data_dir),
                                  load_item_properties(spark, data_dir), ancestors)


def property_recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event and descriptive property: 1 / days since its latest earlier record."""
    return enrich.property_recency_weights(load_clickstream(spark, data_dir),
                                           load_item_properties(spark, data_dir))


def events_with_item_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its item's category, root category and availability as known just before it."""
    ancestors = hierarchy.category_ancestors(load_category_tree(spark, data_dir))
    return enrich.events_with_item_state(load_clickstream(spark, data_dir),
                                         load_item_properties(spark, data_dir), ancestors)


def category_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and events of every category, each branch with all categories below it."""
    return enrich.category_item_counts(load_clickstream(spark, data_dir), load_item_properties(spark, data_dir),
                                       hierarchy.category_branches(load_category_tree(spark, data_dir)))


def category_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the most visitors under every root category."""
    ancestors = hierarchy.category_ancestors(load_category_tree(spark, data_dir))
    return enrich.category_top_items(load_clickstream(spark, data_dir),
                                     load_item_properties(spark, data_dir), ancestors)
