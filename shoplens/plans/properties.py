"""Property-history jobs: profiles and projections of the item property log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity, properties
from shoplens.plans.delivery import deliver_tables
from shoplens.session import new_work_dir
from shoplens.sources.tables import load_item_properties

# Default time of the catalogue snapshot: 2015-08-02 03:00 UTC.
SNAPSHOT_MS = 1438484400000


def item_property_report(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """One row: records, distinct (item, property, value) triples, items and properties.

    Both files are read under one declared schema and concatenated; the history
    with a readable time column beside the epoch is delivered as a side table.
    """
    props = load_item_properties(spark, data_dir)
    deliver_tables({"properties_with_time": properties.properties_with_time(props)},
                   out_dir or new_work_dir(spark, "item_property_report"))
    return properties.property_profile(props)


def properties_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with a readable UTC time string beside the epoch."""
    return properties.properties_with_time(load_item_properties(spark, data_dir))


def distinct_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (itemid, property, value) triples over the whole history."""
    return properties.distinct_property_values(load_item_properties(spark, data_dir))


def properties_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct property names per item, in item order."""
    return properties.properties_per_item(load_item_properties(spark, data_dir))


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category record as an (itemid, categoryid) pair, repeats kept."""
    return properties.item_categories(load_item_properties(spark, data_dir))


def descriptive_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without category, availability and unnamed records."""
    return properties.descriptive_properties(load_item_properties(spark, data_dir))


def approx_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact record count with sketched distinct items, properties and triples."""
    return activity.approx_property_profile(load_item_properties(spark, data_dir))


def item_latest_properties(spark: SparkSession, data_dir: str, at_ms: int = SNAPSHOT_MS) -> DataFrame:
    """The catalogue as it was known at ``at_ms``: each item's latest value of every property."""
    return properties.latest_properties(load_item_properties(spark, data_dir), at_ms)


def item_property_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each item had each value of a property."""
    return properties.property_periods(load_item_properties(spark, data_dir))
