"""Loading the shop's Parquet tables from a folder.

Each loader selects the declared columns with their declared types, so later
projections prune the Parquet scan and filters push down to it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.session import path_exists
from shoplens.sources import schemas
from shoplens.sources.files import read_events, union_properties

CLICKSTREAM = "clickstream"
ITEM_PROPERTIES = "item_properties"
ITEM_PROPERTY_PARTS = ("item_properties_1", "item_properties_2")
CATEGORY_TREE = "category_tree"
EVENT_FEED = "event_feed"


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    # One SQL expression per column: the same plan as column objects, built
    # with far fewer calls into the JVM.
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                           for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """One table of ``folder`` under its declared schema."""
    return _typed(spark.read.parquet(table_path(folder, name)), schema)


def load_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """The event log: ts_ms, visitorid, event, itemid, transactionid.

    ``folder`` may also name the shop's event export itself, a file ending in ``.csv``.
    """
    if folder.endswith(".csv"):
        return read_events(spark, folder)
    return read_table(spark, folder, CLICKSTREAM, schemas.CLICKSTREAM)


def load_item_properties(spark: SparkSession, folder: str,
                         parts: tuple[str, ...] | None = None) -> DataFrame:
    """The property history under one schema: the one table ``item_properties`` where the folder
    has it, else both of its parts concatenated."""
    if parts is None:
        whole = path_exists(spark, table_path(folder, ITEM_PROPERTIES))
        parts = (ITEM_PROPERTIES,) if whole else ITEM_PROPERTY_PARTS
    return union_properties(*[read_table(spark, folder, p, schemas.ITEM_PROPERTIES) for p in parts])


def load_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The category forest as an adjacency list: categoryid, parentid."""
    return read_table(spark, folder, CATEGORY_TREE, schemas.CATEGORY_TREE)


def load_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored records of the events topic, read as a batch table."""
    return read_table(spark, folder, EVENT_FEED, schemas.TOPIC_RECORDS)
