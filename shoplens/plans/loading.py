"""Loading the shop's exported CSV files into the tables that the batch jobs read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_work_dir
from shoplens.sources import files
from shoplens.sources.tables import CATEGORY_TREE, CLICKSTREAM, ITEM_PROPERTIES, table_path

PROFILE = "table_name string, column_name string, records long, nulls long"


def _load(df: DataFrame, folder: str, name: str) -> list[tuple]:
    """Write a table and count its rows and nulls on the way, so that the files are read once."""
    seen = Observation()
    df.observe(seen, F.expr("count(1) AS records"), *[
        F.expr(f"count_if(`{c}` IS NULL) AS `nulls_{c}`") for c in df.columns]).write.parquet(table_path(folder, name))
    return [(name, c, seen.get["records"], seen.get[f"nulls_{c}"]) for c in df.columns]


def load_shop_files(spark: SparkSession, events_csv: str, property_csvs: Sequence[str], tree_csv: str,
                    out_dir: str | None = None) -> DataFrame:
    """Load the event, property and category files as typed tables into ``out_dir``, a data folder for all batch jobs.

    Types are declared, not inferred. Returns the rows and nulls of every column: table_name, column_name,
    records, nulls. A table that is there already is an error.
    """
    out_dir = out_dir or new_work_dir(spark, "load_shop_files")
    profile = (_load(files.read_events(spark, events_csv), out_dir, CLICKSTREAM)
               + _load(files.read_item_properties(spark, list(property_csvs)), out_dir, ITEM_PROPERTIES)
               + _load(files.read_category_tree(spark, tree_csv), out_dir, CATEGORY_TREE))
    return spark.createDataFrame(profile, PROFILE)
