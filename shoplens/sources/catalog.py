"""Naming tables for ad-hoc SQL, and caching them around repeated statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


@contextmanager
def cached_views(spark: SparkSession, tables: Mapping[str, DataFrame],
                 cache: Iterable[str] = ()) -> Iterator[list[str]]:
    """Register views and cache the named ones for the duration of the block.

    Cached views are released on exit, also when the block fails, so repeated
    statistics share one scan without holding executor memory afterwards.
    """
    names = register_views(tables)
    cached = [n for n in cache if n in tables]
    for name in cached:
        spark.catalog.cacheTable(name)
    try:
        yield names
    finally:
        for name in cached:
            spark.catalog.uncacheTable(name)
