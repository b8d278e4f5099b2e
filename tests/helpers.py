"""Helpers for building small inputs and comparing results as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from shoplens.sources import schemas

TABLES = ("clickstream", "item_properties_1", "item_properties_2", "category_tree", "event_feed")

# Epoch of Sunday 2015-05-31 00:00 UTC; HOUR is one hour in milliseconds.
SUNDAY = 1433030400000
HOUR = 3_600_000


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def multiset(rs) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rs)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def events_df(spark, data):
    return spark.createDataFrame(data, schemas.CLICKSTREAM)


def props_df(spark, data):
    return spark.createDataFrame(data, schemas.ITEM_PROPERTIES)


def tree_df(spark, data):
    return spark.createDataFrame(data, schemas.CATEGORY_TREE)


# Hand-made events: a month boundary, a purchase with no cart add, an exact
# duplicate and an unknown kind.
FIXTURE_EVENTS = [
    (SUNDAY, 1, "view", 10, None),
    (SUNDAY + 12 * HOUR, 1, "view", 10, None),
    (SUNDAY + 24 * HOUR, 1, "addtocart", 10, None),
    (SUNDAY + 48 * HOUR, 1, "transaction", 10, 500),
    (SUNDAY + 24 * HOUR, 2, "transaction", 20, 501),
    (SUNDAY + 48 * HOUR, 3, "view", 10, None),
    (SUNDAY + 48 * HOUR, 3, "view", 10, None),
    (SUNDAY + 48 * HOUR, 3, "wishlist", 30, None),
]

# Hand-made properties: a category move, a repeated value, records at the exact
# time of an event and an item with no events.
FIXTURE_PROPS = [
    (SUNDAY - 24 * HOUR, 10, "categoryid", "3"),
    (SUNDAY + 24 * HOUR, 10, "categoryid", "5"),
    (SUNDAY - 24 * HOUR, 10, "790", "a"),
    (SUNDAY + 24 * HOUR, 10, "790", "b"),
    (SUNDAY - 24 * HOUR, 10, "available", "1"),
    (SUNDAY - 24 * HOUR, 20, "categoryid", "1"),
    (SUNDAY, 20, "categoryid", "1"),
    (SUNDAY + 24 * HOUR, 20, "790", "c"),
    (SUNDAY - 24 * HOUR, 40, "categoryid", "2"),
]

# Hand-made forest: a childless root (6), a missing parent (7) and a cycle (8, 9).
FIXTURE_TREE = [(1, None), (2, 1), (3, 2), (4, None), (5, 4), (6, None), (7, 99), (8, 9), (9, 8)]
