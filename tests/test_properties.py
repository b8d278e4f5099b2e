"""The property history: profiles, category parsing and projections."""

from __future__ import annotations

import pytest

from shoplens.operators import properties
from tests.helpers import FIXTURE_PROPS, SUNDAY, props_df, rows


@pytest.fixture(scope="module")
def props(spark):
    return props_df(spark, FIXTURE_PROPS)


def test_property_profile(props):
    assert rows(properties.property_profile(props)) == [(9, 8, 3, 3)]


def test_profile_counts_null_triples_once(spark):
    p = props_df(spark, [(1, None, None, None), (2, None, None, None), (1, 5, "a", None),
                         (1, 5, "a", "")])
    assert rows(properties.property_profile(p)) == [(4, 3, 1, 1)]


def test_item_categories_parse_strictly(spark):
    values = [" 5", "5 ", "none", "", "n/a", "-3", "99999999999999999999", "5\n", None, "+5",
              "0x1F", "7"]
    p = props_df(spark, [(SUNDAY, i, "categoryid", v) for i, v in enumerate(values)]
                 + [(SUNDAY, 100, "790", "5")])
    got = sorted(rows(properties.item_categories(p)))
    assert got == [(0, 5), (1, 5), (2, None), (3, None), (4, None), (5, -3), (6, None),
                   (7, None), (8, None), (9, None), (10, None), (11, 7)]


def test_descriptive_properties_drop_special_and_unnamed(spark):
    p = props_df(spark, [(1, 1, "categoryid", "1"), (1, 1, "available", "0"), (1, 1, None, "x"),
                         (1, 1, "790", None), (1, 1, "Categoryid", "2"), (1, 1, "790", None)])
    got = sorted(r[2] for r in rows(properties.descriptive_properties(p)))
    assert got == ["790", "790", "Categoryid"]


def test_properties_per_item_in_item_order(spark):
    p = props_df(spark, [(1, 2, "a", "x"), (1, 2, "a", "y"), (1, 2, "b", "x"), (1, None, "a", "x"),
                         (1, 1, None, "x")])
    assert rows(properties.properties_per_item(p)) == [(None, 1), (1, 0), (2, 2)]


def test_distinct_values_compare_exactly(spark):
    p = props_df(spark, [(1, 1, "a", "1"), (2, 1, "a", " 1"), (3, 1, "a", "1")])
    assert sorted(rows(properties.distinct_property_values(p))) == [(1, "a", " 1"), (1, "a", "1")]
