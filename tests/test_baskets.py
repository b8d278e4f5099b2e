"""Baskets, prices and the held-out error of the rating model on hand-made events."""

from __future__ import annotations

import pytest

from shoplens.operators import baskets, hierarchy, ratings
from shoplens.plans import recommendations
from tests.helpers import HOUR, SUNDAY, events_df, norm, props_df, rows, tree_df


def test_bought_together(spark):
    def sale(basket, item, kind="transaction"):
        return (SUNDAY, 1, kind, item, basket)

    events = events_df(spark, [sale(1, 10), sale(1, 20), sale(1, 20), sale(2, 10), sale(2, 20), sale(2, 30), sale(3, 10),
                               sale(4, 40), sale(None, 10), sale(None, 40), sale(4, None), sale(4, 10, "Transaction")])
    assert sorted(rows(baskets.bought_together(events))) == [
        (10, 20, 2, norm(2 / 3), 1.0, norm(4 / 3)), (10, 30, 1, norm(1 / 3), 1.0, norm(4 / 3)),
        (20, 30, 1, 0.5, 1.0, 2.0)]


def test_purchases_are_worth_the_price_of_their_time(spark):
    props = props_df(spark, [(10, 1, "145", "n2.500 "), (20, 1, "145", "n3.000"), (30, 1, "145", "free"), (5, 1, "categoryid", "2")])
    events = [(t, 1, "transaction", 1, k) for k, t in enumerate([10, 11, 20, 21, 31])]
    events += [events[1], (11, 2, "transaction", 9, 1), (11, 2, "view", 1, None)]
    bought = baskets.priced_purchases(events_df(spark, events), props, hierarchy.category_ancestors(
        tree_df(spark, [(2, 1), (1, None)])))
    assert rows(baskets.monthly_revenue(bought).orderBy("ancestorid")) == [
        ("1970-01-01", None, 1, 1, 1, 0.0), ("1970-01-01", 1, 5, 5, 2, 8.0)]


def test_recency_ratings(spark):
    day = 24 * HOUR
    events = events_df(spark, [(SUNDAY - day, 1, "view", 1, None), (SUNDAY - 2 * day, 1, "addtocart", 1, None),
                               (SUNDAY, 1, "transaction", 1, 1), (None, 1, "view", 1, None), (SUNDAY - day, 1, "view", None, None)])
    assert rows(ratings.recency_ratings(events, SUNDAY)) == [(1, 1, norm((3 + 7 / 2) / 1.5), 1.5)]


def test_model_is_tested_on_unseen_pairs_only(spark, tmp_path):
    def log(name, events):
        path = str(tmp_path / name)
        events_df(spark, events).write.parquet(f"{path}/clickstream.parquet")
        return path

    before = [(SUNDAY - 1, v, "view", i, None) for v in range(6) for i in range(6) if (v + i) % 3]
    after = [(SUNDAY, 0, "view", 0, None),  # new pair of known ids
             (SUNDAY, 0, "transaction", 1, None),  # rated before
             (SUNDAY, 99, "view", 0, None), (SUNDAY, 0, "view", 99, None), (None, 3, "view", 0, None)]
    row = recommendations.evaluate_rating_model(spark, log("both", before + after), SUNDAY).first()
    assert row[:3] == (24, 3, 1) and row.mse >= 0 and row.baseline_mse == 0
    none = recommendations.evaluate_rating_model(spark, log("late", after), SUNDAY).first()
    assert tuple(none) == (0, 4, 0, None, None)
    wide = log("wide", before + [(SUNDAY, 2 ** 40, "view", 0, None)])
    with pytest.raises(Exception, match="32-bit"):
        recommendations.evaluate_rating_model(spark, wide, SUNDAY).first()
