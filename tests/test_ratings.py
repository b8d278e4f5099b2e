"""Event scores, ratings and id narrowing."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from shoplens.operators import ratings
from tests.helpers import FIXTURE_EVENTS, SUNDAY, events_df, rows


@pytest.fixture(scope="module")
def events(spark):
    return events_df(spark, FIXTURE_EVENTS)


def test_mean_and_summed_ratings(events):
    assert sorted(rows(ratings.mean_ratings(events))) == [(1, 10, 5.75), (2, 20, 10.0),
                                                         (3, 10, 3.0), (3, 30, 10.0)]
    assert sorted(rows(ratings.summed_ratings(events))) == [(1, 10, 23.0), (2, 20, 10.0),
                                                           (3, 10, 6.0), (3, 30, 10.0)]


def test_scores_treat_unknown_and_null_as_default(spark):
    ev = events_df(spark, [(SUNDAY, 1, None, 1, None), (SUNDAY, 1, "View", 1, None),
                           (SUNDAY, 1, "view", 1, None), (SUNDAY, 1, "addtocart", 1, None)])
    assert [r.score for r in ratings.event_scores(ev).collect()] == [10, 10, 3, 7]
    assert [r.event_rating for r in ratings.events_with_ratings(ev).collect()] == [1.0, 1.0, 0.3,
                                                                                  0.7]


def test_rows_without_ids_are_not_rated(spark):
    ev = events_df(spark, [(SUNDAY, None, "view", 1, None), (SUNDAY, 1, "view", None, None),
                           (SUNDAY, 1, "view", 2, None)])
    assert rows(ratings.unit_rating_means(ev)) == [(1, 2, 0.3)]


def test_narrowing_fails_on_overflow(spark):
    ok = ratings.rating_triples(ratings.mean_ratings(events_df(
        spark, [(SUNDAY, 2 ** 31 - 1, "view", -(2 ** 31), None)])))
    assert rows(ok) == [(2 ** 31 - 1, -(2 ** 31), 3.0)]
    bad = ratings.rating_triples(ratings.mean_ratings(events_df(
        spark, [(SUNDAY, 2 ** 31, "view", 1, None)])))
    with pytest.raises((PySparkException, Py4JJavaError)):
        bad.collect()


def test_preview_is_a_subset(events):
    got = rows(ratings.preview(ratings.mean_ratings(events), n=3))
    assert len(got) == 3 and len(set(got)) == 3
    assert set(got) <= set(rows(ratings.mean_ratings(events)))
