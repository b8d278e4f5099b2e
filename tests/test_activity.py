"""Per-visitor activity statistics, z-scores, histogram and sketches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity
from shoplens.sources.tables import load_clickstream, load_item_properties
from tests.helpers import FIXTURE_EVENTS, SUNDAY, events_df, rows


@pytest.fixture(scope="module")
def events(spark):
    return events_df(spark, FIXTURE_EVENTS)


def test_events_per_visitor(events):
    assert sorted(rows(activity.events_per_visitor(events))) == [(1, 4), (2, 1), (3, 3)]


def test_visitor_activity(events):
    (r,) = activity.visitor_activity(events).collect()
    assert (r.events, r.visitors, r.items, r.max_events, r.median_events) == (8, 3, 3, 4, 3.0)
    assert r.avg_events == pytest.approx(2.666667, abs=1e-6)
    assert r.sd_events == pytest.approx(1.527525, abs=1e-6)
    assert (r.above_1, r.above_10) == (2, 0)


def test_even_median_interpolates_and_null_group_counts(spark):
    ev = events_df(spark, [(SUNDAY, 1, "view", 1, None), (SUNDAY, None, "view", 1, None),
                           (SUNDAY, None, "view", 1, None), (SUNDAY, None, "view", 2, None)])
    (r,) = activity.visitor_activity(ev).collect()
    assert (r.events, r.visitors, r.items, r.median_events) == (4, 1, 2, 2.0)


def test_zscores_and_histogram(events):
    z = {r.visitorid: r.standard_units for r in activity.activity_zscores(events).collect()}
    assert z[1] == pytest.approx(0.872872, abs=1e-6)
    assert z[2] == pytest.approx(-1.091089, abs=1e-6)
    assert z[3] == pytest.approx(0.218218, abs=1e-6)
    hist = sorted(rows(activity.activity_histogram(activity.activity_zscores(events))))
    assert hist == [(-2, -1.0, 1), (0, 0.0, 1), (2, 1.0, 1)]


def test_zscores_null_for_one_group_or_zero_sd(spark):
    one = events_df(spark, [(SUNDAY, 1, "view", 1, None)])
    assert rows(activity.activity_zscores(one)) == [(1, 1, None)]
    flat = events_df(spark, [(SUNDAY, 1, "view", 1, None), (SUNDAY, 2, "view", 1, None)])
    assert {r[2] for r in rows(activity.activity_zscores(flat))} == {None}
    assert rows(activity.activity_histogram(activity.activity_zscores(flat))) == []


def test_histogram_bins_are_right_closed(spark):
    z = spark.createDataFrame([(1, 1, 0.25), (2, 1, 0.2500001), (3, 1, -0.25), (4, 1, 7.0)],
                              "visitorid long, counted_events long, standard_units double")
    got = sorted(rows(activity.activity_histogram(z)))
    assert got == [(-1, -0.5, 1), (0, 0.0, 1), (1, 0.5, 1), (14, 7.0, 1)]


def test_sketches_within_their_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    events = load_clickstream(spark, d)
    (exact,) = events.agg(F.count_distinct("visitorid"), F.count_distinct("itemid")).collect()
    (approx,) = activity.approx_event_profile(events).collect()
    assert approx.events == events.count()
    assert abs(approx.visitors - exact[0]) <= 0.05 * exact[0]
    assert abs(approx.items - exact[1]) <= 0.05 * exact[1]

    counts = sorted(r[0] for r in activity.events_per_visitor(events).select("counted_events")
                    .collect())
    (q,) = activity.approx_activity_quantiles(events).collect()
    assert (q.visitors, q.max_events) == (len(counts), counts[-1])
    for value, frac in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        assert value in counts
        ranks = [i for i, c in enumerate(counts) if c == value]
        target = frac * len(counts)
        distance = max(ranks[0] - target, target - (ranks[-1] + 1), 0)
        assert distance <= 0.01 * len(counts)

    props = load_item_properties(spark, d)
    (p,) = activity.approx_property_profile(props).collect()
    triples = props.select("itemid", "property", "value").distinct().count()
    assert p.records == props.count()
    assert abs(p.distinct_values - triples) <= 0.05 * triples


def test_summary_and_thresholds(events):
    per_visitor = activity.events_per_visitor(events)
    (r,) = activity.activity_summary(per_visitor, above=(1, 3)).collect()
    assert (r.max_events, r.median_events, r.above_1, r.above_3) == (4, 3.0, 2, 1)
    assert rows(activity.activity_thresholds(per_visitor, above=(1, 10))) == [(1, 2), (10, 0)]
    (p,) = activity.event_profile(events).collect()
    assert tuple(p) == (8, 3, 3)
