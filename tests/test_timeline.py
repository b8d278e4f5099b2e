"""Calendar series: UTC fields, labels, ordering and filters."""

from __future__ import annotations

import pytest

from shoplens.functions.calendar import utc_datetime_string
from shoplens.operators import timeline
from tests.helpers import FIXTURE_EVENTS, SUNDAY, events_df


@pytest.fixture(scope="module")
def events(spark):
    return events_df(spark, FIXTURE_EVENTS)


def test_monthly_totals_in_calendar_order(events):
    got = [(str(r.month), r.month_label, r.events) for r in
           timeline.monthly_totals(events).collect()]
    assert got == [("2015-05-01", "May 2015", 2), ("2015-06-01", "Jun 2015", 6)]


def test_weekday_counts_monday_first(events):
    got = [(r.weekday, r.weekday_name, r.events, r.events_thousands)
           for r in timeline.weekday_event_counts(events).collect()]
    assert got == [(1, "Monday", 2, 0.002), (2, "Tuesday", 4, 0.004), (7, "Sunday", 2, 0.002)]


def test_monthly_counts_order_null_kind_first(spark):
    ev = events_df(spark, [(SUNDAY, 1, "view", 1, None), (SUNDAY, 1, None, 1, None),
                           (SUNDAY, 1, "addtocart", 1, None), (None, 1, "view", 1, None)])
    got = [(r.event, r.events) for r in timeline.monthly_event_counts(ev).collect()]
    assert got == [(None, 1), ("addtocart", 1), ("view", 1)]


def test_non_view_filter_keeps_variants(spark):
    ev = events_df(spark, [(SUNDAY, 1, "view", 1, None), (SUNDAY, 1, "View", 1, None),
                           (SUNDAY, 1, None, 1, None), (SUNDAY, 1, "view ", 1, None)])
    got = {r.event for r in timeline.non_view_counts(timeline.daily_event_counts(ev)).collect()}
    assert got == {"View", "view "}


def test_datetime_string_cuts_milliseconds(spark):
    df = spark.createDataFrame([(1433030400999,), (-1,), (None,), (1443657599999,)], "ts_ms long")
    got = [r[0] for r in df.select(utc_datetime_string("ts_ms")).collect()]
    assert got == ["2015-05-31 00:00:00", "1969-12-31 23:59:59", None, "2015-09-30 23:59:59"]


def test_events_with_date_keeps_rows(events):
    out = timeline.events_with_date(events)
    assert out.columns == ["date", "visitorid", "event", "itemid", "transactionid"]
    assert out.count() == 8
