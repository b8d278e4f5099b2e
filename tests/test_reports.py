"""The reports' side tables against their SQL, and reports that start from an event export."""

from __future__ import annotations

import pytest

from shoplens.operators import activity as activity_ops
from shoplens.operators import funnel as funnel_ops
from shoplens.operators import hierarchy, timeline
from shoplens.plans import activity, calendar, funnel, recommendations
from shoplens.sources.files import write_csv
from shoplens.sources.schemas import CLICKSTREAM_CSV_HEADER
from shoplens.sources.tables import load_clickstream
from tests.helpers import duck_rows, multiset, rows


def _same(spark, path, data_dir, sql):
    assert multiset(rows(spark.read.parquet(str(path)))) == multiset(duck_rows(data_dir, sql)) != {}


def test_monthly_report_delivers_its_series(spark, small_dir, tmp_path):
    calendar.monthly_event_report(spark, small_dir, str(tmp_path))
    for name, sql in {"monthly_totals": timeline.MONTHLY_TOTALS_SQL, "daily_event_counts": timeline.DAILY_EVENT_COUNTS_SQL,
                      "non_view_daily_counts": timeline.NON_VIEW_DAILY_COUNTS_SQL}.items():
        _same(spark, tmp_path / name, small_dir, sql)


def test_activity_report_delivers_its_tables(spark, small_dir, tmp_path):
    activity.visitor_activity_report(spark, small_dir, str(tmp_path))
    _same(spark, tmp_path / "activity_histogram", small_dir, activity_ops.ACTIVITY_HISTOGRAM_SQL)
    _same(spark, tmp_path / "weekday_event_counts", small_dir, timeline.WEEKDAY_EVENT_COUNTS_SQL)


def test_funnel_report_delivers_categories_and_totals(spark, small_dir, tmp_path):
    funnel.funnel_report(spark, small_dir, str(tmp_path))
    _same(spark, tmp_path / "categories_by_parent", small_dir, hierarchy.CATEGORIES_BY_PARENT_SQL)
    roots = spark.read.option("header", True).csv(str(tmp_path / "root_categories"))
    assert roots.count() == len(duck_rows(small_dir, hierarchy.ROOT_CATEGORIES_SQL))
    (totals,) = rows(funnel_ops.funnel_totals(spark.read.parquet(str(tmp_path / "visitor_funnel"))))
    assert [totals[:4], totals[4:]] == [duck_rows(small_dir, funnel_ops.ACTION_COUNTS_SQL)[0],
                                        duck_rows(small_dir, funnel_ops.VISITOR_COUNT_SQL)[0]]


@pytest.mark.parametrize("job", [activity.visitor_activity_report, recommendations.train_rating_model])
def test_jobs_start_from_an_event_export(spark, small_dir, tmp_path, job):
    export = str(tmp_path / "events.csv")
    with_marker = load_clickstream(spark, small_dir).selectExpr(
        "ts_ms", "visitorid", "event", "itemid", "coalesce(CAST(transactionid AS STRING), 'NA') AS transactionid")
    write_csv(with_marker, export, header=CLICKSTREAM_CSV_HEADER)
    exported, stored = (job(spark, source).collect()[0].asDict() for source in (export, small_dir))
    assert exported == pytest.approx(stored, rel=0.02 if "mse" in stored else 1e-9)
