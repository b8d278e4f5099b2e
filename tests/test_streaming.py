"""Topic transport, line decoding and restart-safe stream jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplens.operators import funnel
from shoplens.sources.schemas import TOPIC_RECORDS
from shoplens.sources.tables import load_clickstream, load_event_feed
from shoplens.streaming import feed, jobs
from shoplens.streaming.transport import FILES, Transport, publish_lines, read_topic, subscribe
from shoplens.plans import streams
from tests.helpers import events_df, multiset, rows

# Made-up topic lines covering every decoding rule.
LINES = [
    ("timestamp,visitorid,event,itemid,transactionid", None, "header"),
    ("1430438685743,4196025,view,2329,", (1430438685743, 4196025, "view", 2329, None), None),
    ("1430438685743,4196025,view,2329,NA", (1430438685743, 4196025, "view", 2329, None), None),
    ("1430438685743,-7,transaction,2329,55", (1430438685743, -7, "transaction", 2329, 55), None),
    ("1430438685743,7, view ,2329,", (1430438685743, 7, " view ", 2329, None), None),
    ("categoryid,parentid", None, "fields"),
    ("1016,213", None, "fields"),
    ("1430438685743;1;view;2;", None, "fields"),
    ("1430438685743,1,view,2,3,4", None, "fields"),
    ("", None, "fields"),
    ("\r", None, "fields"),
    (None, None, "null"),
    ("1430438685743,abc,view,2,", None, "content"),
    ('1430438685743,"12",view,2,', None, "content"),
    ("1430438685743, 12,view,2,", None, "content"),
    ("1430438685743,12,,2,", None, "content"),
    ("1430438685743,12,view,2,x", None, "content"),
    ("1430438685743,12,view,2,\r", None, "content"),
    ("99999999999999999999,12,view,2,", None, "content"),
    ("1430438685743,١٢,view,2,", None, "content"),
]


def records(spark, values, partition=0):
    t0 = dt.datetime(2015, 5, 1)
    return spark.createDataFrame(
        [("events", partition, i, None, v, t0) for i, v in enumerate(values)], TOPIC_RECORDS)


def test_decode_and_quarantine_partition_the_records(spark):
    recs = records(spark, [line for line, _, _ in LINES])
    decoded = {r.offset: tuple(r)[3:] for r in feed.decode_events(recs).collect()}
    quarantined = {r.offset: r.reason for r in feed.quarantine_records(recs).collect()}
    for i, (_, want, reason) in enumerate(LINES):
        if want is not None:
            assert decoded[i] == want and i not in quarantined
        else:
            assert quarantined[i] == reason and i not in decoded


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_consumer_restarts_without_loss_or_repeat(spark, small_dir, tmp_path):
    topic, out, ck = (str(tmp_path / n) for n in ("topic", "log", "ck"))
    stored = load_event_feed(spark, small_dir)
    _append(stored.where(F.col("partition") <= 2), topic)
    jobs.record_log(subscribe(spark, Transport(FILES, topic)), out, ck)
    first = spark.read.parquet(out).count()
    _append(stored.where(F.col("partition") > 2), topic)
    jobs.record_log(subscribe(spark, Transport(FILES, topic)), out, ck)
    jobs.record_log(subscribe(spark, Transport(FILES, topic)), out, ck)
    got = rows(spark.read.parquet(out).select(*jobs.RECORD_COLUMNS))
    assert 0 < first < len(got)
    assert multiset(got) == multiset(rows(stored.select(*jobs.RECORD_COLUMNS)))


@pytest.mark.parametrize("per_trigger", [1, None])
def test_merged_tables_do_not_depend_on_batching(spark, small_dir, tmp_path, per_trigger):
    topic = str(tmp_path / "topic")
    stored = load_event_feed(spark, small_dir)
    for p in range(6):
        _append(stored.where(F.col("partition") == p), topic)
    work = str(tmp_path / "work")
    stream = feed.decode_events(subscribe(spark, Transport(FILES, topic),
                                          max_per_trigger=per_trigger))
    jobs.merge_stream(stream, f"{work}/t", f"{work}/ck", streams.visitor_funnel_delta)
    got = jobs.read_merged_table(spark, f"{work}/t", ("visitorid",),
                                 ("total", "views", "add_to_cart", "transactions"), ("last_ts_ms",))
    want = streams.visitor_funnel_delta(feed.decode_events(stored))
    assert multiset(rows(got.select(*want.columns))) == multiset(rows(want))
    if per_trigger == 1:
        assert len(list((tmp_path / "work" / "t").glob("batch_id=*"))) >= 6


def test_ingest_lands_every_record_once(spark, small_dir, tmp_path):
    stored = load_event_feed(spark, small_dir)
    table, quarantine, ck = (str(tmp_path / n) for n in ("events", "quarantine", "ck"))
    topic = str(tmp_path / "topic")
    _append(stored.where(F.col("partition") < 3), topic)
    jobs.ingest_events(subscribe(spark, Transport(FILES, topic)), table, quarantine, ck)
    _append(stored.where(F.col("partition") >= 3), topic)
    jobs.ingest_events(subscribe(spark, Transport(FILES, topic)), table, quarantine, ck)
    jobs.ingest_events(subscribe(spark, Transport(FILES, topic)), table, quarantine, ck)
    landed = spark.read.parquet(table).select("topic", "partition", "offset")
    bad = spark.read.parquet(quarantine).select("topic", "partition", "offset")
    every = rows(landed) + rows(bad)
    assert multiset(every) == multiset(rows(stored.select("topic", "partition", "offset")))


def test_publish_then_read_back(spark, tmp_path):
    lines = spark.createDataFrame([("a,b",), ("",), ("a,b",), ("timestamp,x",)], "value string")
    transport = Transport(FILES, str(tmp_path / "topic"))
    publish_lines(lines, transport)
    got = rows(read_topic(spark, transport).select("topic", "key", "value"))
    assert multiset(got) == multiset([("events", None, v) for v in ("a,b", "", "a,b",
                                                                     "timestamp,x")])


def test_positions_stay_unique_and_rise_over_publishes(spark, tmp_path):
    transport = Transport(FILES, str(tmp_path / "topic"))
    last = -1
    for n in range(3):
        publish_lines(spark.range(20, numPartitions=3).selectExpr(f"concat('{n}-', id) AS value"), transport)
        new = read_topic(spark, transport).where(f"value LIKE '{n}-%'")
        assert new.agg(F.min("offset")).first()[0] > last
        last = new.agg(F.max("offset")).first()[0]
    assert read_topic(spark, transport).select("partition", "offset").distinct().count() == 60


def test_late_records_update_their_own_day_across_restarts(spark, tmp_path):
    # Made-up topic lines: the second run brings a record for an earlier day.
    topic = str(tmp_path / "topic")
    day1, day2 = 1430438400000, 1430524800000
    first = [f"{day1 + 5},1,view,7,", f"{day2 + 5},1,view,7,", "timestamp,visitorid,event,itemid,transactionid"]
    late = [f"{day1 + 9},2,addtocart,7,", f"{day1 + 9},2,addtocart,7,"]
    _append(records(spark, first), topic)
    work = str(tmp_path / "work")

    def run():
        stream = feed.decode_events(subscribe(spark, Transport(FILES, topic)))
        jobs.merge_stream(stream, f"{work}/t", f"{work}/ck", streams.daily_count_delta)

    run()
    _append(records(spark, late, partition=1), topic)
    run()
    run()
    got = sorted((str(r.day), r.event, r.events) for r in jobs.read_merged_table(
        spark, f"{work}/t", ("day", "event"), ("events",)).collect())
    assert got == [("2015-05-01", "addtocart", 2), ("2015-05-01", "view", 1),
                   ("2015-05-02", "view", 1)]


def test_action_counts_survive_restart_without_double_counting(spark, small_dir, tmp_path):
    stored = load_event_feed(spark, small_dir)
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")

    def run():
        stream = feed.decode_events(subscribe(spark, Transport(FILES, topic)))
        jobs.merge_stream(stream, f"{work}/t", f"{work}/ck", streams.action_count_delta)

    _append(stored.where(F.col("partition") <= 2), topic)
    run()
    _append(stored.where(F.col("partition") > 2), topic)
    run()
    run()
    got = rows(jobs.read_merged_table(spark, f"{work}/t", (), (
        "total_actions", "views", "add_to_cart", "transactions")))
    want = rows(streams.action_count_delta(feed.decode_events(stored)))
    assert got == want


def test_stream_jobs_read_a_feed_table_written_as_folder(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    load_event_feed(spark, small_dir).write.parquet(str(data / "event_feed.parquet"))
    got = streams.decode_event_stream(spark, str(data), work=str(tmp_path / "work"))
    want = feed.decode_events(load_event_feed(spark, small_dir))
    assert multiset(rows(got)) == multiset(rows(want))


@pytest.mark.parametrize("kept", [None, False, True])
def test_ingest_of_feeds_without_events_or_without_faults(spark, tmp_path, kept):
    # Made-up topic lines: none at all, only faulty ones, only events.
    lines = [line for line, event, _ in LINES if kept is not None and (event is not None) == kept]
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    _append(records(spark, lines), f"{data}/event_feed.parquet")
    landed = streams.ingest_event_stream(spark, data, work)
    assert landed.count() == (len(lines) if kept else 0)
    assert jobs.read_quarantine(spark, f"{work}/quarantine").count() == (0 if kept else len(lines))
    assert load_clickstream(spark, work).count() == landed.count()


def test_batch_jobs_read_landed_events(spark, small_dir, tmp_path):
    work = str(tmp_path / "work")
    streams.ingest_event_stream(spark, small_dir, work)
    got = funnel.visitor_conversion(load_clickstream(spark, work))
    want = funnel.visitor_conversion(feed.decode_events(load_event_feed(spark, small_dir)))
    assert rows(got) == rows(want)


def test_merged_table_counts_once_after_a_batch_that_failed(spark, small_dir, tmp_path):
    stored = load_event_feed(spark, small_dir)
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    for p in range(3):
        _append(stored.where(F.col("partition") % 3 == p), topic)
    calls = []

    def failing(batch):
        calls.append(batch)
        if len(calls) == 2:
            # The second batch stops after its rows were written.
            streams.action_count_delta(batch).write.parquet(f"{work}/t/batch_id=1")
            raise RuntimeError("stopped midway")
        return streams.action_count_delta(batch)

    def run(delta):
        stream = subscribe(spark, Transport(FILES, topic), max_per_trigger=1, decode=True)
        jobs.merge_stream(stream, f"{work}/t", f"{work}/ck", delta)

    with pytest.raises(StreamingQueryException):
        run(failing)
    run(streams.action_count_delta)
    got = rows(jobs.read_merged_table(spark, f"{work}/t", (), (
        "total_actions", "views", "add_to_cart", "transactions")))
    assert got == rows(streams.action_count_delta(feed.decode_events(stored)))


def test_carts_leave_the_table_when_bought(spark, tmp_path):
    # Made-up topic lines, a batch for each list; the table is compacted after every second one.
    batches = [["10,1,addtocart,7,", "10,2,addtocart,7,", "30,3,transaction,7,5", "10,4,Addtocart,7,"],
               ["10,1,transaction,7,1", "9,2,transaction,7,2", "30,3,addtocart,7,"],
               ["20,1,addtocart,7,", "10,5,addtocart,7,", "nonsense"], ["20,5,transaction,7,3", "20,1,addtocart,7,"]]
    topic, work, keys = str(tmp_path / "topic"), str(tmp_path / "work"), ("visitorid", "itemid")
    calls, seen = [], []

    def run(delta):
        stream = subscribe(spark, Transport(FILES, topic), decode=True)
        jobs.merge_stream(stream, f"{work}/t", f"{work}/ck", delta, keys, maxima=("cart_ms", "bought_ms"), compact_every=2)

    def failing(batch):
        # The batch that would be compacted stops after its rows and a half-written compaction.
        streams.cart_delta(batch).write.parquet(f"{work}/t/batch_id=3")
        streams.cart_delta(batch).write.parquet(f"{work}/t-compacted/batch_id=3")
        calls.append(1)
        raise RuntimeError("stopped midway")

    for n, lines in enumerate(batches):
        _append(records(spark, lines, partition=n), topic)
        if n == 3:
            with pytest.raises(StreamingQueryException):
                run(failing)
        run(streams.cart_delta)
        pairs = jobs.read_merged_table(spark, f"{work}/t", keys, maxima=("cart_ms", "bought_ms"))
        seen.append(sorted(rows(streams.abandoned_carts(pairs))))
    assert calls == [1]
    assert seen == [[(1, 7, 10), (2, 7, 10)], [(2, 7, 10)], [(1, 7, 20), (2, 7, 10), (5, 7, 10)], [(1, 7, 20), (2, 7, 10)]]
    assert {r[0] for r in spark.read.parquet(f"{work}/t-compacted").select("batch_id").distinct().collect()} == {1, 3}


def test_curated_log_is_the_same_after_failures_and_reruns(spark, tmp_path, monkeypatch):
    # Made-up events and topic lines.
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    history = [(10, 1, " View\n", 7, None), (10, 1, "view", 7, None), (20, 1, "transaction", 7, 5), (None, 1, "view", 7, None),
               (10, None, "view", 7, None), (10, 1, "view", None, None), (10, 1, "search", 7, None), (10, 1, None, 7, None)]
    events_df(spark, history).write.parquet(f"{data}/clickstream.parquet")
    topic = f"{data}/event_feed.parquet"
    _append(records(spark, ["10,1,VIEW,7,", "20,1,transaction,7,5", "20,1,transaction,7,6", "x"]), topic)
    _append(records(spark, ["20,1,transaction,7,6", "30,2,addtocart,7,NA", "30,2,wishlist,7,"], partition=1), topic)
    want = [(10, 1, "view", 7, None), (20, 1, "transaction", 7, 5), (20, 1, "transaction", 7, 6), (30, 2, "addtocart", 7, None)]
    whole, calls = jobs.quarantine_records, []

    def failing(batch):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped midway")
        return whole(batch)

    monkeypatch.setattr(jobs, "quarantine_records", failing)
    with pytest.raises(StreamingQueryException):
        streams.curate_event_log(spark, data, work, max_per_trigger=1)
    for _ in range(2):
        assert multiset(rows(streams.curate_event_log(spark, data, work, max_per_trigger=1))) == multiset(want)
    more = "40,3,view,7,"
    _append(records(spark, [more, more, "10,1,view,7,"], partition=2), topic)
    assert multiset(rows(streams.curate_event_log(spark, data, work))) == multiset(want + [(40, 3, "view", 7, None)])
    reasons = spark.read.parquet(f"{work}/quarantine/events").groupBy("reason").count().collect()
    assert sorted(map(tuple, reasons)) == [("item", 1), ("kind", 3), ("time", 1), ("visitor", 1)]
    assert spark.read.parquet(f"{work}/quarantine/records").count() == 1
