"""Stream jobs over the events topic, run to completion over the stored backlog.

Each job subscribes from the earliest offset with a fresh checkpoint, drains
the backlog and stops, then returns what it landed as a batch table. In these
jobs the topic is the folder of stored records (``event_feed`` in the data
folder); the same functions take a Kafka transport.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import utc_date
from shoplens.functions.kinds import (
    ADD_TO_CART,
    EVENT_SCORE_DEFAULT,
    EVENT_SCORE_WEIGHTS,
    TRANSACTION,
    VIEW,
    count_kind,
    kind_weight,
)
from shoplens.operators.funnel import action_counts
from shoplens.plans.delivery import report_row
from shoplens.session import new_work_dir
from shoplens.sources.tables import CLICKSTREAM, EVENT_FEED, load_clickstream, load_event_feed, table_path
from shoplens.streaming import jobs
from shoplens.streaming.feed import (
    DECODED,
    DECODED_EVENTS_SQL,
    POSITION,
    quarantine_records,
)
from shoplens.streaming.transport import FILES, Transport, subscribe


def feed_transport(spark: SparkSession, data_dir: str) -> Transport:
    """The stored topic records of a data folder, as a file transport.

    The table is either a folder of part files (as Spark writes it), which is
    subscribed to as it is, or a single file, in which case the data folder is
    subscribed to with a filter on that file's name.
    """
    path = table_path(data_dir, EVENT_FEED)
    name = posixpath.basename(path)
    if any(f.rstrip("/").endswith("/" + name) for f in spark.read.parquet(path).inputFiles()):
        return Transport(FILES, data_dir, {"pathGlobFilter": name})
    return Transport(FILES, path)


def consume_topic_log(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Log every record of the topic with its position, then stop once drained."""
    work = work or new_work_dir(spark, "consume_topic_log")
    table = posixpath.join(work, "records")
    jobs.record_log(subscribe(spark, feed_transport(spark, data_dir)), table,
                    posixpath.join(work, "checkpoint"))
    return spark.read.parquet(table).select(*jobs.RECORD_COLUMNS)


def decode_event_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Valid event lines of the topic, decoded, with their topic position."""
    work = work or new_work_dir(spark, "decode_event_stream")
    table = posixpath.join(work, "events")
    jobs.decoded_event_log(subscribe(spark, feed_transport(spark, data_dir)), table,
                           posixpath.join(work, "checkpoint"))
    return spark.read.parquet(table).select(*POSITION, *DECODED)


def quarantine_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored topic record that is not a valid event line, with the reason."""
    return quarantine_records(load_event_feed(spark, data_dir))


def ingest_event_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                        max_per_trigger: int | None = None) -> DataFrame:
    """Land valid events as a table for the batch jobs; quarantine the rest.

    The events are the event log of the folder ``work``, which the batch jobs take
    as their data folder.
    """
    work = work or new_work_dir(spark, "ingest_event_stream")
    table, quarantine = table_path(work, CLICKSTREAM), posixpath.join(work, "quarantine")
    stream = subscribe(spark, feed_transport(spark, data_dir), max_per_trigger=max_per_trigger)
    jobs.ingest_events(stream, table, quarantine, posixpath.join(work, "checkpoint"))
    return jobs.read_landed(spark, table)


def _kind_counts() -> list:
    return [count_kind("event", k).alias(name)
            for k, name in ((VIEW, "views"), (ADD_TO_CART, "add_to_cart"),
                            (TRANSACTION, "transactions"))]


def action_count_delta(events: DataFrame) -> DataFrame:
    """One row of partial counts for a batch of decoded events."""
    return events.agg(F.expr("count(1) AS total_actions"), *_kind_counts())


def visitor_funnel_delta(events: DataFrame) -> DataFrame:
    """Per-visitor partial funnel counts and latest event time for a batch."""
    return events.groupBy("visitorid").agg(F.expr("count(1) AS total"), *_kind_counts(),
                                           F.expr("max(ts_ms) AS last_ts_ms"))


def rating_delta(events: DataFrame) -> DataFrame:
    """Per visitor-item partial event counts and score sums for a batch."""
    score = kind_weight("event", EVENT_SCORE_WEIGHTS, EVENT_SCORE_DEFAULT)
    return events.groupBy("visitorid", "itemid").agg(F.expr("count(1) AS events"),
                                                     F.sum(score).alias("score_sum"))


def daily_count_delta(events: DataFrame) -> DataFrame:
    """Per event day and kind partial counts for a batch."""
    return events.groupBy(utc_date("ts_ms").alias("day"), "event").agg(
        F.expr("count(1) AS events"))


def _merged(spark: SparkSession, data_dir: str, name: str, work: str | None,
            max_per_trigger: int | None, delta, keys, sums=(), maxima=()) -> DataFrame:
    work = work or new_work_dir(spark, name)
    table = posixpath.join(work, "table")
    stream = subscribe(spark, feed_transport(spark, data_dir), max_per_trigger=max_per_trigger,
                       decode=True)
    jobs.merge_stream(stream, table, posixpath.join(work, "checkpoint"), delta, keys, sums, maxima)
    return jobs.read_merged_table(spark, table, keys, sums, maxima)


def stream_action_counts(spark: SparkSession, data_dir: str, work: str | None = None,
                         max_per_trigger: int | None = None) -> DataFrame:
    """Running counts of all, view, cart-add and purchase events on the topic."""
    return _merged(spark, data_dir, "stream_action_counts", work, max_per_trigger,
                   action_count_delta, (), ("total_actions", "views", "add_to_cart", "transactions"))


def stream_visitor_funnel(spark: SparkSession, data_dir: str, work: str | None = None,
                          max_per_trigger: int | None = None) -> DataFrame:
    """A per-visitor funnel table kept current by merging each batch into it."""
    return _merged(spark, data_dir, "stream_visitor_funnel", work, max_per_trigger,
                   visitor_funnel_delta, ("visitorid",),
                   ("total", "views", "add_to_cart", "transactions"), ("last_ts_ms",))


def stream_mean_ratings(spark: SparkSession, data_dir: str, work: str | None = None,
                        max_per_trigger: int | None = None) -> DataFrame:
    """The visitor-item rating table kept current by merging each batch into it."""
    table = _merged(spark, data_dir, "stream_mean_ratings", work, max_per_trigger,
                    rating_delta, ("visitorid", "itemid"), ("events", "score_sum"))
    return table.selectExpr("visitorid", "itemid", "events", "score_sum / events AS rating")


def stream_daily_event_counts(spark: SparkSession, data_dir: str, work: str | None = None,
                              max_per_trigger: int | None = None) -> DataFrame:
    """Events per event day and kind; late records update the day they happened."""
    return _merged(spark, data_dir, "stream_daily_event_counts", work, max_per_trigger,
                   daily_count_delta, ("day", "event"), ("events",))


def cart_delta(events: DataFrame) -> DataFrame:
    """Per visitor and item the last cart add and the last purchase in a batch."""
    return (events.where(f"event IN ('{ADD_TO_CART}', '{TRANSACTION}')").groupBy("visitorid", "itemid")
            .agg(F.expr(f"max(CASE WHEN event = '{ADD_TO_CART}' THEN ts_ms END) AS cart_ms"),
                 F.expr(f"max(CASE WHEN event = '{TRANSACTION}' THEN ts_ms END) AS bought_ms")))


def abandoned_carts(pairs: DataFrame) -> DataFrame:
    """The pairs whose last cart add no purchase has followed."""
    return (pairs.where("cart_ms IS NOT NULL AND (bought_ms IS NULL OR bought_ms < cart_ms)")
            .select("visitorid", "itemid", "cart_ms"))


def stream_abandoned_carts(spark: SparkSession, data_dir: str, work: str | None = None,
                           max_per_trigger: int | None = None) -> DataFrame:
    """Items that a visitor put in the cart and hasn't bought since, with the time of the last cart add.

    The table keeps the last cart add and the last purchase of every pair. A purchase at or after the
    cart add takes the pair off the list, whichever of the two arrives first.
    """
    pairs = _merged(spark, data_dir, "stream_abandoned_carts", work, max_per_trigger, cart_delta,
                    ("visitorid", "itemid"), maxima=("cart_ms", "bought_ms"))
    return abandoned_carts(pairs)


def stream_daily_top_items(spark: SparkSession, data_dir: str, work: str | None = None,
                           max_per_trigger: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` items with the most different visitors of each day, ties by smaller item id.

    The table keeps who saw which item on which day, so a late record still changes the ranking of its day.
    """
    seen = ("day", "itemid", "visitorid")
    rows = _merged(spark, data_dir, "stream_daily_top_items", work, max_per_trigger,
                   lambda events: events.select(utc_date("ts_ms").alias("day"), "itemid", "visitorid").distinct(), seen)
    return (rows.groupBy("day", "itemid").agg(F.expr("count(1) AS visitors")).selectExpr(
        "day", "CAST(row_number() OVER (PARTITION BY day ORDER BY visitors DESC, itemid) AS INT) AS rank", "itemid", "visitors")
        .where(F.col("rank") <= k))


def curate_event_log(spark: SparkSession, data_dir: str, work: str | None = None,
                     max_per_trigger: int | None = None) -> DataFrame:
    """The historical event log and the events of the topic as one clean log without repeats.

    The result is the event log of the folder ``work``, which the batch jobs take as their data folder.
    Rows and records that can't be used lie in ``quarantine`` there. A later run with the same folder
    takes up new records only. Action counts of the finished log are reported.
    """
    work = work or new_work_dir(spark, "curate_event_log")
    stream = subscribe(spark, feed_transport(spark, data_dir), max_per_trigger=max_per_trigger)
    jobs.curate_events(load_clickstream(spark, data_dir), stream, table_path(work, CLICKSTREAM),
                       posixpath.join(work, "quarantine"), posixpath.join(work, "checkpoint"))
    curated = load_clickstream(spark, work)
    report_row("curated events", action_counts(curated))
    return curated


TOPIC_LOG_SQL = 'SELECT topic, partition, "offset", key, value FROM event_feed'

_DECODED = f"({DECODED_EVENTS_SQL})"

STREAM_ACTION_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_actions,
       CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS add_to_cart,
       CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions
FROM {_DECODED}
"""

STREAM_VISITOR_FUNNEL_SQL = f"""
SELECT visitorid, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS add_to_cart,
       CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions,
       max(ts_ms) AS last_ts_ms
FROM {_DECODED} GROUP BY visitorid
"""

STREAM_MEAN_RATINGS_SQL = f"""
SELECT visitorid, itemid, CAST(count(*) AS BIGINT) AS events,
       avg(CASE WHEN event = 'view' THEN 3 WHEN event = 'addtocart' THEN 7 ELSE 10 END) AS rating
FROM {_DECODED} GROUP BY visitorid, itemid
"""

STREAM_DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(make_timestamp(CAST(floor(ts_ms / 1000) AS BIGINT) * 1000000) AS DATE) AS day, event,
       CAST(count(*) AS BIGINT) AS events
FROM {_DECODED} GROUP BY 1, 2
"""

STREAM_ABANDONED_CARTS_SQL = f"""
WITH e AS {_DECODED},
c AS (SELECT visitorid, itemid, max(ts_ms) AS cart_ms FROM e WHERE event = 'addtocart' GROUP BY ALL)
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.event = 'transaction' AND e.visitorid = c.visitorid
                                  AND e.itemid = c.itemid AND e.ts_ms >= c.cart_ms)
"""

STREAM_DAILY_TOP_ITEMS_SQL = f"""
WITH v AS (SELECT CAST(make_timestamp(CAST(floor(ts_ms / 1000) AS BIGINT) * 1000000) AS DATE) AS day, itemid,
                  count(DISTINCT visitorid) AS visitors FROM {_DECODED} GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY visitors DESC, itemid) AS INTEGER) AS rank, itemid, visitors
FROM v QUALIFY rank <= 10
"""

CURATED_EVENTS_SQL = f"""
SELECT DISTINCT ts_ms, visitorid, lower(trim(event, E' \\t\\r\\n')) AS event, itemid, transactionid
FROM (SELECT * FROM clickstream UNION ALL SELECT ts_ms, visitorid, event, itemid, transactionid FROM {_DECODED})
WHERE ts_ms IS NOT NULL AND visitorid IS NOT NULL AND itemid IS NOT NULL
  AND lower(trim(event, E' \\t\\r\\n')) IN ('view', 'addtocart', 'transaction')
"""
