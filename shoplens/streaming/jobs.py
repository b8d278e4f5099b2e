"""Checkpointed stream jobs over the events topic.

Every job keeps its progress in a checkpoint folder, so a restart continues
where the last run stopped, and runs with ``availableNow``: it consumes the
backlog present at start and then stops by itself. A stream subscribed to with
``max_per_trigger`` drains in several micro-batches.

Output is exactly-once in every job:

* record logs and decoded events go to Spark's file sink, whose commit log
  ignores a re-run of an already committed batch;
* the ingest job and the merged tables write each micro-batch into its own
  ``batch_id=N`` folder and replace that folder when a batch is run again, so a
  run that stopped midway leaves nothing twice. Read these tables after a run
  that drained: until then a stopped batch may be there in part.

Merged tables hold partial counts for each micro-batch, which are added up when
the table is read. A batch therefore costs the same however large the table is.
Every so many batches, all counts so far are also written as one folder beside the
table, and later reads start from there. Batch folders up to that one are no longer
read; they are left in place for the storage's own clean-up.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.kinds import with_curated_kind
from shoplens.session import path_exists
from shoplens.sources.schemas import CLICKSTREAM, LANDED_EVENTS, QUARANTINED_RECORDS
from shoplens.streaming.feed import decode_events, quarantine_records

# Micro-batches after which a merged table is compacted.
COMPACT_EVERY = 50
# The historical log's place among the batch folders of the curated log: before the first micro-batch.
HISTORY = -1

RECORD_COLUMNS = ("topic", "partition", "offset", "key", "value")


def _drain(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def record_log(stream: DataFrame, table_path: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Append every record (topic, partition, offset, key, value) to a Parquet table.

    With ``available_now`` the query drains the backlog and stops; otherwise it
    keeps running and the caller owns the returned query.
    """
    query = (stream.select(*RECORD_COLUMNS).writeStream.format("parquet")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .outputMode("append"))
    query = query.trigger(availableNow=True) if available_now else query
    started = query.start()
    return _drain(started) if available_now else started


def decoded_event_log(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append the valid records of the stream, decoded, to a Parquet table; drain and stop."""
    query = (decode_events(stream).writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    return _drain(query)


def _batch_path(table_path: str, batch_id: int) -> str:
    return posixpath.join(table_path, f"batch_id={batch_id}")


def ingest_events(stream: DataFrame, table_path: str, quarantine_path: str,
                  checkpoint: str) -> StreamingQuery:
    """Land valid events in one table and every other record in a quarantine.

    The records of a micro-batch are read once for each of the two tables rather
    than held on the executors between the writes. A batch without rows for a
    table still leaves a file with its columns.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        decode_events(batch).write.mode("overwrite").parquet(_batch_path(table_path, batch_id))
        quarantine_records(batch).write.mode("overwrite").parquet(_batch_path(quarantine_path, batch_id))

    query = (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _drain(query)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The events landed by :func:`ingest_events`, under their declared schema."""
    return spark.read.schema(LANDED_EVENTS).parquet(path).select(LANDED_EVENTS.names)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`ingest_events` set aside, under their declared schema."""
    return spark.read.schema(QUARANTINED_RECORDS).parquet(path).select(QUARANTINED_RECORDS.names)


def _added_up(rows: DataFrame, keys: Sequence[str], sums: Sequence[str], maxima: Sequence[str]) -> DataFrame:
    aggs = ([F.expr(f"CAST(coalesce(sum(`{c}`), 0) AS BIGINT) AS `{c}`") for c in sums]
            + [F.expr(f"max(`{c}`) AS `{c}`") for c in maxima])
    return rows.groupBy(*keys).agg(*aggs) if aggs else rows.select(*keys).distinct()


def _compacted_path(table_path: str) -> str:
    return table_path.rstrip("/") + "-compacted"


def _partial_rows(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The latest compacted rows (of a batch earlier than ``before``) and those of all batches since."""
    batches, compacted = spark.read.parquet(table_path), _compacted_path(table_path)
    if not path_exists(spark, compacted):
        return batches.drop("batch_id")
    older = spark.read.parquet(compacted)
    if before is not None:
        older = older.where(F.col("batch_id") < before)
    last = older.agg(F.max("batch_id")).first()[0]
    if last is None:
        return batches.drop("batch_id")
    return (older.where(F.col("batch_id") == last).unionByName(batches.where(F.col("batch_id") > last))
            .drop("batch_id"))


def merge_stream(stream: DataFrame, table_path: str, checkpoint: str,
                 delta: Callable[[DataFrame], DataFrame], keys: Sequence[str] = (), sums: Sequence[str] = (),
                 maxima: Sequence[str] = (), compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep a keyed table current: each micro-batch adds the rows of its ``delta``,
    partial counts for each key. :func:`read_merged_table` adds them up.

    Where ``keys``, ``sums`` or ``maxima`` are given (as for reading), the table is compacted after every
    ``compact_every`` batches. A batch that is run again writes both of its folders again.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        delta(batch).write.mode("overwrite").parquet(_batch_path(table_path, batch_id))
        if (keys or sums or maxima) and (batch_id + 1) % compact_every == 0:
            rows = _partial_rows(batch.sparkSession, table_path, before=batch_id)
            _added_up(rows, keys, sums, maxima).write.mode("overwrite").parquet(
                _batch_path(_compacted_path(table_path), batch_id))

    query = (stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _drain(query)


def read_merged_table(spark: SparkSession, table_path: str, keys: Sequence[str],
                      sums: Sequence[str] = (), maxima: Sequence[str] = ()) -> DataFrame:
    """The table kept by :func:`merge_stream`: one row per key with the ``sums`` and
    ``maxima`` over all micro-batches. The result does not depend on how records
    were batched."""
    return _added_up(_partial_rows(spark, table_path), keys, sums, maxima)


def _new_events(events: DataFrame, known: DataFrame) -> DataFrame:
    same = " AND ".join(f"new.{c} <=> known.{c}" for c in CLICKSTREAM.names)
    return events.distinct().alias("new").join(known.alias("known"), F.expr(same), "left_anti")


def curate_events(history: DataFrame, stream: DataFrame, table_path: str, quarantine_path: str,
                  checkpoint: str) -> StreamingQuery:
    """One event log without repeats from a historical log and the records of a topic.

    The historical log and each micro-batch have a folder of their own in the table and
    hold only usable events that no other folder has. A run after new records adds these; a
    run after a failure writes the unfinished folder again. ``quarantine_path`` receives
    ``events`` that can't be used and topic ``records`` that are no events, with reasons.

    The history is laid out by time, so a micro-batch is compared only with the part of
    the log that its own events cover.
    """
    spark = history.sparkSession
    checked = with_curated_kind(history)
    checked.where("reason IS NOT NULL").write.mode("overwrite").parquet(
        _batch_path(posixpath.join(quarantine_path, "events"), HISTORY))
    events = checked.where("reason IS NULL").select(CLICKSTREAM.names)
    if path_exists(spark, table_path):
        events = _new_events(events, _curated(spark, table_path).where(F.col("batch_id") > HISTORY))
    (events.distinct().repartitionByRange("ts_ms").sortWithinPartitions("ts_ms")
     .write.mode("overwrite").parquet(_batch_path(table_path, HISTORY)))

    def add(batch: DataFrame, batch_id: int) -> None:
        quarantine_records(batch).write.mode("overwrite").parquet(
            _batch_path(posixpath.join(quarantine_path, "records"), batch_id))
        decoded = with_curated_kind(decode_events(batch).select(CLICKSTREAM.names))
        decoded.where("reason IS NOT NULL").write.mode("overwrite").parquet(
            _batch_path(posixpath.join(quarantine_path, "events"), batch_id))
        usable = decoded.where("reason IS NULL").select(CLICKSTREAM.names)
        first, last = usable.agg(F.min("ts_ms"), F.max("ts_ms")).first()
        known = _curated(batch.sparkSession, table_path).where(F.col("batch_id") < batch_id)
        if first is not None:
            known = known.where(F.col("ts_ms").between(first, last))
        _new_events(usable, known).write.mode("overwrite").parquet(_batch_path(table_path, batch_id))

    query = (stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _drain(query)


def _curated(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*CLICKSTREAM.fields, T.StructField("batch_id", T.IntegerType())])).parquet(
        table_path)
