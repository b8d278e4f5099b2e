"""Publishing to and subscribing to a topic.

A :class:`Transport` is either Kafka (Spark's ``kafka`` source and sink, which
must be on the classpath) or a folder of record files with the same columns as
Kafka records: topic, partition, offset, key, value and the broker time. The
file form lets the same jobs run where no broker is available, and it is what
the stored topic content in this repository's tables looks like.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import path_exists
from shoplens.sources.schemas import TOPIC_RECORDS
from shoplens.streaming.feed import decode_events

KAFKA = "kafka"
FILES = "files"

DEFAULT_TOPIC = "events"

# Producer settings: every message acknowledged by all in-sync replicas, no retries.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "0"}


@dataclass(frozen=True)
class Transport:
    """Where a topic lives.

    ``kind`` is ``kafka`` (``location`` = bootstrap servers) or ``files``
    (``location`` = folder of Parquet record files). ``options`` are passed to
    the reader or writer, e.g. ``kafka.*`` client settings or ``pathGlobFilter``.
    """

    kind: str
    location: str
    options: dict = field(default_factory=dict)


def publish_lines(lines: DataFrame, transport: Transport, topic: str = DEFAULT_TOPIC) -> None:
    """Publish every ``value`` line unchanged as one unkeyed message on ``topic``.

    Kafka: the batch sink sends with ``acks=all`` and no retries and flushes
    each task's producer before the task commits. Files: the records are
    appended with the writing task as partition, and offsets continue after the
    highest one in the folder, so positions stay unique and rise from publish to
    publish. Only one publisher at a time may write to a folder.
    """
    messages = lines.select(F.lit(None).cast("string").alias("key"), F.col("value").cast("string"))
    if transport.kind == KAFKA:
        writer = (messages.write.format("kafka")
                  .option("kafka.bootstrap.servers", transport.location)
                  .option("topic", topic))
        for key, value in {**PRODUCER_OPTIONS, **transport.options}.items():
            writer = writer.option(key, value)
        writer.save()
    elif transport.kind == FILES:
        first = 0
        if path_exists(lines.sparkSession, transport.location):
            stored = lines.sparkSession.read.schema(TOPIC_RECORDS).parquet(transport.location)
            first = stored.agg(F.expr("coalesce(max(offset) + 1, 0)")).first()[0]
        records = messages.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().cast("int").alias("partition"),
            # The lower 33 bits count the rows of a task.
            F.expr(f"{first}L + (monotonically_increasing_id() & {2 ** 33 - 1}L) AS offset"),
            "key", "value",
            F.current_timestamp().alias("broker_ts"))
        records.write.mode("append").options(**transport.options).parquet(transport.location)
    else:
        raise ValueError(f"unknown transport {transport.kind!r}")


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select("topic", F.col("partition").cast("int"), F.col("offset").cast("long"),
                     F.col("key").cast("string"), F.col("value").cast("string"),
                     F.col("timestamp").alias("broker_ts"))


def subscribe(spark: SparkSession, transport: Transport, topic: str = DEFAULT_TOPIC,
              max_per_trigger: int | None = None, decode: bool = False) -> DataFrame:
    """A stream of the topic's records from the earliest offset, key and value as text.

    ``max_per_trigger`` bounds one micro-batch (offsets for Kafka, files for
    the file transport) so that a large backlog drains in several batches.
    With ``decode`` the stream holds the valid event lines, typed, with their
    topic position (see :mod:`shoplens.streaming.feed`).
    """
    records = _subscribe(spark, transport, topic, max_per_trigger)
    return decode_events(records) if decode else records


def _subscribe(spark: SparkSession, transport: Transport, topic: str,
               max_per_trigger: int | None) -> DataFrame:
    if transport.kind == KAFKA:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", transport.location)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return _kafka_records(reader.options(**transport.options).load())
    if transport.kind == FILES:
        reader = spark.readStream.schema(TOPIC_RECORDS).options(**transport.options)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.parquet(transport.location).where(F.col("topic") == F.lit(topic))
    raise ValueError(f"unknown transport {transport.kind!r}")


def read_topic(spark: SparkSession, transport: Transport, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Everything on the topic now, as a batch table."""
    if transport.kind == KAFKA:
        df = (spark.read.format("kafka").option("kafka.bootstrap.servers", transport.location)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest").options(**transport.options).load())
        return _kafka_records(df)
    if transport.kind == FILES:
        return (spark.read.schema(TOPIC_RECORDS).options(**transport.options)
                .parquet(transport.location).where(F.col("topic") == F.lit(topic)))
    raise ValueError(f"unknown transport {transport.kind!r}")
