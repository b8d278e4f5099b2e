"""Declared schemas of the shop's tables."""

from __future__ import annotations

from pyspark.sql import types as T

CLICKSTREAM = T.StructType([
    T.StructField("ts_ms", T.LongType()),
    T.StructField("visitorid", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("transactionid", T.LongType()),
])

ITEM_PROPERTIES = T.StructType([
    T.StructField("ts_ms", T.LongType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("property", T.StringType()),
    T.StructField("value", T.StringType()),
])

CATEGORY_TREE = T.StructType([
    T.StructField("categoryid", T.LongType()),
    T.StructField("parentid", T.LongType()),
])

CATEGORY_ANCESTORS = T.StructType([
    T.StructField("categoryid", T.LongType()),
    T.StructField("ancestorid", T.LongType()),
])

# Records of a message topic, with key and value as text.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

# Topic records once decoded, and those that are no events.
LANDED_EVENTS = T.StructType(TOPIC_RECORDS.fields[:3] + CLICKSTREAM.fields)
QUARANTINED_RECORDS = T.StructType(TOPIC_RECORDS.fields[:3] + [
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Column names of the CSV files the shop exports; the epoch column is called
# ``timestamp`` there and ``ts_ms`` in the tables.
CLICKSTREAM_CSV_HEADER = ("timestamp", "visitorid", "event", "itemid", "transactionid")
ITEM_PROPERTIES_CSV_HEADER = ("timestamp", "itemid", "property", "value")
