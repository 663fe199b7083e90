"""Audits of topic message contents and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import FEEDS
from sirenlake.functions.json_text import parse_json_entries
from sirenlake.layers import messages
from sirenlake.operators.frames import totals, with_pushdown_barrier
from sirenlake.operators.materialize import materialize
from sirenlake.sources.inputs import InputReader


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each feed topic message into its key, time, coordinates and validation status."""
    decoded = messages.decode(InputReader(spark, data_dir).read("topic_messages"))
    return decoded.select(
        "message_id",
        "topic",
        "status",
        "record_key",
        "time_text",
        "latitude",
        "longitude",
    ).distinct()


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each topic's top-level fields are known, and how often and when they appear.

    Messages are pre-aggregated by shape (their field list), so only distinct shapes are exploded.
    """
    raw_messages = InputReader(spark, data_dir).read("topic_messages")
    raw_messages = raw_messages.filter(
        F.col("topic").isin(*[feed.topic for feed in FEEDS])
    )
    shape_counts = materialize(
        with_pushdown_barrier(
            raw_messages, {"entries": parse_json_entries(F.col("payload"))}
        )
        .filter(F.isnotnull("entries"))
        .select(
            "message_id",
            "topic",
            "received_at",
            F.transform("entries", _to_field_struct).alias("shape"),
        )
        .distinct()
        .groupBy("topic", "shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )
    per_field = (
        shape_counts.select("*", F.inline(_deduplicate_fields(F.col("shape"))))
        .groupBy("topic", "field_name")
        .agg(
            *totals("messages"),
            F.expr("sum(IF(is_null, messages, 0)) AS null_values"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    per_topic = shape_counts.groupBy("topic").agg(
        F.sum("messages").alias("topic_messages")
    )
    known_fields = [f"{feed.topic}/{field}" for feed in FEEDS for field in feed.fields]
    return per_field.join(per_topic, "topic").select(
        "topic",
        "field_name",
        F.concat_ws("/", "topic", "field_name").isin(*known_fields).alias("known"),
        "messages",
        "null_values",
        (F.col("messages") / F.col("topic_messages")).alias("share"),
        "first_seen_at",
        "last_seen_at",
    )


def _to_field_struct(entry: Column) -> Column:
    return F.struct(
        entry["key"].alias("field_name"), entry["value"].isNull().alias("is_null")
    )


def _deduplicate_fields(fields: Column) -> Column:
    reversed_fields = F.reverse(fields)
    return F.filter(
        reversed_fields,
        lambda field, i: F.array_position(
            reversed_fields["field_name"], field["field_name"]
        )
        == i + 1,
    )
