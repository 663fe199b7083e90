"""Parse JSON messages into delivery records."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.feeds import FEEDS, Feed
from sirenlake.functions.json_text import parse_json_struct
from sirenlake.layers.bronze import CORRUPT, OK, landing_status
from sirenlake.operators.frames import with_pushdown_barrier


@cache
def _parse_payload(feed: Feed) -> Column:
    return F.when(
        F.col("topic") == feed.topic, parse_json_struct(F.col("payload"), feed.fields)
    )


def decode(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Decode each message with its topic's schema, dropping topics that are not in `feeds`.

    Adds one struct column named after each feed, plus the common columns `record_key`,
    `time_text`, `latitude`, `longitude` and `status`. Malformed payloads never raise an error.
    """
    decoded_df = with_pushdown_barrier(
        messages.filter(F.col("topic").isin(*[feed.topic for feed in feeds])),
        {feed.name: _parse_payload(feed) for feed in feeds},
    )

    common_columns = {
        "record_key": F.coalesce(*[f"{feed.name}.{feed.key}" for feed in feeds]),
        "time_text": F.coalesce(*[f"{feed.name}.{feed.time_field}" for feed in feeds]),
        "latitude": F.coalesce(*[f"{feed.name}.latitude" for feed in feeds]),
        "longitude": F.coalesce(*[f"{feed.name}.longitude" for feed in feeds]),
    }
    is_corrupt = F.expr(" AND ".join(f"{feed.name} IS NULL" for feed in feeds))
    validation_status = landing_status(F.col("record_key"), F.col("time_text"))
    status = F.when(is_corrupt, CORRUPT).otherwise(validation_status)
    return decoded_df.withColumns(common_columns).withColumn("status", status)


def select_valid_deliveries(
    decoded_df: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Select a feed's valid messages in the `bronze.usable` schema, plus `payload` and extras."""
    return decoded_df.filter(
        (F.col("topic") == feed.topic) & (F.col("status") == OK)
    ).select(
        F.col("message_id").alias("delivery_id"),
        F.col("received_at").alias("ingested_at"),
        *[f"{feed.name}.{field}" for field in feed.fields],
        "payload",
        *extra_columns,
    )
