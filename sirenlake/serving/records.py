"""Look up incidents by business key, reporting the last layer reached and any rejection reason."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.feeds import CALLS, CRIME, FEEDS, Feed, get_feed
from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import create_literal_df, union_by_name
from sirenlake.operators.keys import KeySet
from sirenlake.plans import loads
from sirenlake.plans.cold_start import open_or_build_lake
from sirenlake.session import run_together
from sirenlake.sources.inputs import InputReader

RECENT_WINDOW = timedelta(days=7)

# Maps each feed to its (fact table, category column, area column).
_FACT_TABLES_BY_FEED = {
    CALLS: (catalog.FACT_CALLS, "event_type", "neighborhood_name"),
    CRIME: (catalog.FACT_CRIME, "offense_category", "neighborhood"),
}


def lookup_records(
    lake: Lake, feed: Feed, keys: str | Sequence[str] | DataFrame
) -> DataFrame:
    """Return one row per distinct key, matched exactly, with the last layer the record reached.

    `reached` is 'gold', 'silver' (fact not yet loaded), 'bronze' or 'none'. Records rejected during
    cleaning include a `reason`. `keys` can be a single key, a list or a one-column DataFrame. The
    keys are pushed down to each table scan as a `KeySet`, so small lookups avoid a full scan.
    """
    if not isinstance(keys, DataFrame):
        key_values = [keys] if isinstance(keys, str) else keys
        keys = create_literal_df(
            lake.spark, [(key,) for key in key_values], "key string"
        )
    key_set = KeySet.of(keys.toDF(feed.key).dropna().distinct())

    def select_by_keys(df: DataFrame, key_column: str, *columns: str) -> DataFrame:
        return key_set.select_from(
            df.selectExpr(f"{key_column} AS {feed.key}", *columns)
        )

    fact_spec, category_column, area_column = _FACT_TABLES_BY_FEED[feed]
    detail_exprs = (
        f"{feed.clean_time} AS event_time",
        f"{category_column} AS category",
        f"{area_column} AS area",
    )
    layer_dfs = [
        loads.read_bronze(lake, feed, key_set).withColumn("bronze", F.lit("bronze")),
        select_by_keys(lake.read(catalog.QUARANTINE[feed]), feed.key, "reason"),
        select_by_keys(
            lake.read(catalog.SILVER[feed]), feed.clean_key, "'silver' AS silver"
        ),
        select_by_keys(
            lake.read(fact_spec), feed.clean_key, "'gold' AS gold", *detail_exprs
        ),
    ]
    records = key_set.keys.withColumn("feed", F.lit(feed.name))
    for layer_df in layer_dfs:
        records = records.join(layer_df, feed.key, "left")
    return records.selectExpr(
        "feed",
        f"{feed.key} AS record_key",
        "coalesce(gold, silver, bronze, 'none') AS reached",
        "reason",
        "delivery_id",
        f"{feed.time_field} AS time_text",
        *("ingested_at", "last_seen_at", "event_time", "category", "area"),
    )


def record_lookup(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    feed: str | None = None,
    keys: str | Sequence[str] | None = None,
) -> DataFrame:
    """Look up incidents and offenses by key, with the last layer reached and any rejection reason.

    Search the given `feed`, or both feeds by default. If `keys` is omitted, look up all keys in the
    input directory received since one week before the run time. If `lake` is omitted, `data_dir` is
    either opened as the lake or used as the input for building a scratch lake.
    """
    lake = lake or open_or_build_lake(spark, data_dir)

    def lookup_in_feed(source_feed: Feed) -> DataFrame:
        if keys is not None:
            return lookup_records(lake, source_feed, keys)
        deliveries = InputReader(spark, data_dir).read(source_feed.input_table)
        recent = deliveries.filter(
            F.col("received_at") >= lake.run_time - RECENT_WINDOW
        )
        return lookup_records(
            lake,
            source_feed,
            recent.select(source_feed.key).filter(F.col(source_feed.key) != ""),
        )

    feeds = FEEDS if feed is None else [get_feed(feed)]
    return union_by_name(
        run_together(
            spark, *[partial(lookup_in_feed, source_feed) for source_feed in feeds]
        )
    )
