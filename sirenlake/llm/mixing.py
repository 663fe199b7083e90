"""Block-level mixing of sources to target weights, using only DataFrame operations.

The words of each source are concatenated and split into fixed-size blocks. For every output shard,
the number of slots filled by each source is sampled. A source's draws are numbered across shards
and mapped to its blocks through a keyed permutation, with a new permutation for each epoch.
The result depends only on the seed and the data, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    int_div,
    repartition_for_compute,
    unique_column_name,
    text_or_empty,
    word_count,
)
from sirenlake.operators.frames import count_by, global_aggregate, with_pushdown_barrier
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import spool
from sirenlake.operators.running import running_total

_SHUFFLE_ROUNDS = 32
_SAMPLES_PER_BUCKET = 8192


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    `documents` has `doc_id`, `source`, `size`, `source_size` and `target` for each document.
    `pieces` has one row per sampled span: `length` words of `doc_id` from word index `start`,
    sampled in the source's `epoch` and placed at `shard`, `slot` and `offset` in the output.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled, including repeats."""
        totals = self.pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(totals, "doc_id", "left").fillna(0, "taken")

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as one row per block, with its `shard`, `slot` and `words`."""
        spans_by_doc = self.pieces.groupBy("doc_id").agg(
            F.collect_list(
                F.struct("shard", "slot", "offset", "start", "length")
            ).alias("wanted")
        )
        tokenized = with_pushdown_barrier(
            docs.select("doc_id", "text")
            .dropDuplicates(["doc_id"])
            .join(spans_by_doc, "doc_id"),
            {"words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)},
        )
        word_spans = F.transform(
            "wanted", lambda span: span.withField("words", _slice_words("words", span))
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "words")))
        spans = tokenized.select(F.inline(word_spans))
        return spans.groupBy("shard", "slot").agg(
            F.flatten(sorted_spans["words"]).alias("words")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as rows of `docs`, one per sampled document and epoch, with `text`
        reduced to the sampled words and their trailing whitespace."""
        spans_col, is_whole_col, words_col = (
            unique_column_name(docs, name) for name in ("wanted", "whole", "words")
        )
        spans_by_epoch = self.pieces.groupBy("doc_id", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias(spans_col),
            (F.sum("length") == F.max("size")).alias(is_whole_col),
        )
        words_with_whitespace = F.regexp_extract_all(
            "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        sampled_docs = docs.dropDuplicates(["doc_id"]).join(
            spans_by_epoch.drop("epoch"), "doc_id"
        )
        tokenized = with_pushdown_barrier(
            sampled_docs,
            {words_col: F.when(~F.col(is_whole_col), words_with_whitespace)},
        )
        partial_text = F.array_join(
            F.flatten(
                F.transform(spans_col, lambda span: _slice_words(words_col, span))
            ),
            "",
        )
        text = F.when(F.col(is_whole_col), F.col("text")).otherwise(partial_text)
        return tokenized.withColumn("text", text).drop(
            spans_col, is_whole_col, words_col
        )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | dict[str | None, float],
    *,
    volume: float = 1.0,
    max_epochs: float = 3.0,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `volume` times the word count of `docs`, split across sources by weight.

    `weights` is either a dict keyed by source, where missing sources get weight 0, or a sequence
    assigned cyclically to the sources in code point order. Each source is capped at `max_epochs`
    times its size, and the excess is redistributed by weight. Targets are rounded down to whole
    words, so a source's last block, like the last block of each epoch, may be partial.

    A null source is treated as a separate source that sorts last. Null or empty texts have size 0
    and are never sampled, nor are rows with a null `doc_id`. Rows that share a `doc_id` are
    deduplicated, so the document is listed and mixed once. A very long text spans many blocks.
    Other columns are ignored. Empty input gives an empty mixture.
    """
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("key")
    doc_sizes, _ = spool(
        docs.select("doc_id", source_key, word_count(text_or_empty()).alias("size"))
    )
    unique_docs, _ = spool(
        doc_sizes.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(F.struct("size", "key")).alias("document"))
        .select("doc_id", "document.*")
    )
    source_sizes = unique_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = Lookup.of(
        _add_word_targets(
            _add_source_weights(source_sizes, weights), volume, max_epochs
        )
    )

    shard_counts = _allocate_blocks_to_shards(
        sources.table, block_words, shard_blocks, seed
    )
    slots = _assign_block_slots(sources.join(shard_counts), block_words, seed)
    # Force a sort-merge join: Spark uses the pre-explode size of `slots` and would broadcast it.
    pieces = (
        slots.hint("merge")
        .join(_split_docs_into_blocks(unique_docs, block_words, seed), ["key", "block"])
        .withColumn("length", F.least("length", F.col("words_left") - F.col("offset")))
        .filter(F.col("length") > 0)
        .select("shard", "slot", "offset", "doc_id", "size", "start", "length", "epoch")
    )
    documents = sources.join(
        unique_docs.unionByName(doc_sizes.filter(F.isnull("doc_id"))), "left"
    )
    return Mixture(
        documents.select("doc_id", "key.source", "size", "source_size", "target"),
        pieces,
    )


def permuted(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `count` - 1 determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any count.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), count) - position, count)
        return F.when(
            F.xxhash64(key, round_num, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _slice_words(words_col: str, span: Column) -> Column:
    return F.slice(
        words_col, (span["start"] + 1).cast("int"), span["length"].cast("int")
    )


def _with_prefix_sum(
    df: DataFrame, value: Column, order: list[Column], name: str
) -> DataFrame:
    """Add column `name`, the exclusive prefix sum of `value` in the given order."""
    summed = running_total(df, value, group=[], order=order, name=name)
    return summed.withColumn(name, F.col(name) - value)


def _add_source_weights(
    sources: DataFrame, weights: Sequence[float] | dict
) -> DataFrame:
    source = F.col("key.source")
    if isinstance(weights, dict):
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = _with_prefix_sum(sources, F.lit(1), [source.asc_nulls_last()], "rank")
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(value) for value in weights]), weight_index)
    )


def _add_word_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`: its weight times a common scale factor, capped at its limit.

    Sources saturate in order of limit / weight. Capping each prefix of that order gives a candidate
    scale factor for the remaining sources, and the largest candidate uses the full word budget.
    """
    weight = F.col("weight")
    limit = F.col("source_size") * max_epochs
    sources, _ = spool(sources)
    order = [F.try_divide(limit, weight), F.col("key")]
    weighted = _with_prefix_sum(sources.filter(weight > 0), limit, order, "held")
    descending = [column.desc() for column in order]
    weighted = running_total(
        weighted, weight, group=[], order=descending, name="free_weight"
    )
    word_budget = global_aggregate(sources, F.sum("source_size")) * volume
    scale_factors = weighted.select(
        ((word_budget - F.col("held")) / F.col("free_weight")).alias("level")
    )
    target = F.least(
        limit, weight * F.zeroifnull(global_aggregate(scale_factors, F.max("level")))
    )
    return sources.select("key", "source_size", target.alias("target"))


def _block_count(num_words: Column, block_words: int) -> Column:
    return int_div(num_words + block_words - 1, block_words)


def _allocate_blocks_to_shards(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Count `draws` per shard and source, with `drawn` as the source's running total over shards.

    Each source gets one sample per block of its target, and all samples are permuted across all
    slots. The counts are therefore multinomial, conditioned on every source meeting its target.
    """
    target_words = F.floor("target")
    source_size = F.col("source_size")
    quota = F.col("quota")
    full_epoch_blocks = int_div(target_words, source_size) * _block_count(
        source_size, block_words
    )
    quotas = sources.filter(target_words > 0).select(
        "key",
        (
            full_epoch_blocks + _block_count(target_words % source_size, block_words)
        ).alias("quota"),
    )
    last_sample = F.col("first") + quota - 1
    buckets = (
        _with_prefix_sum(quotas, quota, [F.col("key")], "first")
        .withColumn("slots", global_aggregate(quotas, F.sum(quota)))
        .withColumn(
            "low",
            F.explode(F.sequence("first", last_sample, F.lit(_SAMPLES_PER_BUCKET))),
        )
    )
    sample_ids = F.sequence(
        "low", F.least(last_sample, F.col("low") + _SAMPLES_PER_BUCKET - 1)
    )
    samples = repartition_for_compute(buckets, "low").withColumn(
        "ticket", F.explode(sample_ids)
    )
    shard = int_div(
        permuted(F.col("ticket"), F.col("slots"), F.lit(seed)), shard_blocks
    )
    counts = count_by(samples.withColumn("shard", shard), "key", "shard", name="draws")
    return running_total(
        counts, F.col("draws"), group=["key"], order=["shard"], name="drawn"
    )


def _assign_block_slots(
    shard_counts: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a source `block` to each `shard` and `slot`, with the `words_left` in its target."""
    source_size = F.col("source_size")
    index = F.col("index")
    blocks_per_epoch = _block_count(source_size, block_words)
    full_blocks = F.col("full_blocks")
    draw_ids = F.sequence(F.col("drawn") - F.col("draws"), F.col("drawn") - 1)
    epoch = int_div("draw", blocks_per_epoch)
    draws = with_pushdown_barrier(
        repartition_for_compute(shard_counts, "shard").withColumn(
            "draw", F.explode(draw_ids)
        ),
        {
            "epoch": epoch,
            "index": F.col("draw") % blocks_per_epoch,
            "full_blocks": int_div(source_size, block_words),
            "permutation": F.xxhash64("key", epoch, F.lit(seed)),
        },
    )

    # Keep a source's partial block last, so the word count before any draw is known.
    permuted_index = permuted(index, full_blocks, F.col("permutation"))
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "draw", F.lit(seed)), "key", "draw"
    )
    return draws.select(
        "key",
        "shard",
        (F.row_number().over(slot_window) - 1).alias("slot"),
        "epoch",
        F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
        (F.floor("target") - F.col("epoch") * source_size - index * block_words).alias(
            "words_left"
        ),
    )


def _split_docs_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that make up each `block` of each source."""
    size, end = F.col("size"), F.col("end")
    order = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    doc_offsets = running_total(
        docs.filter(size > 0), size, group=["key"], order=order, name="end"
    )
    block_ids = F.sequence(
        int_div(end - size, block_words), int_div(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(end - size, block_start)
    span_end = F.least(end, block_start + block_words)
    return doc_offsets.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "offset": span_start - block_start,
            "start": span_start - (end - size),
            "length": span_end - span_start,
        }
    )
