"""Minimizer-based prefilter that finds the spans of a corpus that may contain a duplicate window.

A window's anchor (minimizer) is its k-gram with the smallest hash, for a fixed k below the window
size (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Identical windows have the same anchor, and adjacent windows usually do too. One compact record can
therefore represent a span of windows, and a span whose anchor occurs nowhere else is guaranteed to
be unique. The remaining spans are only candidates, to be verified by the suffix structures.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlake.llm import arrays
from sirenlake.llm.corpus import total_text_bytes
from sirenlake.llm.parcels import (
    FAN_OUT,
    SHUFFLE_BLOCK_SCHEMA,
    ShardRouter,
    columns,
    deserialize_blocks,
)

# A span is `windows` consecutive windows of a document, beginning at offset `start`.
SPAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "windows": pa.uint8()}
)
# `home` is the anchor's shard, so it is the same for spans that contain an identical window.
CANDIDATE_SCHEMA = SPAN_SCHEMA.append(pa.field("home", pa.int32()))

# Hashing every position is fastest in chunks whose intermediate arrays fit in the CPU cache.
ANCHOR_CHUNK_SIZE = 128 * 1024

# `home` and `tag` together fingerprint the anchor. Collisions only add false-positive candidates.
_ANCHORED_SPAN_SCHEMA = pa.schema(
    [*CANDIDATE_SCHEMA, ("tag", pa.uint32()), ("shared", pa.bool_())]
)
_POSITION_COLUMNS = ("doc_id", "start")
_MAX_SPAN_WINDOWS = 64
_POSITION_MASK = np.uint64(2**31 - 1)


class AnchorSpans(NamedTuple):
    """Parallel arrays with one entry per span: the text's row index, the first window's offset in
    that text, the window count, the anchor hash, and whether the anchor repeats in the span.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    is_periodic: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects an anchor k-gram of `piece` symbols for each window of `window` symbols.

    `hasher` returns the k-gram hash at each position of a batch of texts, and the text offsets.
    """

    hasher: Callable[[pa.Array, int], tuple[np.ndarray, np.ndarray]]
    window: int
    piece: int

    def stretches(self, texts: pa.Array) -> AnchorSpans:
        """Group consecutive windows with the same anchor into spans of bounded length."""
        hashes, offsets = self.hasher(texts, self.piece)
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = self.piece
        while covered < self.window:
            step = min(covered - self.piece + 1, self.window - covered)
            minima, covered = np.minimum(minima[:-step], minima[step:]), covered + step

        def get_anchors(positions: np.ndarray) -> np.ndarray:
            return hashes[minima[positions] & _POSITION_MASK]

        changes = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        window_ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        splits = np.concatenate(
            [
                changes[get_anchors(changes) != get_anchors(changes - 1)],
                offsets,
                window_ends,
            ]
        )
        splits.sort(kind="stable")
        row = np.searchsorted(offsets[:-1], splits[:-1], "right") - 1
        span_counts = np.where(
            splits[:-1] < window_ends[row], -(-np.diff(splits) // _MAX_SPAN_WINDOWS), 0
        )
        run_ids = arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(span_counts))
        starts = (
            splits[run_ids]
            + arrays.concat_ranges(np.zeros_like(span_counts), span_counts)
            * _MAX_SPAN_WINDOWS
        )
        ends = np.minimum(starts + _MAX_SPAN_WINDOWS, splits[run_ids + 1])
        row = row[run_ids]
        is_periodic = minima[starts] != minima[ends - 1]
        return AnchorSpans(
            row, starts - offsets[row], ends - starts, get_anchors(starts), is_periodic
        )


@dataclass(frozen=True)
class Sharding(ShardRouter):
    """Hash-partitions documents into `count` shards, consistently across Spark SQL and NumPy."""

    def of(self, doc_ids: np.ndarray | Column) -> np.ndarray | Column:
        """Return the shard of each ID, hashed with one step of the MINSTD generator."""
        prime = 2**31 - 1
        return (doc_ids % prime + prime) * 48271 % prime % self.count

    def send_home(self, records: pa.RecordBatch) -> pa.RecordBatch:
        """Build shuffle blocks that route each record to its document's shard."""
        return self.send(records, self.of(records["doc_id"].to_numpy()))


class ShardedTexts:
    """Documents (`doc_id`, `text`) partitioned into shards of about `shard_bytes` of text."""

    def __init__(self, docs: DataFrame, shard_bytes: int) -> None:
        self.texts = docs.select(F.col("doc_id").cast("long"), "text")
        self.sharding = Sharding(total_text_bytes(docs) // shard_bytes + 1, FAN_OUT)

    def meet(
        self,
        blocks_df: DataFrame,
        record_schema: pa.Schema,
        func: Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Cogroup documents and records by shard, sort both by `doc_id` and apply `func`.

        All calls within one query reuse a single shuffle of the texts.
        """
        output_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_shard(docs: pa.Table, blocks: pa.Table) -> pa.Table:
            [docs] = docs.sort_by("doc_id").combine_chunks().to_batches()
            # Blocks arrive in arbitrary order, so sort to keep task retries deterministic.
            records = deserialize_blocks(blocks, record_schema).sort_by(
                [(name, "ascending") for name in _POSITION_COLUMNS]
            )
            return pa.Table.from_batches(func(docs, records), output_schema)

        shard_key = F.coalesce("doc_id", F.xxhash64("text"))
        grouped_docs = self.texts.withColumn(
            "shard", self.sharding.of(shard_key)
        ).groupBy("shard")
        grouped_blocks = self.sharding.delivered(blocks_df, record_schema)
        return grouped_docs.cogroup(grouped_blocks).applyInArrow(process_shard, schema)

    def candidates(self, selector: AnchorSelector, *, within: bool) -> DataFrame:
        """Find spans whose anchor occurs in another document or, if `within` is set, anywhere else.
        Returns shuffle blocks of `CANDIDATE_SCHEMA` records, routed to their documents' shards.
        """
        sharding = self.sharding

        def extract_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
            row, start, windows, anchor, is_periodic = selector.stretches(docs["text"])
            anchor_shard = arrays.mix64(anchor) % sharding.count
            tag = anchor.astype(np.uint32)
            values = [
                docs["doc_id"].take(row),
                start,
                windows,
                anchor_shard,
                tag,
                is_periodic & within,
            ]
            return pa.record_batch(values, schema=_ANCHORED_SPAN_SCHEMA)

        def emit_span_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                span_batches = map(
                    extract_spans, arrays.iter_chunks([batch], ANCHOR_CHUNK_SIZE)
                )
                yield _route_spans(
                    pa.concat_batches(list(span_batches)), within, sharding
                )

        def select_candidates(blocks: pa.Table) -> pa.Table:
            spans = deserialize_blocks(blocks, _ANCHORED_SPAN_SCHEMA)
            is_shared, _ = _find_shared_anchors(spans, within)
            candidate_spans = spans.select(CANDIDATE_SCHEMA.names).filter(is_shared)
            return pa.table(sharding.send_home(candidate_spans))

        blocks_df = self.texts.dropna().mapInArrow(
            emit_span_blocks, SHUFFLE_BLOCK_SCHEMA
        )
        return sharding.delivered(blocks_df, _ANCHORED_SPAN_SCHEMA).applyInArrow(
            select_candidates, SHUFFLE_BLOCK_SCHEMA
        )


def iter_chunks_with_records(
    docs: pa.RecordBatch, records: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    """Yield each chunk of a shard's documents, its records, and each record's row in the chunk."""
    record_doc_ids = records["doc_id"].to_numpy()
    for chunk in arrays.iter_chunks([docs]):
        doc_ids = chunk["doc_id"].fill_null(0).to_numpy()
        starts = np.searchsorted(record_doc_ids, doc_ids)
        counts = np.where(
            chunk["doc_id"].is_valid(),
            np.searchsorted(record_doc_ids, doc_ids, "right") - starts,
            0,
        )
        rows = arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(counts))
        yield chunk, records.take(arrays.concat_ranges(starts, counts)), rows


def get_span_offsets(
    spans: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start offset and its last window's end offset, relative to the chunk."""
    start, windows = columns(spans, "start", "windows")
    span_start = offsets[rows] + start
    text_end = offsets[rows + 1]
    return np.minimum(span_start, text_end), np.minimum(
        span_start + windows + window - 1, text_end
    )


def _find_shared_anchors(
    spans: pa.RecordBatch, within: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of spans known to share an anchor, and one representative index per anchor."""
    doc_id, anchor_shard, tag, known_shared = columns(
        spans, "doc_id", "home", "tag", "shared"
    )
    anchors = pa.array(anchor_shard.astype(np.int64) << 32 | tag).dictionary_encode()
    anchor_ids = anchors.indices.to_numpy()
    representatives = np.empty(len(anchors.dictionary), dtype=np.int64)
    representatives[anchor_ids] = np.arange(len(anchor_ids))
    source_ids = np.arange(len(anchor_ids)) if within else doc_id
    is_shared = np.zeros(len(representatives), dtype=bool)
    is_shared[
        anchor_ids[
            known_shared | (source_ids != source_ids[representatives[anchor_ids]])
        ]
    ] = True
    return is_shared[anchor_ids], representatives


def _route_spans(
    spans: pa.RecordBatch, within: bool, sharding: Sharding
) -> pa.RecordBatch:
    """Route one representative span per anchor to the anchor's shard.

    Other spans already known to be shared go to their document's shard instead. This limits skew:
    even a passage found in a third of all documents sends its anchor's shard one record per batch.
    """
    is_shared, representatives = _find_shared_anchors(spans, within)
    doc_id, anchor_shard = columns(spans, "doc_id", "home")
    shards = np.where(is_shared, sharding.of(doc_id), anchor_shard)
    shards[representatives] = anchor_shard[representatives]
    flagged_spans = spans.drop_columns("shared").append_column(
        "shared", pa.array(is_shared)
    )
    return sharding.send(flagged_spans, shards)
