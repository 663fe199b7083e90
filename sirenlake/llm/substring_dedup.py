"""Remove duplicate passages using prefix-partitioned, word-level suffix trees.

Suffixes are partitioned by their leading words. A prefix too frequent for one task is extended
until it fits, so each partition holds complete subtrees of the corpus suffix tree and is built
independently, top down, from progressively longer ranges of its suffixes (Mansour, Allam,
Skiadopoulos and Kalnis, "ERA", 2011). An internal node at the window depth is a duplicate passage,
and its leaves are the occurrences. Suffixes are shuffled as one 64-bit hash per range, and those
known to be unique are filtered out before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.anchors import (
    CANDIDATE_SCHEMA,
    SPAN_SCHEMA,
    AnchorSelector,
    ShardedTexts,
    get_span_offsets,
    iter_chunks_with_records,
)
from sirenlake.llm.arrays import Spans, Texts
from sirenlake.llm.parcels import SHUFFLE_BLOCK_SCHEMA, columns, deserialize_blocks
from sirenlake.operators.materialize import spool_with_metrics

# Depths, in words, at which a tree may branch before reaching the window depth.
_BRANCH_DEPTHS = (1, 3, 8)

# A prefix is extended if its count exceeds this fraction of the average partition size...
_PREFIX_SHARE_OF_GROUP = 0.5
# ...and this fraction of all suffixes, which caps the extended prefixes at a million per depth.
_MIN_PREFIX_SHARE = 1e-6

_RESULT_SCHEMA = "doc_id long, n_words long, spans array<struct<start long, length long>>, kept string"


def dedup_passages(
    docs: DataFrame, *, window: int = 35, shard_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    All occurrences are removed, including the first and repeats within a document. For each row,
    returns `doc_id`, `n_words`, the maximal duplicate `spans` in words, and the `kept` words joined
    by single spaces. Sequences are matched on the original input and never cross documents.

    Null text is treated as empty. Rows with a null `doc_id` have nothing removed and do not affect
    other rows. Rows sharing a `doc_id` are treated as duplicates of each other. Other columns are
    ignored. Long texts are not truncated and must fit in task memory. Empty input produces empty
    output.
    """
    corpus = ShardedTexts(docs, shard_bytes)
    sharding = corpus.sharding
    depths = (*(depth for depth in _BRANCH_DEPTHS if depth < window), window)
    partitioner = fit_partitioner(corpus.texts, depths, groups=sharding.count)
    edge_cols = [f"edge_{depth}" for depth in depths]
    suffix_schema = pa.schema(
        [*SPAN_SCHEMA, ("settled", pa.bool_()), *((c, pa.uint64()) for c in edge_cols)]
    )

    def partition_suffixes(
        docs: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        suffix_chunks = [
            _extract_suffixes(*chunk, depths)
            for chunk in iter_chunks_with_records(docs, candidates)
        ]
        doc_ids, starts, *labels = map(np.concatenate, zip(*suffix_chunks))
        # Duplicates within the shard are already confirmed, so only one representative of each
        # is sent to its prefix partition.
        leaves, nodes = find_deepest_internal_nodes(labels)
        is_local_duplicate = np.zeros(len(doc_ids), bool)
        redundant_leaves = leaves[~arrays.run_start_mask(nodes)]
        is_local_duplicate[leaves] = True
        partition_ids = partitioner.groups_of(labels)
        partition_ids[redundant_leaves] = sharding.of(doc_ids[redundant_leaves])
        for label in labels:
            label[redundant_leaves] = 0
        values = [
            doc_ids,
            starts,
            np.ones(len(starts), np.uint8),
            is_local_duplicate,
            *labels,
        ]
        yield sharding.send(
            pa.record_batch(values, schema=suffix_schema), partition_ids
        )

    def find_duplicates(blocks: pa.Table) -> pa.Table:
        suffixes = deserialize_blocks(blocks, suffix_schema)
        is_duplicate, *labels = columns(suffixes, "settled", *edge_cols)
        is_duplicate[find_deepest_internal_nodes(labels)[0]] = True
        return pa.table(
            sharding.send_home(suffixes.select(SPAN_SCHEMA.names).filter(is_duplicate))
        )

    def remove_duplicates(
        docs: pa.RecordBatch, duplicates: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(*chunk, window)
            for chunk in iter_chunks_with_records(docs, duplicates)
        )

    candidates_df = corpus.candidates(
        AnchorSelector(_compute_ngram_hashes, window, -(-window // 4)), within=True
    )
    suffixes_df = corpus.meet(
        candidates_df, CANDIDATE_SCHEMA, partition_suffixes, SHUFFLE_BLOCK_SCHEMA
    )
    duplicates_df = sharding.delivered(suffixes_df, suffix_schema).applyInArrow(
        find_duplicates, SHUFFLE_BLOCK_SCHEMA
    )
    return corpus.meet(duplicates_df, SPAN_SCHEMA, remove_duplicates, _RESULT_SCHEMA)


def find_deepest_internal_nodes(
    labels: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree from each suffix's edge label at each depth.

    Returns the leaves under the internal nodes at the last depth and each leaf's node, sorted by
    node. A suffix that shares its edge with no other becomes a leaf and is skipped at later depths.
    """
    leaves = np.arange(len(labels[0]))
    nodes = np.zeros_like(leaves)
    for label in labels:
        edge_ids = pa.array(label[leaves]).dictionary_encode().indices.to_numpy()
        children = (
            pa.array(nodes << 32 | edge_ids).dictionary_encode().indices.to_numpy()
        )
        is_internal = np.bincount(children)[children] > 1
        leaves = leaves[is_internal]
        nodes = children[is_internal].astype(np.int64)
    sort_indices = np.argsort(nodes, kind="stable")
    return leaves[sort_indices], nodes[sort_indices]


@dataclass(frozen=True)
class PrefixPartitioner:
    """Assigns suffixes to `groups` partitions by their shortest prefix that is not in `frequent`."""

    frequent: np.ndarray
    groups: int

    def groups_of(self, labels: list[np.ndarray]) -> np.ndarray:
        """Return the partition id of each suffix."""
        partition_keys, *longer_prefixes = _iter_prefix_hashes(labels)
        for prefix in longer_prefixes:
            partition_keys = np.where(
                pc.is_in(partition_keys, pa.array(self.frequent)),
                prefix,
                partition_keys,
            )
        return (partition_keys % self.groups).view(np.int64)


def fit_partitioner(
    texts: DataFrame, depths: tuple[int, ...], groups: int
) -> PrefixPartitioner:
    """Fit a partitioner by counting the prefixes of all suffixes at every depth in a single pass.

    Each batch emits only prefixes whose local frequency exceeds half the skew threshold, so the
    omitted counts for any prefix add up to less than half the threshold.
    """
    skew_threshold = max(_PREFIX_SHARE_OF_GROUP / groups, _MIN_PREFIX_SHARE)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_chunks(batches):
            words = Texts.of(batch["text"]).words()
            starts, _ = arrays.window_starts(words.bounds, depths[-1])
            yield pa.record_batch(
                {"prefix": pa.nulls(1, pa.int64()), "times": [len(starts)]}
            )
            for prefixes in _iter_prefix_hashes(
                edge_labels(words.hashes(), starts, depths[:-1])
            ):
                unique_prefixes, counts = np.unique(
                    prefixes.view(np.int64), return_counts=True
                )
                is_frequent = counts > skew_threshold / 2 * len(starts)
                yield pa.record_batch(
                    {
                        "prefix": unique_prefixes[is_frequent],
                        "times": counts[is_frequent],
                    }
                )

    partial_counts_df = texts.mapInArrow(count_prefixes, "prefix long, times long")
    totals_df, metrics = spool_with_metrics(
        partial_counts_df.groupBy("prefix").agg(F.sum("times").alias("times")),
        suffixes=F.max("times"),
    )
    frequent_df = totals_df.dropna().filter(
        F.col("times") > skew_threshold * (metrics["suffixes"] or 0)
    )
    return PrefixPartitioner(
        frequent_df.toArrow()["prefix"].to_numpy().view(np.uint64), groups
    )


def edge_labels(
    hashes: np.ndarray, starts: np.ndarray, depths: tuple[int, ...]
) -> list[np.ndarray]:
    """For each depth, hash each suffix's words between the previous depth and that one."""
    depth_ranges = zip((0, *depths), depths)
    return [
        arrays.window_hashes(hashes, high - low)[starts + low]
        for low, high in depth_ranges
    ]


def _compute_ngram_hashes(texts: pa.Array, piece: int) -> tuple[np.ndarray, np.ndarray]:
    words = Texts.of(texts).words()
    return arrays.window_hashes(words.hashes(), piece), words.bounds


def _iter_prefix_hashes(labels: list[np.ndarray]) -> Iterator[np.ndarray]:
    return accumulate(labels, lambda prefix, label: arrays.mix64(prefix) + label)


def _extract_suffixes(
    docs: pa.RecordBatch,
    candidates: pa.RecordBatch,
    doc_indices: np.ndarray,
    depths: tuple[int, ...],
) -> list[np.ndarray]:
    """Return the document id, start offset and edge labels of each suffix in the candidate spans."""
    words = Texts.of(docs["text"]).words()
    span_starts, span_ends = get_span_offsets(
        candidates, doc_indices, words.bounds, depths[-1]
    )
    counts = np.maximum(span_ends - span_starts - depths[-1] + 1, 0)
    starts = arrays.concat_ranges(span_starts, counts)
    doc_ids, doc_offsets = (
        np.repeat(values, counts)
        for values in (candidates["doc_id"], words.bounds[doc_indices])
    )
    return [doc_ids, starts - doc_offsets, *edge_labels(words.hashes(), starts, depths)]


def _remove_duplicate_spans(
    docs: pa.RecordBatch,
    duplicates: pa.RecordBatch,
    doc_indices: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    words = Texts.of(docs["text"]).words()
    removed_spans = Spans.covering(
        *get_span_offsets(duplicates, doc_indices, words.bounds, window), words.bounds
    )
    kept_words = words.take(np.flatnonzero(removed_spans.outside()))
    words_by_doc = pa.ListArray.from_arrays(
        words.bounds - arrays.lengths_to_offsets(removed_spans.totals()), kept_words
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.bounds),
            "spans": removed_spans.to_arrow(),
            "kept": pc.binary_join(words_by_doc, pa.scalar(b" ")).view(pa.string()),
        }
    )
