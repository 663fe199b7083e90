"""Exact substring deduplication across documents, using sharded suffix arrays.

Text is partitioned by window anchor, so all occurrences of a window land in the same shard
regardless of their source document. Each shard builds the suffix array and longest common prefix
(LCP) array of its distinct fragments in external memory. Suffixes that share a full window are
adjacent in the suffix array. All matches except those in the earliest document are shuffled back
to their documents for removal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sirenlake.llm import arrays
from sirenlake.llm.anchors import (
    ANCHOR_CHUNK_SIZE,
    CANDIDATE_SCHEMA,
    SPAN_SCHEMA,
    AnchorSelector,
    ShardedTexts,
    get_span_offsets,
    iter_chunks_with_records,
)
from sirenlake.llm.arrays import Spans, Texts
from sirenlake.llm.external import AppendOnlyArray, Workspace
from sirenlake.llm.induced_sort import build_suffix_array
from sirenlake.llm.parcels import SHUFFLE_BLOCK_SCHEMA, columns, deserialize_in_chunks

# `fragment` is null when the entire fragment is already known to occur in an earlier document.
_FRAGMENT_SCHEMA = SPAN_SCHEMA.append(pa.field("fragment", pa.binary()))
_END, _SEPARATOR, _FIRST_BYTE = np.arange(3, dtype=np.uint16)
_SLOTS_PER_ANCHOR = 64
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start long, length long>>, kept binary"


def dedup_bytes(
    docs: DataFrame,
    *,
    window: int = 50,
    shard_bytes: int = 12 * 1024 * 1024,
    workspace: Workspace = Workspace(),
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans` and the
    `kept` bytes, which may end mid-character. Texts are UTF-8, and duplicates are detected on the
    original input. Repeats within a single document and texts shorter than the window are kept.

    Null text is treated as empty. Rows with a null `doc_id` are left intact and do not affect other
    rows. Rows that share a `doc_id` are treated as copies of one document and have the same spans
    removed. Other columns are ignored.
    Long texts are not truncated and must fit in task memory. Empty input produces empty output.
    """
    corpus = ShardedTexts(docs, shard_bytes)
    sharding = corpus.sharding

    def route_fragments(
        docs: pa.RecordBatch, candidate_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        fragment_batch = pa.concat_batches(
            [
                _extract_fragments(*chunk, window)
                for chunk in iter_chunks_with_records(docs, candidate_batch)
            ]
        )
        doc_id, anchor_shard = columns(fragment_batch, "doc_id", "home")
        _, fragment_ids, min_doc_ids = _deduplicate_fragments(fragment_batch)
        is_duplicate = doc_id > min_doc_ids[fragment_ids]
        fragments = fragment_batch["fragment"].take(
            pa.array(np.arange(len(fragment_batch)), mask=is_duplicate)
        )
        records = fragment_batch.select(SPAN_SCHEMA.names).append_column(
            "fragment", fragments
        )
        yield sharding.send(
            records, np.where(is_duplicate, sharding.of(doc_id), anchor_shard)
        )

    def find_duplicates(
        shuffle_blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deduplicator = _ShardDeduplicator(window, workspace)
        for records in deserialize_in_chunks(
            shuffle_blocks, _FRAGMENT_SCHEMA, workspace.resident_bytes
        ):
            yield from map(sharding.send_home, deduplicator.add(records))
        yield from map(sharding.send_home, deduplicator.search())

    def remove_duplicates(
        docs: pa.RecordBatch, duplicate_spans: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(*chunk, window)
            for chunk in iter_chunks_with_records(docs, duplicate_spans)
        )

    candidates = corpus.candidates(_build_anchoring(window, share=0.5), within=False)
    fragments = corpus.meet(
        candidates, CANDIDATE_SCHEMA, route_fragments, SHUFFLE_BLOCK_SCHEMA
    )
    duplicate_spans = sharding.delivered(fragments, _FRAGMENT_SCHEMA).applyInArrow(
        find_duplicates, SHUFFLE_BLOCK_SCHEMA
    )
    return corpus.meet(duplicate_spans, SPAN_SCHEMA, remove_duplicates, _RESULT_SCHEMA)


def _build_anchoring(window: int, share: float) -> AnchorSelector:
    """Build a selector for anchors of about `share * window` bytes, in multiples of eight."""

    def hash_ngrams(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(texts)
        block_hashes = arrays.mix64(
            arrays.sliding_uint64_view(texts.data) << 8 * max(8 - ngram_size, 0)
        )
        return (
            arrays.window_hashes(block_hashes, -(-ngram_size // 8), spacing=8),
            texts.bounds,
        )

    return AnchorSelector(
        hash_ngrams, window, int(window * share) // 8 * 8 or min(window, 8)
    )


def _extract_fragments(
    docs: pa.RecordBatch,
    candidates: pa.RecordBatch,
    doc_indices: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    texts = Texts.of(docs["text"])
    starts, ends = get_span_offsets(candidates, doc_indices, texts.bounds, window)
    fragments = Texts(
        texts.data[arrays.concat_ranges(starts, ends - starts)],
        arrays.lengths_to_offsets(ends - starts),
    )
    return candidates.append_column("fragment", fragments.to_arrow().cast(pa.binary()))


def _deduplicate_fragments(
    records: pa.RecordBatch,
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct fragments, each record's index into them, and their minimum `doc_id`s."""
    encoded = records["fragment"].dictionary_encode()
    fragment_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, fragment_ids, records["doc_id"].to_numpy())
    return Texts.of(encoded.dictionary), fragment_ids, min_doc_ids


class _ShardDeduplicator:
    """Buffers one shard's fragments and finds windows that also occur in an earlier document."""

    def __init__(self, window: int, workspace: Workspace) -> None:
        self._window, self._workspace = window, workspace
        self._bytes = AppendOnlyArray(workspace, np.uint8)
        self._size = 0
        self._count = 0
        # Row layouts, in order: (offset, length, minimum doc_id), (doc_id, start, fragment ID) and
        # (fragment ID, anchor).
        self._fragments, self._stretches, self._anchors = (
            AppendOnlyArray(workspace, np.int64) for _ in range(3)
        )

    def add(self, records: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Store each distinct fragment for its earliest document and yield the duplicate spans."""
        yield records.filter(records["fragment"].is_null()).select(SPAN_SCHEMA.names)
        records = records.drop_null()
        fragments, fragment_ids, min_doc_ids = _deduplicate_fragments(records)
        is_duplicate = records["doc_id"].to_numpy() > min_doc_ids[fragment_ids]
        yield records.select(SPAN_SCHEMA.names).filter(is_duplicate)

        texts = fragments.to_arrow()
        long_anchor_selector = _build_anchoring(self._window, share=0.8)
        for chunk in arrays.iter_chunk_slices(texts, 3 * ANCHOR_CHUNK_SIZE):
            anchor_spans = long_anchor_selector.stretches(texts[chunk])
            anchor_fragment_ids = self._count + chunk.start + anchor_spans.row
            self._anchors.append(
                np.stack(
                    [anchor_fragment_ids, anchor_spans.anchor.view(np.int64)], axis=1
                )
            )
        offsets = self._size + fragments.bounds
        spans = np.stack(
            [*columns(records, "doc_id", "start"), self._count + fragment_ids], axis=1
        )
        self._bytes.append(fragments.data)
        self._fragments.append(
            np.stack([offsets[:-1], np.diff(offsets), min_doc_ids], axis=1)
        )
        self._stretches.append(spans[~is_duplicate])
        self._size, self._count = offsets[-1], self._count + len(min_doc_ids)

    def search(self) -> Iterator[pa.RecordBatch]:
        """Yield the parts of the stored spans whose windows also occur in an earlier document."""
        fragments = self._fragments.finish().reshape(-1, 3)
        text, starts = self._joined(fragments)
        is_duplicate = _find_duplicate_windows(
            text, starts, fragments[:, 2], self._window, self._workspace
        )

        spans = self._stretches.finish().reshape(-1, 3)
        for block in self._workspace.blocks(len(spans), weight=self._window):
            doc_id, start, fragment_ids = spans[block].T
            window_counts = np.maximum(
                starts[fragment_ids + 1] - starts[fragment_ids] - self._window, 0
            )
            rows = arrays.offsets_to_segment_ids(
                arrays.lengths_to_offsets(window_counts)
            )
            offsets = arrays.concat_ranges(np.zeros_like(window_counts), window_counts)
            duplicate_mask = is_duplicate[starts[fragment_ids][rows] + offsets]
            rows = rows[duplicate_mask]
            offsets = offsets[duplicate_mask]
            run_starts = np.flatnonzero(
                arrays.run_start_mask(rows, offsets - np.arange(len(offsets)))
            )
            rows, offsets, lengths = (
                rows[run_starts],
                offsets[run_starts],
                np.diff(run_starts, append=len(rows)),
            )
            yield pa.record_batch(
                [doc_id[rows], start[rows] + offsets, lengths], schema=SPAN_SCHEMA
            )

    def _joined(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate fragments for suffix sorting and return the text and their start offsets.

        Fragments with no shared long anchor cannot share a window, so they are skipped.
        """
        workspace = self._workspace
        data = self._bytes.finish()
        fragment_ids, anchors = self._anchors.finish().reshape(-1, 2).T
        slot_counts = workspace.zeros(_SLOTS_PER_ANCHOR * len(anchors), np.uint8)
        for block in workspace.blocks(len(anchors)):
            slots, counts = np.unique(
                anchors[block] % len(slot_counts), return_counts=True
            )
            slot_counts[slots] = np.minimum(slot_counts[slots] + counts, 2)
        is_candidate = workspace.zeros(len(fragments), bool)
        for block in workspace.blocks(len(anchors)):
            is_candidate[
                fragment_ids[block][slot_counts[anchors[block] % len(slot_counts)] > 1]
            ] = True

        text = AppendOnlyArray(workspace, np.uint16)
        starts = workspace.zeros(len(fragments) + 1, np.int64)
        for block in workspace.blocks(len(fragments), weight=self._window):
            (offset, length, _), candidate_mask = (
                fragments[block].T,
                is_candidate[block],
            )
            starts[1:][block] = starts[block.start] + np.cumsum(
                (length + 1) * candidate_mask
            )
            symbols = (
                data[
                    arrays.concat_ranges(offset[candidate_mask], length[candidate_mask])
                ]
                + _FIRST_BYTE
            )
            text.append(
                np.insert(symbols, np.cumsum(length[candidate_mask]), _SEPARATOR)
            )
        text.append(np.array([_END]))
        return text.finish(), starts


def _find_duplicate_windows(
    text: np.ndarray,
    starts: np.ndarray,
    fragment_doc_ids: np.ndarray,
    window: int,
    workspace: Workspace,
) -> np.ndarray:
    """Return a mask of positions whose window also occurs in a fragment of an earlier document."""
    suffix_array, lcp = build_suffix_array(text, int(_FIRST_BYTE) + 256, workspace)

    def iter_match_groups() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield group IDs, positions and doc IDs of suffixes sharing a window with a neighbour."""
        num_groups = 0
        for block in workspace.blocks(len(text)):
            matches_previous = np.append(
                lcp[block.start : block.stop + 1] >= window, False
            )
            members = np.flatnonzero(
                (matches_previous[:-1] | matches_previous[1:])[
                    : block.stop - block.start
                ]
            )
            is_group_start = ~matches_previous[members]
            positions = suffix_array[block][members]
            fragment_ids = starts.searchsorted(positions, "right") - 1
            yield num_groups + np.cumsum(is_group_start), positions, fragment_doc_ids[
                fragment_ids
            ]
            num_groups += is_group_start.sum()

    min_doc_ids = workspace.zeros(len(text) // 2 + 1, np.int64)
    min_doc_ids.fill(np.iinfo(np.int64).max)
    for group_ids, _, doc_id in iter_match_groups():
        np.minimum.at(min_doc_ids, group_ids, doc_id)
    is_duplicate = workspace.zeros(len(text), bool)
    for group_ids, positions, doc_id in iter_match_groups():
        is_duplicate[positions] = doc_id > min_doc_ids[group_ids]
    return is_duplicate


def _remove_duplicate_spans(
    docs: pa.RecordBatch,
    duplicate_spans: pa.RecordBatch,
    doc_indices: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    texts = Texts.of(docs["text"])
    removed_spans = Spans.covering(
        *get_span_offsets(duplicate_spans, doc_indices, texts.bounds, window),
        texts.bounds,
    )
    deduplicated = Texts(
        texts.data[removed_spans.outside()],
        texts.bounds - arrays.lengths_to_offsets(removed_spans.totals()),
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "spans": removed_spans.to_arrow(),
            "kept": deduplicated.to_arrow().cast(pa.binary()),
        }
    )
