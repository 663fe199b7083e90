"""Vectorised operations on batches of text: byte views, word splitting and window hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than their input, so text is processed in chunks.
CHUNK_BYTES = 1024 * 1024
_ROW_OVERHEAD_BYTES = 128

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int, spacing: int = 1) -> np.ndarray:
    """Hash each sliding window of `width` hashes spaced `spacing` apart, using prefix doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(
            hashes[: -step * spacing] * _GOLDEN_GAMMA + hashes[step * spacing :]
        )
        covered += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. Sums of uint64 values wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about `chunk_bytes` of text."""
    ends = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    splits = [*np.flatnonzero(run_start_mask(ends // chunk_bytes)).tolist(), len(texts)]
    return map(slice, splits, splits[1:])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Iterate over the batches in chunks of about `chunk_bytes` of `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], chunk_bytes)
    )


@dataclass(frozen=True)
class Texts:
    """Texts stored in one byte buffer, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a byte view of a string or binary array, treating nulls as empty."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.bounds)

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        non_space = ~self.is_space()
        mid_word = np.zeros(len(non_space) + 1, dtype=bool)
        mid_word[1:-1] = non_space[1:] & non_space[:-1]
        mid_word[self.bounds] = False
        starts = np.flatnonzero(non_space & ~mid_word[:-1])
        ends = np.flatnonzero(non_space & ~mid_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of `data`; text `i` contains words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow binary array."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return Texts(self.data, offsets).to_arrow().take(2 * indices).cast(pa.binary())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, stable across batches."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64_view(self.data)

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
            return mix64(
                (blocks[offsets] << unused_bits)
                + remaining.view(np.uint64) * _GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_tail_blocks)
        block_offsets = concat_ranges(np.ones_like(long_words), n_tail_blocks) * 8
        tail_hashes = hash_blocks(
            self.starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
        )
        hashes[long_words] += segment_sums(
            tail_hashes, lengths_to_offsets(n_tail_blocks)
        )
        return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and segment index of every `width`-element window that fits in a segment."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint ranges, each contained in one of the segments delimited by `bounds`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def covering(
        cls, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> "Spans":
        """Merge overlapping or adjacent ranges within each segment."""
        starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
        is_start = run_start_mask(np.searchsorted(offsets, starts, "right"))
        is_start[1:] |= starts[1:] > ends[:-1]
        return cls(starts[is_start], ends[np.roll(is_start, -1)], offsets)

    def outside(self) -> np.ndarray:
        """Return a mask of the positions not covered by any range."""
        endpoints = np.stack([self.starts, self.ends], axis=1).ravel()
        lengths = np.diff(endpoints, prepend=0, append=self.bounds[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)

    def totals(self) -> np.ndarray:
        """Count the covered positions in each segment."""
        return segment_sums(
            self.ends - self.starts, np.searchsorted(self.starts, self.bounds)
        )

    def to_arrow(self) -> pa.ListArray:
        """Return each segment's ranges as structs of segment-relative `start` and `length`."""
        list_offsets = np.searchsorted(self.starts, self.bounds)
        fields = [
            self.starts - self.bounds[offsets_to_segment_ids(list_offsets)],
            self.ends - self.starts,
        ]
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields, ["start", "length"])
        )
