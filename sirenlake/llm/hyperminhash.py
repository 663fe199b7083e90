"""Word shingle sets and their HyperMinHash sketches.

A sketch splits the hash range into 256 buckets and stores each bucket's minimum hash in a 16-bit
register: the leading-zero count and the 10 bits after the first set bit (Yu and Weber,
"HyperMinHash: MinHash in LogLog space", 2017). An empty bucket is stored as 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sirenlake.llm import arrays

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_EXACT_FLOAT_BITS = 53

# Register collision probability for two unrelated sets of equal size, scaled by 2^mantissa.
# It is the integral of the minimum's squared density times the width of a register's range.
_COLLISION_RATE = 1 / (8 * np.log(2))


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes per text. Text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased word shingles. Fewer than `width` words form a single shingle."""
        words = arrays.Texts.of(texts).ascii_lower().words()
        word_counts = np.diff(words.bounds)
        pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
        starts, text_ids = arrays.window_starts(
            arrays.lengths_to_offsets(word_counts + pad_counts), width
        )
        hashes = arrays.window_hashes(padded, width)[starts]
        boundary_ids = np.arange(len(texts) + 1)
        for text_hashes in np.split(hashes, np.searchsorted(text_ids, boundary_ids)):
            text_hashes.sort()
        distinct_mask = arrays.run_start_mask(text_ids, hashes)
        return cls(
            hashes[distinct_mask],
            np.searchsorted(text_ids[distinct_mask], boundary_ids),
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set, as two columns. Equal sets have equal digests."""
        halves = self.hashes, arrays.mix64(self.hashes)
        return np.stack(
            [arrays.segment_sums(half, self.bounds) for half in halves], axis=1
        )

    def sketches(self) -> np.ndarray:
        """Return the HyperMinHash sketches, with one row of registers per set."""
        text_ids = arrays.offsets_to_segment_ids(self.bounds)
        buckets = self.hashes >> (64 - BUCKET_BITS)
        is_bucket_min = arrays.run_start_mask(text_ids, buckets)
        remaining_bits = (
            self.hashes[is_bucket_min] << BUCKET_BITS >> (64 - _EXACT_FLOAT_BITS)
        )
        fraction, bit_length = np.frexp((remaining_bits | 1).astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.zeros((len(self.bounds) - 1, BUCKETS), dtype=np.uint16)
        leading_zeros = _EXACT_FLOAT_BITS - bit_length
        packed = (leading_zeros + 1) << MANTISSA_BITS | mantissa
        registers[text_ids[is_bucket_min], buckets[is_bucket_min]] = packed
        return registers


def choose_rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest band size whose miss rate at `threshold` is at most `max_miss_rate`."""
    valid_sizes = [
        r for r in range(1, 33) if (1 - threshold**r) ** (BUCKETS // r) <= max_miss_rate
    ]
    return max(valid_sizes, default=1)


def band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` registers. The sketched sets must be non-empty.

    Each empty bucket copies the first non-empty bucket in its own fixed random probe order, so small
    sets collide in a band as often as large ones (Shrivastava, "Optimal densification", 2017).
    """
    buckets = np.tile(np.arange(BUCKETS), (BUCKETS, 1))
    probe_orders = np.random.default_rng(0).permuted(buckets, axis=1)
    tagged = registers | np.arange(BUCKETS, dtype=np.uint64) << 16
    sketch_idx, bucket_idx = np.nonzero(registers == 0)
    for probes in probe_orders.T:
        if not len(sketch_idx):
            break
        probe_idx = probes[bucket_idx]
        filled = registers[sketch_idx, probe_idx] > 0
        tagged[sketch_idx[filled], bucket_idx[filled]] = tagged[
            sketch_idx[filled], probe_idx[filled]
        ]
        sketch_idx = sketch_idx[~filled]
        bucket_idx = bucket_idx[~filled]

    num_bands = BUCKETS // rows_per_band
    keys = arrays.mix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = arrays.mix64(
            keys + tagged[:, row : num_bands * rows_per_band : rows_per_band]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, other_sketches: np.ndarray, size: int, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate against each other sketch and the number of buckets it uses.

    Short registers can also match by chance. The expected number of such collisions, which is
    highest for sets of equal size, is subtracted from the match count.
    """
    filled = sketch > 0
    others_filled = other_sketches > 0
    matches = np.count_nonzero((other_sketches == sketch) & filled, axis=1)
    filled_in_both = np.count_nonzero(others_filled & filled, axis=1)
    filled_in_either = np.count_nonzero(others_filled | filled, axis=1)
    size_balance = (
        4 * (size / (size + other_sizes)) * (other_sizes / (size + other_sizes))
    )
    expected_collisions = (
        filled_in_both * size_balance * _COLLISION_RATE / (1 << MANTISSA_BITS)
    )
    return (matches - expected_collisions) / filled_in_either, filled_in_either
