"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

A suffix is S-type if it sorts before the next suffix, and L-type otherwise. An S-type suffix that
follows an L-type one is leftmost S-type (LMS), stored in `valleys`. Once the LMS suffixes are sorted,
one ascending and one descending pass induce every other suffix from its successor. LMS suffixes are
sorted by giving the LMS substrings lexicographic names and recursing on the reduced text. To avoid
random writes into buckets, each pass keeps (key, position, LCP) tuples in a disk-backed priority
queue and writes sequentially (Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in
external memory", 2013). The text and the per-symbol tables are memory-mapped when they are large.
"""

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np

from sirenlake.llm.arrays import run_start_mask
from sirenlake.llm.external import DiskQueue, Workspace

# Suffix positions, and the LCP length of each suffix with the preceding entry.
Suffixes = tuple[np.ndarray, np.ndarray]

MAX_SYMBOLS = 2**30


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, workspace: Workspace
) -> Suffixes:
    """Build suffix and LCP arrays. Symbols must be below `alphabet_size` and end in a unique 0."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"A shard may hold at most {MAX_SYMBOLS} symbols")
    level = _RecursionLevel(text, alphabet_size, workspace)
    return level.induce(level.sorted_valleys(), with_prefixes=True)


def common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limit: np.ndarray | int = MAX_SYMBOLS,
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at `limit`."""
    lengths = np.zeros(len(left), dtype=np.int64)
    limit = np.broadcast_to(limit, len(left))
    active = np.flatnonzero(text[left] == text[right])
    offset = 1
    while len(active):
        lengths[active] = offset
        is_match = text[left[active] + offset] == text[right[active] + offset]
        active = active[is_match & (offset < limit[active])]
        offset = offset + 1
    return lengths


class _RecursionLevel:
    """One recursion level: a text with its suffix types and LMS positions."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, workspace: Workspace
    ) -> None:
        self.text = text
        self.alphabet = alphabet_size
        self.workspace = workspace
        self.is_small = is_s_type = workspace.zeros(len(text), bool)
        is_s_type[-1] = True
        blocks = workspace.blocks(len(text) - 1)
        for block in reversed(blocks):
            symbols = text[block]
            next_symbols = text[1:][block]
            differs = symbols != next_symbols
            run_types = np.append(
                (symbols < next_symbols)[differs], is_s_type[block.stop]
            )
            is_s_type[block] = run_types[np.cumsum(differs) - differs]
        lms_chunks = (
            np.flatnonzero(is_s_type[1:][b] > is_s_type[b]) + b.start + 1
            for b in blocks
        )
        self.valleys = workspace.collect(lms_chunks, np.int32)

    def sorted_valleys(self) -> Iterator[Suffixes]:
        """Yield the sorted LMS suffixes and their LCP lengths, one block at a time."""
        lms, workspace = self.valleys, self.workspace
        if not len(lms):
            return
        names, num_names = self._valley_names()
        if num_names < len(lms):
            reduced_sa, reduced_lcp = build_suffix_array(names, num_names, workspace)
        else:
            reduced_sa, reduced_lcp = (
                workspace.zeros(len(lms), np.int32) for _ in range(2)
            )
            for block in workspace.blocks(len(lms)):
                reduced_sa[names[block]] = np.arange(block.start, block.stop)

        yield lms[reduced_sa[:1]], np.zeros(1, np.int64)
        for block in workspace.blocks(len(lms) - 1):
            curr = reduced_sa[1:][block]
            prev = reduced_sa[block]
            name_lcp = reduced_lcp[1:][block]
            tail_starts = lms[curr + name_lcp]
            tail_lcp = common_prefix_lengths(
                self.text, tail_starts, lms[prev + name_lcp]
            )
            yield lms[curr], tail_starts - lms[curr] + tail_lcp

    def induce(self, lms_suffixes: Iterable[Suffixes], with_prefixes: bool) -> Suffixes:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        size, workspace = len(self.text), self.workspace
        ascending = _InductionPass(
            self, lms_suffixes, descending=False, with_prefixes=with_prefixes
        )
        sa = workspace.zeros(size, np.int32)
        lcp = workspace.zeros(size, np.int32)
        count = 0
        for positions, batch_lcp in ascending:
            l_type_idx = np.flatnonzero(~self.is_small[positions])
            dest = slice(count, count := count + len(l_type_idx))
            sa[dest], lcp[dest] = positions[l_type_idx], batch_lcp[l_type_idx]

        # Shift the LCPs by one: in descending order, each suffix follows its ascending successor.
        seeds = ((sa[b][::-1], lcp[1:][b][::-1]) for b in workspace.blocks(count)[::-1])
        descending = _InductionPass(
            self, seeds, descending=True, with_prefixes=with_prefixes
        )
        end = size
        for positions, batch_lcp in descending:
            start = end - len(positions)
            sa[start:end] = positions[::-1]
            lcp[start + 1 : end + 1] = batch_lcp[::-1][: size - start - 1]
            end = start
        sa[0], lcp[:2] = size - 1, 0
        return sa, lcp

    def _valley_names(self) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (rank) of each LMS substring and the distinct name count."""
        lms = self.valleys
        is_s_type = self.is_small
        workspace = self.workspace
        blocks = workspace.blocks(len(lms))
        unsorted_lms = ((lms[b], np.zeros_like(lms[b])) for b in blocks)
        sa, _ = self.induce(unsorted_lms, with_prefixes=False)
        lms_index = workspace.zeros(len(sa) // 2 + 1, np.int32)
        for block in blocks:
            lms_index[lms[block] // 2] = np.arange(block.start, block.stop)
        sa_chunks = (sa[b] for b in workspace.blocks(len(sa)))
        sorted_idx = (
            lms_index[pos[is_s_type[pos] > is_s_type[pos - 1]] // 2]
            for pos in sa_chunks
        )
        sorted_idx = workspace.collect(sorted_idx, np.int32)

        def get_substring_lengths(indices: np.ndarray) -> np.ndarray:
            return lms.take(indices + 1, mode="clip") - lms[indices] + 1

        names = workspace.zeros(len(lms), np.int32)
        max_name = 0
        for block in workspace.blocks(len(lms) - 1):
            curr = sorted_idx[1:][block]
            prev = sorted_idx[block]
            lengths = get_substring_lengths(curr)
            lcp = common_prefix_lengths(self.text, lms[curr], lms[prev], lengths)
            names[curr] = block_names = max_name + np.cumsum(
                (lcp < lengths) | (lengths != get_substring_lengths(prev))
            )
            max_name = int(block_names[-1])
        return names, max_name + 1


class _InductionPass:
    """One induction pass, yielding the seed suffixes and all suffixes they induce, in order.

    A sort key packs the suffix's first symbol, a seed flag and the rank of the inducing suffix, in
    that order. A tuple's LCP is relative to the previous tuple with the same symbol and seed flag.
    """

    def __init__(
        self,
        level: _RecursionLevel,
        seeds: Iterable[Suffixes],
        descending: bool,
        with_prefixes: bool,
    ) -> None:
        self._level = level
        self._descending = descending
        self._with_prefixes = with_prefixes
        self._rank_bits = len(level.text).bit_length()
        self._queue = DiskQueue(3, 8 * isqrt(len(level.text)), level.workspace)
        self._placed = 0
        self._previous = np.array([[-1, 0, 0]])
        # Range-minimum state: the rank of each symbol's last push and the minimum LCP since any rank.
        self._last_push = level.workspace.zeros(level.alphabet, np.int32)
        self._minima_ranks = np.empty(0, np.int64)
        self._minima = np.empty(0, np.int64)

        count = 0
        for positions, lcp in seeds:
            ranks = np.arange(count, count := count + len(positions))
            keys = (2 * self._symbols(positions) + 1) << self._rank_bits | ranks
            rows = np.stack([keys, positions, lcp], axis=1)
            self._queue.push(rows.take(keys.argsort(kind="stable"), axis=0))

    def __iter__(self) -> Iterator[Suffixes]:
        lookahead = 1
        while len(rows := self._queue.peek(lookahead)):
            prev_positions = rows[:, 1] - 1
            can_induce = (self._level.is_small[prev_positions] == self._descending) & (
                prev_positions >= 0
            )
            source_idx = can_induce.nonzero()[0]
            keys = (
                self._symbols(prev_positions[source_idx]) << (self._rank_bits + 1)
                | source_idx + self._placed
            )

            # End the batch where a newly induced tuple would sort before the next queued tuple.
            batch_end = rows[:, 0].searchsorted(keys.min()) if len(keys) else len(rows)
            rows = rows[:batch_end]
            keys = np.sort(keys[: source_idx.searchsorted(batch_end)])
            self._queue.pop(len(rows))
            source_idx = (keys & (1 << self._rank_bits) - 1) - self._placed

            induced = np.zeros((len(keys), 3), np.int64)
            induced[:, 0], induced[:, 1], lcp = (
                keys,
                prev_positions[source_idx],
                rows[:, 2],
            )
            if self._with_prefixes:
                lcp = self._prefixes_in_order(rows)
                symbols = keys >> (self._rank_bits + 1)
                induced[:, 2] = self._least_between(symbols, source_idx, lcp) + 1
            self._queue.push(induced)
            self._placed += len(rows)
            lookahead = max(2 * len(rows), lookahead // 2) + 64
            yield rows[:, 1], lcp

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._level.text[positions].astype(np.int64)
        return self._level.alphabet - 1 - symbols if self._descending else symbols

    def _prefixes_in_order(self, rows: np.ndarray) -> np.ndarray:
        """Return the LCP length of each popped suffix with the one popped before it."""
        prev_rows, self._previous = (
            np.concatenate([self._previous, rows[:-1]]),
            rows[-1:],
        )
        key_diff = (rows[:, 0] ^ prev_rows[:, 0]) >> self._rank_bits
        lcp = np.where(key_diff, 0, rows[:, 2])
        if len(boundaries := (key_diff == 1).nonzero()[0]):
            lcp[boundaries] = common_prefix_lengths(
                self._level.text, rows[boundaries, 1], prev_rows[boundaries, 1]
            )
        return lcp

    def _least_between(
        self, symbols: np.ndarray, source_idx: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return each inducing suffix's LCP with the previous one that induced the same symbol."""
        range_min = np.minimum.reduceat(
            np.append(lcp, 0), np.append(0, source_idx + 1)
        )[:-1]
        run_starts = run_start_mask(symbols).nonzero()[0]
        minima_idx = self._minima_ranks.searchsorted(
            self._last_push[symbols[run_starts]], "right"
        )
        prev_batches_min = np.append(self._minima, MAX_SYMBOLS)[minima_idx]
        batch_min = np.minimum.accumulate(lcp)[source_idx[run_starts]]
        range_min[run_starts] = np.minimum(prev_batches_min, batch_min)
        self._last_push[symbols] = source_idx + self._placed

        reverse_min = np.minimum.accumulate(lcp[::-1])
        new_min_idx = run_start_mask(reverse_min).nonzero()[0][::-1]
        keep_mask = self._minima < reverse_min[-1]
        ranks = self._placed + len(lcp) - 1 - new_min_idx
        self._minima_ranks = np.concatenate([self._minima_ranks[keep_mask], ranks])
        self._minima = np.concatenate(
            [self._minima[keep_mask], reverse_min[new_min_idx]]
        )
        return range_min
