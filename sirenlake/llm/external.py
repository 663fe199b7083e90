"""Arrays and a priority queue that spill to local disk when they exceed their memory limit.

Spill files are anonymous temporary files in Spark's local directory. They are deleted when the task
ends and are never read by other tasks, so losing an executor costs only a retry.
"""

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import IO

import numpy as np
from numpy.typing import DTypeLike

_FENCE_SPACING = 64
_HEAD_OVERGROWTH = 4


@dataclass(frozen=True)
class Workspace:
    """Memory limit per array or queue (`resident_bytes`) and items per scan batch (`block`)."""

    resident_bytes: int = 128 * 1024 * 1024
    block: int = 1 << 17

    def blocks(self, size: int, weight: int = 1) -> list[slice]:
        """Return consecutive slices covering `size` items that each expand to `weight` items."""
        step = -(-self.block // weight)
        return [slice(start, min(start + step, size)) for start in range(0, size, step)]

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory limit."""
        size_bytes = size * np.dtype(dtype).itemsize
        if size_bytes <= self.resident_bytes:
            return np.zeros(size, dtype)
        with _scratch_file() as file:
            file.truncate(size_bytes)
            return _mmap_array(file, dtype)

    def collect(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Concatenate the chunks into one flat array."""
        builder = AppendOnlyArray(self, dtype)
        for chunk in chunks:
            builder.append(chunk)
        return builder.finish()


class AppendOnlyArray:
    """An array built incrementally when its final length is not known in advance."""

    def __init__(self, workspace: Workspace, dtype: DTypeLike) -> None:
        self._limit = workspace.resident_bytes
        self._dtype = dtype
        self._buffer, self._file = bytearray(), None

    def append(self, chunk: np.ndarray) -> None:
        """Append the values of `chunk`."""
        self._buffer += chunk.astype(self._dtype, copy=False).tobytes()
        if len(self._buffer) > self._limit:
            self._file = self._file or _scratch_file()
            self._file.write(self._buffer)
            self._buffer = bytearray()

    def finish(self) -> np.ndarray:
        """Return all appended values as a flat array."""
        if self._file is None:
            return np.frombuffer(self._buffer, self._dtype)
        with self._file as file:
            file.write(self._buffer)
            return _mmap_array(file, self._dtype)


class DiskQueue:
    """A priority queue of tuples of 64-bit integers, pushed and popped in bulk.

    Each tuple is a row whose first value is a unique key. A sorted head buffer holds roughly the
    smallest `head_size` rows. The rest are stored in sorted runs, which are merged and spilled to
    disk when they reach the memory limit, and are only read sequentially (Sanders, "Fast priority
    queues for cached memory", 2000). Fence keys sampled from the runs determine how far to read.
    """

    def __init__(self, width: int, head_size: int, workspace: Workspace) -> None:
        self._workspace = workspace
        self._head_size = head_size
        self._head = np.empty((0, width), np.int64)
        self._head_limit = -1
        self._unsorted: list[np.ndarray] = []
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []
        self._fences = np.empty(0, np.int64)
        self._held_bytes = 0

    def push(self, rows: np.ndarray) -> None:
        """Add tuples, which must be sorted by key."""
        split = rows[:, 0].searchsorted(self._head_limit, "right")
        if split:
            self._head = _merge_runs([self._head, rows[:split]])
        if len(self._head) > _HEAD_OVERGROWTH * self._head_size:
            self._head, overflow = np.split(self._head, [self._head_size])
            self._head_limit = self._head[-1, 0]
            self._set_aside(overflow)
        if split < len(rows):
            self._set_aside(rows[split:])

    def peek(self, count: int) -> np.ndarray:
        """Return up to `count` of the smallest tuples in order; none only if the queue is empty."""
        while not len(self._head) and (
            self._unsorted or self._in_memory or self._on_disk
        ):
            self._refill()
        return self._head[:count]

    def pop(self, count: int) -> None:
        """Remove the first `count` tuples returned by the preceding `peek`."""
        self._head = self._head[count:]

    def _set_aside(self, rows: np.ndarray) -> None:
        self._unsorted.append(rows)
        self._held_bytes += rows.nbytes
        if self._held_bytes > self._workspace.resident_bytes:
            self._spill()

    def _close_run(self) -> None:
        if self._unsorted:
            run, self._unsorted = _merge_runs(self._unsorted), []
            self._in_memory.append(run)
            fences = run[::-_FENCE_SPACING, 0][::-1]
            self._fences = np.sort(
                np.concatenate([self._fences, fences]), kind="stable"
            )

    def _spill(self) -> None:
        self._close_run()
        run = _merge_runs([self._head[:0], *self._in_memory])
        self._in_memory, self._held_bytes = [run], run.nbytes
        if 2 * run.nbytes > self._workspace.resident_bytes:
            with _scratch_file() as file:
                file.write(run.data)
                self._on_disk.append(_mmap_array(file, np.int64).reshape(run.shape))
            self._in_memory, self._held_bytes = [], 0

    def _refill(self) -> None:
        self._close_run()
        consumed, self._fences = np.split(
            self._fences, [self._head_size // _FENCE_SPACING + 1]
        )
        self._head_limit = consumed[-1]
        self._head = _merge_runs(
            [*self._fronts(self._in_memory), *self._fronts(self._on_disk)]
        )

    def _fronts(self, runs: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Remove and return each run's tuples up to the head limit, dropping exhausted runs."""
        splits = [
            (run, run[:, 0].searchsorted(self._head_limit, "right")) for run in runs
        ]
        runs[:] = [run[split:] for run, split in splits if split < len(run)]
        return (run[:split] for run, split in splits if split)


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(runs)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)


def _scratch_file() -> IO[bytes]:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def _mmap_array(file: IO[bytes], dtype: DTypeLike) -> np.ndarray:
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)
