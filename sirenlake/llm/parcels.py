"""Shuffle many small records as a few compressed blocks.

Spark's per-row overhead exceeds the size of a record of about a dozen bytes. Each task therefore
serializes all its records for a `shard` into one row, which the receiver reads as Arrow columns.

With very many shards, each block would hold only one or two records. In that case the shuffle runs
in multiple stages with bounded fan-out: records are first partitioned by a wide shard range, merged
with those from other tasks, and then repartitioned into progressively narrower ranges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sirenlake.llm.arrays import run_start_mask

SHUFFLE_BLOCK_SCHEMA = "shard long, parcel binary"

FAN_OUT = 256

_SHARD_FIELD = pa.field("_shard", pa.int32())
_RELAY_BUFFER_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to `count` shards, splitting each batch into at most `fan_out` blocks."""

    count: int
    fan_out: int = FAN_OUT

    def send(self, records: pa.RecordBatch, shards: np.ndarray) -> pa.RecordBatch:
        """Serialize the records into blocks for the first shuffle stage."""
        return _partition_by_shard_range(records, shards, self._widths()[0])

    def delivered(self, blocks: DataFrame, schema: pa.Schema) -> GroupedData:
        """Apply any intermediate shuffle stages and group the blocks by destination `shard`."""
        widths = self._widths()
        for width, next_width in zip(widths, widths[1:]):
            blocks = _relay_blocks(blocks, schema, width, next_width)
        return blocks.groupBy("shard")

    def _widths(self) -> list[int]:
        """Return the number of shards covered by a block at each stage, ending with 1."""
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def _partition_by_shard_range(
    records: pa.RecordBatch, shards: np.ndarray, width: int
) -> pa.RecordBatch:
    if width > 1:
        records = records.append_column(
            _SHARD_FIELD, pa.array(shards, _SHARD_FIELD.type)
        )
    return _partition_by_shard(records, shards // width)


def _relay_blocks(
    blocks: DataFrame, schema: pa.Schema, width: int, next_width: int
) -> DataFrame:
    """Merge each shard range's blocks in `width` salted groups and split into narrower ranges."""

    def repartition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in deserialize_in_chunks(
            batches, schema.append(_SHARD_FIELD), _RELAY_BUFFER_BYTES
        ):
            yield _partition_by_shard_range(
                chunk.select(schema.names),
                chunk[_SHARD_FIELD.name].to_numpy(),
                next_width,
            )

    # Salt by partition id, not by content, because a retried task may batch records differently.
    salted = blocks.withColumn("relay", F.spark_partition_id() % width)
    return salted.groupBy("shard", "relay").applyInArrow(
        repartition_blocks, SHUFFLE_BLOCK_SCHEMA
    )


def _partition_by_shard(records: pa.RecordBatch, shards: np.ndarray) -> pa.RecordBatch:
    """Return one compressed block per non-empty shard, preserving record order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    records, shards = records.take(order), shards[order].astype(np.int64)
    offsets = [*np.flatnonzero(run_start_mask(shards)).tolist(), len(shards)]
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        compress(records[start:end].serialize())
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {"shard": shards[offsets[:-1]], "parcel": pa.array(blocks, pa.binary())}
    )


def deserialize_in_chunks(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, chunk_bytes: float
) -> Iterator[pa.RecordBatch]:
    """Deserialize blocks into chunks of about `chunk_bytes`. The last chunk may be empty."""
    decompress = zstandard.ZstdDecompressor().decompress
    empty_batch = pa.RecordBatch.from_pylist([], schema)
    buffer, buffered_bytes = [empty_batch], 0
    for batch in batches:
        for payload in map(decompress, batch["parcel"].to_pylist()):
            buffer.append(pa.ipc.read_record_batch(payload, schema))
            buffered_bytes += len(payload)
            if buffered_bytes >= chunk_bytes:
                chunk = pa.concat_batches(buffer)
                buffer = [empty_batch]
                buffered_bytes = 0
                yield chunk
    chunk, buffer = pa.concat_batches(buffer), []
    yield chunk


def deserialize_blocks(blocks: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    """Deserialize all blocks into a single record batch."""
    return next(deserialize_in_chunks(blocks.to_batches(), schema, np.inf))


def columns(records: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named numeric columns as NumPy arrays."""
    return [records[name].to_numpy(zero_copy_only=False) for name in names]
