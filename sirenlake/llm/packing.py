"""Pack tokenized documents into training sequences with little padding.

`tokenize_and_chunk` tokenizes, `pack_pieces` assigns pieces to sequences, and `build_sequences`
assembles and pads them. Only the length histogram, at most 256 counts, is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.llm.arrays import Texts, lengths_to_offsets, iter_chunks, concat_ranges
from sirenlake.llm.corpus import int_div
from sirenlake.llm.pack_plan import Pack, plan_packs
from sirenlake.llm.tokens import Encoder
from sirenlake.operators.frames import create_literal_df
from sirenlake.operators.materialize import spool
from sirenlake.operators.running import running_total

ID_TYPE = np.dtype("<u4")

_NUM_LENGTH_BUCKETS = 256
_ENCODE_BATCH_BYTES = 4 * 1024 * 1024


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, *, window: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into full windows and a remainder.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids`, encoded as little-endian unsigned
    32-bit integers. A null or empty text gives one piece containing only `end_id`. Rows are chunked
    independently, even if `doc_id` is null or duplicated. Other columns are ignored.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in iter_chunks(batches, _ENCODE_BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                ID_TYPE
            )
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            length = np.minimum(doc_tokens[row_indices] - start, window)
            pieces = Texts(
                ids.view(np.uint8), lengths_to_offsets(length) * ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": pieces.to_arrow().cast(pa.binary()),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, schema
    )


def pack_pieces(pieces: DataFrame, *, window: int, depth: int = 3) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, whose `length` must be 1 to `window`.

    For planning, lengths are rounded up in steps of 1/256 of the window; offsets stay contiguous.
    Sequence ids start at 0. Existing `sequence_id` and `offset` columns are replaced and all others
    are preserved. Duplicate pieces are each assigned a slot. Empty input gives no sequences.
    """
    bucket_width = -(-window // _NUM_LENGTH_BUCKETS)
    capacity = window // bucket_width
    pieces = pieces.drop("sequence_id", "offset")
    size = F.least(
        int_div(F.col("length") + bucket_width - 1, bucket_width), F.lit(capacity)
    )
    bucketed = pieces.select(size, F.xxhash64("*"), F.struct("*")).toDF(
        "size", "lot", "piece"
    )
    bucketed, _ = spool(bucketed)
    ranked = running_total(
        bucketed, F.lit(1), group=["size"], order=["lot"], name="rank"
    )
    plan = plan_packs(dict(bucketed.groupBy("size").count().collect()), capacity, depth)
    slot_ranges = create_literal_df(
        pieces.sparkSession,
        _iter_slot_ranges(plan),
        "size long, after long, repeats long, first_sequence long, position long",
    )
    repeat_index = F.col("rank") - F.col("after") - 1
    offset_window = Window.partitionBy("sequence_id").orderBy("position")
    return (
        ranked.join(F.broadcast(slot_ranges), "size")
        .filter((repeat_index >= 0) & (repeat_index < F.col("repeats")))
        .withColumn("sequence_id", F.col("first_sequence") + repeat_index)
        .withColumn(
            "offset", F.sum("piece.length").over(offset_window) - F.col("piece.length")
        )
        .select("piece.*", "sequence_id", "offset")
    )


def build_sequences(packed: DataFrame, *, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: its `ids` and the ordered `doc_ids` and `lengths` of its pieces.

    A sequence is padded to the window, unless its length is a power of two.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("length").alias("used")
    )
    pad_length = (
        F.when(F.bit_count("used") == 1, 0)
        .otherwise(window - F.col("used"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _iter_slot_ranges(plan: Counter[Pack]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, within a size bucket, assigned to each position of each pack."""
    assigned_counts, first_sequence = Counter(), 0
    for pack, repeats in plan.items():
        for position, size in enumerate(pack):
            yield size, assigned_counts[size], repeats, first_sequence, position
            assigned_counts[size] += repeats
        first_sequence += repeats
