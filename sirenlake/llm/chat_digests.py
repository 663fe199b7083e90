"""Round-trip checksums for verifying that chat formatting neither drops nor adds content."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlake.llm.chat import parse_turns, unescape

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)
# Single-part conversations are reduced to their `digests`; for multi-part ones it is still null.
_PARTIAL_DIGEST_SCHEMA = (
    "conv_id long, part long, text string, "
    f"loss_spans array<struct<start long, end long>>, digests struct<{_DIGEST_SCHEMA}>"
)
_ROWS_PER_BATCH = 10_000


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation in the default chat format.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Single-part conversations are hashed
    map-side, so only the text of multi-part conversations is shuffled. Their parts are hashed
    incrementally, in order, without loading the whole conversation into memory.
    """
    partial_schema, schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_PARTIAL_DIGEST_SCHEMA, _DIGEST_SCHEMA)
    )

    def to_digest_row(conversation: dict) -> dict:
        digests = dict(zip(schema.names, _compute_digests([conversation])))
        return {"conv_id": conversation["conv_id"], "digests": digests}

    def digest_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                to_digest_row(part) if part["is_whole"] else part
                for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, partial_schema)

    def digest_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _finalize_digests(group)
            for _, group in groupby(parts, lambda part: part["conv_id"])
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    partial_df = formatted_df.mapInArrow(
        digest_map_side, _PARTIAL_DIGEST_SCHEMA
    ).repartition("conv_id")
    sorted_df = partial_df.sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
    return sorted_df.mapInArrow(digest_reduce_side, _DIGEST_SCHEMA)


def _finalize_digests(parts: Iterator[dict]) -> tuple:
    first = next(parts)
    return (
        tuple(first["digests"].values())
        if first["digests"]
        else _compute_digests(chain([first], parts))
    )


def _compute_digests(
    parts: Iterable[dict],
) -> tuple[int | None, int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        conv_id = part["conv_id"]
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
