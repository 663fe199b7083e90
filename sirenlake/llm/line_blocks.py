"""Blocking for line deduplication: generate candidate pairs for edit distance verification.

Block collisions between unrelated lines increase as a corpus grows. Each view's sketch is therefore
included in the self-join on block keys, so the join filters out chance collisions before output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.corpus import estimate_num_partitions
from sirenlake.llm.line_prints import (
    BLOCKS_PER_FINGERPRINT,
    Fingerprinter,
    view_to_line_id,
)
from sirenlake.operators.frames import count_by, union_by_name
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import spool

BLOCKS_PER_SHARD = 500_000

_MIN_BLOCKS_PER_PASS = 3_000_000
_MAX_PASSES = 16

# A block is oversized if at least this many of its views are sampled. This only selects the strategy
# for comparing its views; the probability of missing a block of 400 views is below 1e-6.
_CROWD = 4
_VIEWS_PER_COUNTED = 16


def generate_candidates(
    normalized_lines: DataFrame, fingerprinter: Fingerprinter
) -> tuple[DataFrame, DataFrame]:
    """Generate candidates from lines (`line`, `form`, `copies`), with output linear in line count.

    Returns the distinct candidate pairs (`src`, `dst`, `length`, first `block`) from small blocks,
    and each `view` in an oversized block, with its signature and sorted oversized `blocks`.
    Blocks are processed in multiple passes to bound shuffle disk usage.
    """
    fingerprints = fingerprinter.prints(normalized_lines)
    num_blocks = (
        fingerprints.count() * fingerprinter.fingerprints * BLOCKS_PER_FINGERPRINT
    )
    num_passes = min(num_blocks // _MIN_BLOCKS_PER_PASS + 1, _MAX_PASSES)
    num_partitions = estimate_num_partitions(
        fingerprints, num_blocks // num_passes, BLOCKS_PER_SHARD
    )
    oversized = _find_oversized_blocks(fingerprinter.blocks(fingerprints))

    def run_pass(pass_index: int) -> DataFrame:
        block_pairs = _pair_within_blocks(
            fingerprinter.blocks(fingerprints.drop("copies"), pass_index, num_passes),
            oversized,
            num_partitions,
        )
        return spool(
            block_pairs.filter(fingerprinter.may_be_similar()).select(
                *pair_columns(), "block"
            )
        )[0]

    candidates = union_by_name(map(run_pass, range(num_passes))).filter("src <> dst")
    pairs = candidates.groupBy("src", "dst", "length").agg(
        F.min("block").alias("block")
    )
    return pairs, _get_oversized_block_members(
        fingerprinter.blocks(fingerprints), oversized
    )


def pair_columns() -> list[Column]:
    """Return the line IDs of views `one` and `other` as `src` and `dst`, and the greater `length`."""
    line_ids = view_to_line_id(F.col("one.view")), view_to_line_id(F.col("other.view"))
    length = F.greatest("one.length", "other.length")
    return [
        F.least(*line_ids).alias("src"),
        F.greatest(*line_ids).alias("dst"),
        length.alias("length"),
    ]


def _find_oversized_blocks(blocks: DataFrame) -> Lookup:
    """Return each `block` too large for an all-pairs join, with its sampled view count, `counted`."""
    sampled = blocks.filter(F.pmod(F.xxhash64("view"), F.lit(_VIEWS_PER_COUNTED)) == 0)
    return Lookup.of(
        count_by(sampled, "block", name="counted").filter(F.col("counted") >= _CROWD)
    )


def _get_oversized_block_members(blocks: DataFrame, oversized: Lookup) -> DataFrame:
    """Collect the oversized `blocks` of each member view. No task receives an entire block."""
    members = oversized.join(blocks).groupBy(*blocks.drop("block").columns)
    return members.agg(F.sort_array(F.collect_set("block")).alias("blocks"))


def _pair_within_blocks(
    blocks: DataFrame, oversized: Lookup, num_partitions: int
) -> DataFrame:
    """Self-join on `block` to pair views as `one` and `other`, excluding oversized blocks."""
    small_blocks = (
        oversized.join(blocks, "left").filter("counted IS NULL").drop("counted")
    )
    small_blocks = small_blocks.repartition(num_partitions, "block")
    pairs = small_blocks.alias("one").join(
        small_blocks.hint("shuffle_hash").alias("other"), "block"
    )
    return pairs.filter("one.view < other.view")
