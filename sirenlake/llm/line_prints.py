"""Sparse SimHash line fingerprints, split into blocks that serve as join keys.

In standard SimHash every n-gram contributes to every bit, so a few edits change every block long
enough to separate unrelated lines. Here each block is the bitwise majority of three n-grams, a very
sparse projection (Li, Hastie and Church, 2006), and each n-gram contributes to at most three blocks.
By the pigeonhole principle, lines that differ in few n-grams then share a block. A block's n-grams
are adjacent in hash order, which makes it as sensitive as a band of 3 MinHashes.

Short lines have too few n-grams for this. Their blocks are their deletion neighbourhood: every
variant obtained by deleting up to the allowed number of characters. This has no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.corpus import (
    hash_aggregate_threshold,
    int_div,
    estimate_num_partitions,
    repartition_for_compute,
)
from sirenlake.operators.frames import union_by_name
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import spool


class _FingerprintStrategy(NamedTuple):
    """Settings for lines of `shortest` to `longest` characters, and shorter lines that could match
    them. Each n-gram of size `width` is hashed with its position, bucketed into `zones`.
    """

    shortest: int
    longest: float
    width: int = 0
    zones: int = 0


# Any two very long lines share many 6-grams, so they get two strategies: 6-grams with fine position
# buckets, which are robust to typos, and 12-grams, which are robust to shifts.
_DELETION_STRATEGY = _FingerprintStrategy(1, 14)
_STRATEGIES = (
    _DELETION_STRATEGY,
    _FingerprintStrategy(15, 39, width=4, zones=2),
    _FingerprintStrategy(40, 2999, width=6, zones=2),
    _FingerprintStrategy(3000, inf, width=6, zones=32),
    _FingerprintStrategy(3000, inf, width=12, zones=2),
)
_STRATEGY_MASK = 7
_IS_SHORT_EXPR = f"view & {_STRATEGY_MASK} = {_STRATEGIES.index(_DELETION_STRATEGY)}"

BLOCKS_PER_FINGERPRINT = 10
_MIN_HASHES_PER_FINGERPRINT = 20

# A sketch is a bitmap of a view's smallest n-gram hashes.
_SKETCH_BITS = 256
_SKETCHED_MIN_HASHES = 64
_MIN_SHARED_FRACTION = 0.25
SKETCH_COLUMNS = [f"sketch{word}" for word in range(_SKETCH_BITS // 64)]

# Columns carried with each view, so that candidate pairs can be filtered in any join.
SIGNATURE_COLUMNS = ["length", *SKETCH_COLUMNS]

_VIEWS_PER_SHARD = 8000
_MAX_STRING_LENGTH = 2**31 - 1


def line_digest(normalized_line: Column) -> Column:
    """Hash a normalized line to its line ID. Adding a strategy index gives a `view` ID."""
    return F.xxhash64(normalized_line).bitwiseAND(~_STRATEGY_MASK)


def view_to_line_id(view: Column) -> Column:
    """Return a view's line ID by clearing the strategy bits."""
    return view.bitwiseAND(~_STRATEGY_MASK)


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints lines. `slack` is the maximum edit ratio and `fingerprints` the count per view."""

    slack: Fraction
    fingerprints: int

    def allowed_edits(self, length: Column) -> Column:
        """Return the maximum edit distance between a line of this length and a shorter match."""
        scaled_length = length.cast("long") * self.slack.numerator
        return int_div(scaled_length, self.slack.denominator).cast("int")

    def prints(self, lines: DataFrame) -> DataFrame:
        """Fingerprint the normalized `form` of each `line` and materialize one row per `view`, with
        its signature, `copies` and the hashes used to build its blocks (`voters`)."""
        views = lines.withColumn("length", F.length("form"))
        views = views.withColumn("way", F.explode(self._ways(F.col("length"))))
        views = views.selectExpr("line + way AS view", "copies", "length", "form")
        k = max(self.fingerprints * _MIN_HASHES_PER_FINGERPRINT, _SKETCHED_MIN_HASHES)
        num_partitions = estimate_num_partitions(
            lines, lines.select("line").count(), _VIEWS_PER_SHARD
        )
        ngram_views = _compute_bottom_k_hashes(
            views.filter(f"NOT {_IS_SHORT_EXPR}"), _hash_ngrams, k, num_partitions
        )
        short_views = repartition_for_compute(
            views.filter(_IS_SHORT_EXPR), "view"
        ).withColumn("voters", self._remains())
        empty_sketch = dict.fromkeys(SKETCH_COLUMNS, F.lit(0).cast("long"))
        return ngram_views.unionByName(
            spool(short_views.withColumns(empty_sketch).drop("form"))[0]
        )

    def blocks(
        self, views: DataFrame, pass_index: int = 0, num_passes: int = 1
    ) -> DataFrame:
        """Explode fingerprinted views into one row per `block` assigned to the given pass.

        A hash's value determines in which fingerprint, if any, it forms a block with the next two.
        """
        num_hashes = (
            f"least(size(voters), {self.fingerprints * _MIN_HASHES_PER_FINGERPRINT})"
        )
        starts_block = f"(opener & 1023) * {num_hashes} < {1024 * BLOCKS_PER_FINGERPRINT * self.fingerprints}"
        vote_exprs = [
            f"xxhash64(voters[(at + {n}) % {num_hashes}], {n}) AS vote{n}"
            for n in range(3)
        ]
        majority_expr = "(vote0 & vote1) | (vote2 & (vote0 | vote1))"
        return (
            views.selectExpr("*", "posexplode(voters) AS (at, opener)")
            .filter(
                f"(opener & 65535) % {num_passes} = {pass_index} AND ({starts_block} OR {_IS_SHORT_EXPR})"
            )
            .selectExpr("*", *vote_exprs)
            .selectExpr(
                f"IF({_IS_SHORT_EXPR}, opener, {majority_expr}) AS block",
                *views.columns,
            )
            .drop("voters")
        )

    def may_be_similar(self) -> Column:
        """Return whether views `one` and `other` pass the length and sketch filters. To reject chance
        collisions, their sketches must share a quarter of the bits beyond the expected overlap.
        """

        def count_bits(template: str) -> Column:
            return F.expr(
                " + ".join(
                    f"bit_count({template.format(name)})" for name in SKETCH_COLUMNS
                )
            )

        left_bits = count_bits("one.{}")
        right_bits = count_bits("other.{}")
        shared_bits = count_bits("one.{0} & other.{0}")
        expected_overlap = left_bits * right_bits / _SKETCH_BITS
        sketches_match = (
            shared_bits
            >= _MIN_SHARED_FRACTION * F.least(left_bits, right_bits)
            + (1 - _MIN_SHARED_FRACTION) * expected_overlap
        )
        max_edits = self.allowed_edits(F.greatest("one.length", "other.length"))
        return (
            F.abs(F.col("one.length") - F.col("other.length")) <= max_edits
        ) & sketches_match

    def _ways(self, length: Column) -> Column:
        def is_applicable(strategy: _FingerprintStrategy) -> Column:
            return length.between(
                strategy.shortest - int(strategy.shortest * self.slack),
                strategy.longest,
            )

        strategy_indices = [
            F.when(is_applicable(strategy), i).otherwise(-1)
            for i, strategy in enumerate(_STRATEGIES)
        ]
        return F.array_remove(F.array(*strategy_indices), -1)

    def _remains(self) -> Column:
        """Hash every variant in the deletion neighbourhood of `form`."""

        def generate_deletions(text: Column) -> Column:
            positions = F.sequence(F.lit(1), F.length(text) + 1)
            return F.transform(
                positions, lambda pos: F.overlay(text, F.lit(""), pos, F.lit(1))
            )

        variants = F.aggregate(
            F.array_repeat(F.lit(0), self.allowed_edits(F.col("length"))),
            F.array("form").cast("array<string>"),
            lambda acc, _: F.array_distinct(
                F.flatten(F.transform(acc, generate_deletions))
            ),
        )
        return F.transform(variants, lambda variant: F.hash(variant))


def _hash_ngrams(viewed: DataFrame) -> DataFrame:
    """Return a row per n-gram of each view's `form`, with its `hash` and 1-based byte offset `at`.

    N-grams are sliced from UTF-16 code units because indexing into UTF-8 requires a linear scan.
    """
    strategy_index = F.col("view").bitwiseAND(_STRATEGY_MASK)
    strategy_columns = {
        "width": F.lit([strategy.width for strategy in _STRATEGIES])[strategy_index],
        "zones": F.lit([strategy.zones for strategy in _STRATEGIES])[strategy_index],
    }
    padding = F.repeat(F.lit(" "), F.col("width") - 1)
    code_units = F.encode(F.concat(padding, "form", padding), "UTF-16LE")
    return (
        viewed.withColumns(strategy_columns)
        .withColumn("units", code_units)
        .selectExpr("*", "octet_length(units) - 2 * (width - 1) AS stop")
        .selectExpr("*", "zones / stop AS zones_per_byte")
        .selectExpr("*", "explode(sequence(1, stop, 2)) AS at")
        .selectExpr("*", "floor(at * zones_per_byte) AS zone")
        .selectExpr("*", "hash(substring(units, at, 2 * width), zone) AS hash")
    )


def _compute_bottom_k_hashes(
    viewed: DataFrame,
    hash_fn: Callable[[DataFrame], DataFrame],
    k: int,
    num_partitions: int,
) -> DataFrame:
    """Materialize each view's sketch and its `k` smallest distinct hashes, sorted, as `voters`.

    Only hashes below a threshold are collected. Views with too few are retried with a higher
    threshold, and finally with no threshold.
    """

    def is_below_threshold(expected_count: int) -> Column:
        return F.expr(f"(hash + {2**31}) * length < {expected_count * 2**32}")

    def select_low_hashes(views: DataFrame, expected_count: int) -> DataFrame:
        """Filter hashes by threshold, always keeping the first n-gram's row so no view is dropped."""
        is_low = is_below_threshold(expected_count)
        filtered = hash_fn(views).filter(is_low | (F.col("at") == 1))
        return filtered.withColumn("hash", F.when(is_low, F.col("hash")))

    expected_count = k * 4 // 3
    low_hashes = select_low_hashes(
        viewed.repartition(num_partitions, "view"), expected_count
    )
    with hash_aggregate_threshold(viewed.sparkSession, 2 * _VIEWS_PER_SHARD):
        bottom_k, _ = spool(
            _aggregate_min_hashes(
                low_hashes, k, F.collect_list, is_below_threshold(_SKETCHED_MIN_HASHES)
            )
        )

    completed = []
    for next_count in (4 * expected_count, _MAX_STRING_LENGTH):
        needs_retry = (F.size("voters") < k) & (F.col("length") > expected_count)
        retry_views, expected_count = (
            Lookup.of(bottom_k.filter(needs_retry).select("view")),
            next_count,
        )
        if not retry_views.count:
            break
        completed.append(bottom_k.filter(~needs_retry))
        low_hashes = select_low_hashes(
            repartition_for_compute(retry_views.join(viewed), "view"), expected_count
        )
        retried = _aggregate_min_hashes(low_hashes, k, F.collect_set, F.lit(False))
        retried = retried.selectExpr("*", "posexplode_outer(voters) AS (rank, hash)")
        bottom_k, _ = spool(
            _aggregate_min_hashes(
                retried, k, F.collect_list, F.col("rank") < _SKETCHED_MIN_HASHES
            )
        )
    return union_by_name([*completed, bottom_k])


def _aggregate_min_hashes(
    hashes: DataFrame,
    k: int,
    collect_fn: Callable[[str], Column],
    include_in_sketch: Column,
) -> DataFrame:
    def build_sketch_word(word_index: int) -> Column:
        is_in_word = include_in_sketch & F.expr(
            f"hash & {_SKETCH_BITS - 64} = {64 * word_index}"
        )
        return F.bit_or(F.when(is_in_word, F.expr("shiftleft(1L, hash)")).otherwise(0))

    min_hashes = F.slice(
        F.array_distinct(F.sort_array(collect_fn("hash"))), 1, k
    ).alias("voters")
    sketch_words = [
        build_sketch_word(i).alias(name) for i, name in enumerate(SKETCH_COLUMNS)
    ]
    return hashes.groupBy("view", "copies", "length").agg(*sketch_words, min_hashes)
