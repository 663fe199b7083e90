"""Exact edit distance threshold checks, with fast paths for similar lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.corpus import repartition_for_compute
from sirenlake.operators.frames import with_pushdown_barrier

_CHUNK_CHARS = 24
_ANCHOR_CHARS = 10
_MAX_CHUNK_CHARS = 4000

# A fixed-width encoding allows constant-time access to any character.
_FIXED_WIDTH, _CHAR_BYTES = "UTF-32", 4


def within_edits(pairs: DataFrame) -> DataFrame:
    """Filter to pairs where the edit distance between `one` and `other` is at most `allowed`."""
    is_within = is_within_edit_distance(F.col("one"), F.col("other"), F.col("allowed"))
    return (
        with_pushdown_barrier(pairs, {"is_within": is_within})
        .filter("is_within")
        .drop("is_within")
    )


def find_similar_pairs(bundles: DataFrame, pair_filter: Column) -> DataFrame:
    """Find pairs in each `bundle` whose `form`s are within the greater of their `allowed` edits.

    `pair_filter` selects candidate pairs using the aliases `one` and `other`, whose `line`s become
    `src` and `dst`. The check runs as the join condition, so rejected pairs are never materialized
    or shuffled.
    """
    max_edits = F.greatest("one.allowed", "other.allowed")
    is_match = F.when(
        pair_filter,
        is_within_edit_distance(F.col("one.form"), F.col("other.form"), max_edits),
    )
    rows = repartition_for_compute(bundles, "bundle")
    matches = (
        rows.alias("one")
        .join(rows.hint("merge").alias("other"), "bundle")
        .filter(is_match)
    )
    return matches.selectExpr("one.line AS src", "other.line AS dst")


def is_within_edit_distance(one: Column, other: Column, max_edits: Column) -> Column:
    """Return whether the edit distance between two lines is at most `max_edits`.

    Any edit script gives an upper bound, so two linear-time ones are tried first: replacing
    everything between the common prefix and suffix, and editing chunk by chunk. The quadratic
    Levenshtein computation runs only if both bounds exceed the threshold.
    """

    def check_distance(stripped: Column) -> Column:
        size = F.length(stripped[0])
        other_size = F.length(stripped[1])
        return (
            F.when(F.abs(size - other_size) > max_edits, False)
            .when(F.greatest(size, other_size) <= max_edits, True)
            .when(
                (size > 4 * _CHUNK_CHARS)
                & (_chunked_edit_distance(stripped, max_edits) <= max_edits),
                True,
            )
            .otherwise(
                F.call_function("levenshtein", stripped[0], stripped[1], max_edits) >= 0
            )
        )

    return _bind_once(_strip_common_affixes(one, other), check_distance)


def _strip_common_affixes(one: Column, other: Column) -> Column:
    """Return an array of both lines with their common prefix and suffix removed."""
    min_len = F.least(F.length(one), F.length(other))

    def strip(prefix_len: Column, suffix_len: Column) -> Column:
        stripped = [
            F.substring(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
            for line in (one, other)
        ]
        return F.array(*stripped)

    def find_suffix_and_strip(prefix_len: Column) -> Column:
        match_len = _binary_search_last(
            min_len - prefix_len, lambda size: F.endswith(one, F.right(other, size))
        )
        return _bind_once(match_len, lambda suffix_len: strip(prefix_len, suffix_len))

    return _bind_once(
        _binary_search_last(
            min_len, lambda size: F.startswith(one, F.left(other, size))
        ),
        find_suffix_and_strip,
    )


def _binary_search_last(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest integer up to `limit` satisfying `predicate`, or 0 if none."""

    def search(upper_bound: Column) -> Column:
        def step(best: Column, exponent: Column) -> Column:
            candidate = best + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                (candidate <= upper_bound) & predicate(candidate), candidate
            ).otherwise(best)

        return F.aggregate(
            F.sequence(F.log2(upper_bound + 1).cast("int"), F.lit(0)), F.lit(0), step
        )

    return F.when(predicate(F.lit(1)), _bind_once(limit, search)).otherwise(0)


def _chunked_edit_distance(lines: Column, max_edits: Column) -> Column:
    """Return an upper bound on the edit distance by summing it over aligned chunks. The first line
    is split at regular intervals, wherever its next characters also occur nearby in the second.
    """
    size = F.length(lines[0])
    other_size = F.length(lines[1])
    max_chunk_len = F.least(max_edits, F.lit(_MAX_CHUNK_CHARS))

    def make_state(pos: Column, other_pos: Column, cost: Column) -> Column:
        return F.struct(pos.alias("here"), other_pos.alias("there"), cost.alias("cost"))

    def compute_cost(encoded: Column) -> Column:
        def advance(state: Column, pos: Column, other_pos: Column) -> Column:
            one = _slice_encoded(encoded[0], state.here, pos)
            other = _slice_encoded(encoded[1], state.there, other_pos)
            replace_cost = F.greatest(pos - state.here, other_pos - state.there)
            distance = F.levenshtein(_decode_chunk(one), _decode_chunk(other))
            edits = (
                F.when(one == other, 0)
                .when(replace_cost > max_chunk_len, replace_cost)
                .otherwise(distance)
            )
            return make_state(pos, other_pos, state.cost + edits)

        def step(state: Column, pos: Column) -> Column:
            def advance_if_found(match_pos: Column) -> Column:
                return F.when(
                    match_pos > 0, advance(state, pos, state.there + match_pos - 1)
                ).otherwise(state)

            search_end = state.there + 2 * (pos - state.here + _CHUNK_CHARS)
            anchor = _decode_chunk(_slice_encoded(encoded[0], pos, pos + _ANCHOR_CHARS))
            anchor_pos = F.instr(
                _decode_chunk(_slice_encoded(encoded[1], state.there, search_end)),
                anchor,
            )
            within_budget = (state.cost <= max_edits) & (
                pos - state.here <= max_edits + _CHUNK_CHARS
            )
            return _bind_once(F.when(within_budget, anchor_pos), advance_if_found)

        positions = F.sequence(
            F.lit(_CHUNK_CHARS), size - _ANCHOR_CHARS, F.lit(_CHUNK_CHARS)
        )
        initial = make_state(F.lit(0), F.lit(0), F.lit(0))
        return F.aggregate(
            positions,
            initial,
            step,
            lambda state: advance(state, size, other_size).cost,
        )

    return _bind_once(
        F.transform(lines, lambda line: F.encode(line, _FIXED_WIDTH)), compute_cost
    )


def _slice_encoded(encoded: Column, start: Column, end: Column) -> Column:
    return F.substring(encoded, start * _CHAR_BYTES + 1, (end - start) * _CHAR_BYTES)


def _decode_chunk(chunk: Column) -> Column:
    """Decode a chunk, prepending a byte order mark so the decoder won't strip one from the data."""
    return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), chunk), _FIXED_WIDTH)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound to a lambda variable so that it is evaluated only once."""
    return F.get(F.transform(F.array(value), func), 0)
