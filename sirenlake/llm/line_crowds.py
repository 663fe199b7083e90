"""Select candidate lines to compare: first against a leader, then across connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.corpus import repartition_for_compute
from sirenlake.llm.groups import with_component
from sirenlake.llm.line_blocks import pair_columns
from sirenlake.llm.line_prints import SIGNATURE_COLUMNS, Fingerprinter, view_to_line_id
from sirenlake.operators.frames import count_by, union_by_name
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import spool

_LINES_PER_SLICE = 4096
_LINES_PER_BUNDLE_SIDE = 64

# Maximum earlier blocks tracked per view. Pairs that share only untracked ones are verified again.
_MAX_TRACKED_BLOCKS = 8


def select_leader_pairs(
    pairs: DataFrame, oversized_members: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    """Select the candidate pairs (`src`, `dst`, `length`) that resolve most groups: each line with
    its lowest-ID candidate, and with the most frequent line in each of its oversized blocks.
    """
    first_candidate = F.min(F.struct("src", "length")).alias("first")
    first_pairs = (
        pairs.groupBy("dst")
        .agg(first_candidate)
        .select("first.src", "dst", "first.length")
    )
    member_struct = F.struct("copies", "view", *SIGNATURE_COLUMNS)
    members = oversized_members.withColumn("one", member_struct).selectExpr(
        "explode(blocks) AS block", "one"
    )
    leaders = Lookup.of(members.groupBy("block").agg(F.max("one").alias("other")))
    leader_pairs = (
        leaders.join(members)
        .filter(fingerprinter.may_be_similar())
        .select(pair_columns())
    )
    return first_pairs.union(leader_pairs.filter("src <> dst")).distinct()


def build_unresolved_bundles(
    pairs: DataFrame,
    oversized_members: DataFrame,
    groups: Lookup,
    fingerprinter: Fingerprinter,
) -> DataFrame:
    """Bundle all candidate pairs, explicit or in oversized blocks, that span different groups.

    Dissimilar lines that share a passage produce many pairs from few texts, so pairs are batched
    into bundles of bounded size. A `bundle` has one row per required `line`, with an upper bound
    on its `length`. `is_unresolved_pair` selects which pairs of its rows to verify.
    """
    explicit = with_component(
        with_component(pairs, groups, "src", "one"), groups, "dst", "other"
    )
    endpoints_expr = "inline(array((src AS line, dst AS partner), (dst AS line, bigint(NULL) AS partner)))"
    explicit = (
        explicit.filter("one <> other")
        .selectExpr("block AS bundle", "length", endpoints_expr)
        .groupBy("bundle", "line")
        .agg(
            F.max("length").alias("length"), F.collect_list("partner").alias("partners")
        )
    )
    members, _ = spool(
        _find_unresolved_members(oversized_members, groups, fingerprinter)
    )
    tiled = _assign_tiles(members, min(_LINES_PER_BUNDLE_SIDE, _LINES_PER_SLICE))
    return union_by_name(
        [explicit, tiled.drop("block").withColumnRenamed("tile", "bundle")]
    )


def is_unresolved_pair(fingerprinter: Fingerprinter) -> Column:
    """Return whether bundle rows `one` and `other` need verification, in one direction only."""
    is_canonical_order = F.expr(
        "one.own < other.own OR one.own = one.facing AND one.group < other.group"
    )
    is_explicit_pair = F.array_contains("one.partners", F.col("other.line"))
    return F.coalesce(
        is_explicit_pair, is_canonical_order & _is_pending_pair(fingerprinter)
    )


def _is_pending_pair(fingerprinter: Fingerprinter) -> Column:
    """Match cross-group candidates in an oversized block, unless an earlier block handles them."""
    shares_earlier_block = F.arrays_overlap("one.earlier", "other.earlier")
    return (
        F.expr("one.group <> other.group")
        & fingerprinter.may_be_similar()
        & ~shares_earlier_block
    )


def _find_unresolved_members(
    oversized_members: DataFrame, groups: Lookup, fingerprinter: Fingerprinter
) -> DataFrame:
    """Return the members of each oversized `block` whose text is needed for a pending pair in it."""
    lines = with_component(
        oversized_members.withColumn("line", view_to_line_id(F.col("view"))),
        groups,
        "line",
        "group",
    )
    members = lines.selectExpr("*", "posexplode(blocks) AS (rank, block)").selectExpr(
        *("block", "line", "group", *SIGNATURE_COLUMNS),
        f"slice(blocks, 1, least(rank, {_MAX_TRACKED_BLOCKS})) AS earlier",
    )
    tiled = _assign_tiles(members, _LINES_PER_SLICE)
    left = repartition_for_compute(tiled, "tile", "facing")
    right = repartition_for_compute(tiled, "tile", "own")
    join_condition = F.expr(
        "one.tile = other.tile AND one.facing = other.own"
    ) & _is_pending_pair(fingerprinter)
    unresolved = left.alias("one").join(
        right.hint("merge").alias("other"), join_condition, "left_semi"
    )
    return unresolved.select(*members.columns).distinct()


def _assign_tiles(members: DataFrame, slice_size: int) -> DataFrame:
    """Replicate each member once per `tile` it belongs to.

    Blocks are split into slices, and a tile pairs a member's `own` slice with a `facing` slice. The
    largest group's slices are never paired with each other, so variants of one line yield no pairs.
    """
    block_sizes = Lookup.of(
        count_by(members, "block", "group", name="size")
        .groupBy("block")
        .agg(
            F.max(F.struct("size", "group")).alias("largest"),
            F.sum("size").alias("size"),
        )
        .filter("size > largest.size")
        .selectExpr("*", f"ceil((size - largest.size) / {slice_size}) AS asking")
        .selectExpr("*", f"ceil(largest.size / {slice_size}) AS settled")
    )
    in_largest_group = "group = largest.group"
    line_hash = "xxhash64(line)"
    sliced = block_sizes.join(members).selectExpr(
        "*",
        f"IF({in_largest_group}, asking + pmod({line_hash}, settled), pmod({line_hash}, asking)) AS own",
        f"explode(sequence(0, IF({in_largest_group}, asking, asking + settled) - 1)) AS facing",
    )
    tile_expr = "xxhash64(block, least(own, facing), greatest(own, facing)) AS tile"
    return sliced.selectExpr(tile_expr, "own", "facing", *members.columns)
