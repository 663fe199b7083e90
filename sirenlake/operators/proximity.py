"""Exact spatio-temporal range join over a search radius and a lookback window.

Events are bucketed into space-time boxes, and each probe is joined to the few boxes that intersect
its search range. In a sparse box, the probe is compared with each event. Dense boxes are never
joined event by event: a fully contained box contributes its summary, and a partially overlapping
box is split into sub-boxes. A hot address therefore costs a few summary rows per probe rather than
one row per pair, and no event is missed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.functions.geo import farthest_gap, nearest_gap, squared_length
from sirenlake.functions.times import to_micros, floor_div_interval
from sirenlake.operators.frames import union_by_name
from sirenlake.operators.materialize import (
    as_lookup,
    as_lookup_with_count,
    materialize,
    spool,
)

DENSE_BOX_THRESHOLD = 64
BOX_KEY = ["_row", "_col", "_slot"]

_AXES = ("_y", "_x", "_t")
_PARTS_PER_SIDE = 4
# Pad the radius when looking up boxes so that rounding errors never exclude an event.
_MARGIN_FACTOR = 1.001

Summarize = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class SearchRange:
    """The search radius and lookback window of a probe. All bounds are inclusive."""

    squared_degrees: float
    look_back: timedelta

    @property
    def radius(self) -> float:
        """The search radius in degrees."""
        return self.squared_degrees**0.5

    def with_home_box(self, events: DataFrame, time_col: str) -> DataFrame:
        """Add the `BOX_KEY` columns of the box that contains each event."""
        slot = floor_div_interval(F.unix_micros(time_col), self.look_back)
        box_indices = (
            self._band(F.col("latitude")),
            self._band(F.col("longitude")),
            slot,
        )
        return events.withColumns(dict(zip(BOX_KEY, box_indices, strict=True)))

    def with_touched_boxes(self, probes: DataFrame, time_col: str) -> DataFrame:
        """Explode each probe into one row per box its range intersects, keyed by `BOX_KEY`."""
        margin = self.radius * _MARGIN_FACTOR
        slot = floor_div_interval(F.unix_micros(time_col), self.look_back)
        ranges = [
            (self._band(F.col(axis) - margin), self._band(F.col(axis) + margin))
            for axis in ("latitude", "longitude")
        ]
        for name, (first, last) in zip(
            BOX_KEY, [*ranges, (slot - 1, slot)], strict=True
        ):
            probes = probes.withColumn(name, F.explode(F.sequence(first, last)))
        return probes

    def _band(self, degrees: Column) -> Column:
        return F.floor(degrees / (4 * self.radius))


def join_events_in_range(
    probes: DataFrame,
    events: DataFrame,
    search_range: SearchRange,
    summarize: Summarize,
    *,
    same: Sequence[str] = (),
    strictly_earlier: bool = False,
    crowd: int = DENSE_BOX_THRESHOLD,
) -> DataFrame:
    """Join each probe to event or summary rows that cover every event in its range exactly once.

    Args:
        probes: Rows with `latitude`, `longitude`, `time`, the `same` columns and any others.
        events: Rows with `latitude`, `longitude`, `time` and the `same` columns. All remaining
            columns form the payload.
        search_range: The maximum distance and lookback from a probe to a matching event.
        summarize: Given events and grouping columns, reduces each group to a bounded number of
            rows with those columns and the payload, such as summed weights or the latest time.
        same: Additional equi-join keys between probes and events.
        strictly_earlier: Whether to exclude events with the same timestamp as the probe.
        crowd: The maximum number of events in a box for them to be compared individually.

    Returns:
        The probe columns with the payload of an event or a summary, ready to be aggregated per
        probe. Probes with no events in range are dropped.
    """
    payload_cols = [name for name in events.columns if name not in probes.columns]
    output_cols = [*probes.columns, *payload_cols]
    predicates = _RangePredicates(search_range, strictly_earlier)
    box_key = [*same, *BOX_KEY]

    probes = search_range.with_touched_boxes(probes, "time")
    events = materialize(
        search_range.with_home_box(events, "time")
        .selectExpr(
            *box_key,
            *payload_cols,
            "latitude AS _y",
            "longitude AS _x",
            "unix_micros(time) AS _t",
        )
        .dropna(subset=_AXES)
    )
    boxes = _compute_box_bounds(events, box_key)
    matches = []
    while True:
        dense_boxes, dense_box_count = as_lookup_with_count(
            boxes.filter(F.col("_events") > crowd)
        )
        sparse_probes, sparse_events = (
            df.join(dense_boxes, box_key, "left_anti") if dense_box_count else df
            for df in (probes, events)
        )
        matches.append(
            sparse_probes.join(sparse_events, box_key)
            .filter(predicates.holds_event())
            .select(*output_cols)
        )
        if not dense_box_count:
            return union_by_name(matches)

        overlaps = materialize(
            probes.join(dense_boxes, box_key)
            .filter(predicates.touches_box())
            .select(*probes.columns, *predicates.cuts_box())
        )
        full_overlaps = overlaps.filter("NOT (_cuts_space OR _cuts_time)")
        matches.append(
            full_overlaps.join(as_lookup(summarize(events, box_key)), box_key).select(
                *output_cols
            )
        )

        partial_overlaps = overlaps.filter("_cuts_space OR _cuts_time")
        sub_box_key = [*box_key, f"_part{len(box_key)}"]
        events, _ = spool(
            _split_boxes(events, dense_boxes, partial_overlaps, sub_box_key)
        )
        boxes = as_lookup(_compute_box_bounds(events, sub_box_key))
        next_probes = partial_overlaps.join(boxes, box_key).filter(
            predicates.touches_box()
        )
        probes, box_key = (
            next_probes.select(*probes.columns, sub_box_key[-1]),
            sub_box_key,
        )


def _compute_box_bounds(events: DataFrame, box_key: list[str]) -> DataFrame:
    """Return each box's event count and the min and max of its events on every axis."""
    lower_bounds = [F.min(axis).alias(f"{axis}_low") for axis in _AXES]
    upper_bounds = [F.max(axis).alias(f"{axis}_high") for axis in _AXES]
    return events.groupBy(*box_key).agg(
        F.count("*").alias("_events"), *lower_bounds, *upper_bounds
    )


def _split_boxes(
    events: DataFrame,
    dense_boxes: DataFrame,
    partial_overlaps: DataFrame,
    sub_box_key: list[str],
) -> DataFrame:
    """Return the events in partially overlapped boxes, each with its sub-box index.

    A box is split in time or in space, whichever more probes only partially cover. Splitting
    terminates because a partial overlap requires a nonzero extent, and the two ends of an extent
    always fall into different sub-boxes.
    """
    *box_key, sub_box_col = sub_box_key

    def bucketize(axis: str, num_buckets: int) -> Column:
        low = F.col(f"{axis}_low")
        high = F.col(f"{axis}_high")
        fraction = F.zeroifnull(F.try_divide(F.col(axis) - low, high - low))
        return F.least(F.floor(fraction * num_buckets), F.lit(num_buckets - 1))

    split_by_time = F.count_if("_cuts_time") >= F.count_if("_cuts_space")
    boxes_to_split = (
        partial_overlaps.groupBy(*box_key)
        .agg(split_by_time.alias("_in_time"))
        .join(dense_boxes, box_key)
    )
    time_bucket = bucketize("_t", _PARTS_PER_SIDE**2)
    space_bucket = bucketize("_y", _PARTS_PER_SIDE) * _PARTS_PER_SIDE + bucketize(
        "_x", _PARTS_PER_SIDE
    )
    sub_box_index = F.when(F.col("_in_time"), time_bucket).otherwise(space_bucket)
    return events.join(as_lookup(boxes_to_split), box_key).select(
        *events.columns, sub_box_index.alias(sub_box_col)
    )


@dataclass(frozen=True)
class _RangePredicates:
    """Range predicates for a probe joined to an event or to the bounds of a box."""

    reach: SearchRange
    strictly_earlier: bool

    def holds_event(self) -> Column:
        delta_lat = F.col("latitude") - F.col("_y")
        delta_lon = F.col("longitude") - F.col("_x")
        return self._near(delta_lat, delta_lon) & self._timely("_t", "_t")

    def touches_box(self) -> Column:
        return self._near(*self._gaps(nearest_gap)) & self._timely("_t_high", "_t_low")

    def cuts_box(self) -> tuple[Column, Column]:
        """Flag whether an intersecting box extends beyond the range, in space and in time."""
        return (
            (~self._near(*self._gaps(farthest_gap))).alias("_cuts_space"),
            (~self._timely("_t_low", "_t_high")).alias("_cuts_time"),
        )

    @staticmethod
    def _gaps(
        gap_fn: Callable[[Column, Column, Column], Column],
    ) -> tuple[Column, Column]:
        return (
            gap_fn(F.col("latitude"), F.col("_y_low"), F.col("_y_high")),
            gap_fn(F.col("longitude"), F.col("_x_low"), F.col("_x_high")),
        )

    def _near(self, delta_lat: Column, delta_lon: Column) -> Column:
        return squared_length(delta_lat, delta_lon) <= self.reach.squared_degrees

    def _timely(self, start_check_col: str, end_check_col: str) -> Column:
        probe_time = F.unix_micros("time")
        start = probe_time - to_micros(self.reach.look_back)
        end = probe_time - int(self.strictly_earlier)
        return (F.col(start_check_col) >= start) & (F.col(end_check_col) <= end)
