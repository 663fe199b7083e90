"""Near-duplicate detection using HyperMinHash LSH with exact verification on full shingle sets.

Identical sets are deduplicated first. Documents that share a band are then grouped by the band's
smallest id, the `leader`, so a pair that collides in many bands is compared at most a few times.
Each candidate group is compared in bounded tiles, first by estimate and then exactly, skipping
pairs already known to be connected. Each tile emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.corpus import repartition_for_compute
from sirenlake.llm.groups import connected_components, extend_components, with_component
from sirenlake.llm.hyperminhash import (
    ShingleSets,
    band_keys,
    choose_rows_per_band,
    estimate_jaccard,
)
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import as_lookup, spool

_TILE_KEY = ("leader", "low", "high")
_DOCUMENTS_PER_SLICE = 1_000
_LINKS_PER_BATCH = 10_000

# Prune a pair if its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN_SIGMAS = 5.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and task sizing for near-duplicate detection.

    `miss_rate` bounds the probability that a pair exactly at the threshold shares no band; it drops
    steeply for more similar pairs. A task holds two slices of about `slice_shingles` at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    slice_shingles: int = 1_000_000


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the smallest `doc_id` in the connected component; only that document is kept.

    A text that is null or has no words has no shingles and no edges. A row with a null `doc_id`
    also has no edges and is kept. Rows that share a `doc_id` are treated as copies of one document
    and get the same result. Other columns are ignored.
    Long texts are not truncated and must fit in task memory. Empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures, _ = spool(_compute_signatures(texts, config))
    eligible = signatures.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    exact_duplicates = Lookup.of(
        _min_doc_id_per_shared_key(eligible, "digest", "original")
    )
    signatures = exact_duplicates.join(signatures, "left")
    signatures = signatures.withColumn("original", F.coalesce("original", "doc_id"))

    candidates, slice_counts = _build_candidate_groups(
        signatures.filter("original = doc_id"), config
    )
    components = connected_components(
        _find_verified_edges(
            _build_intra_slice_tiles(candidates, slice_counts), texts, config
        )
    )
    multi_slice_leaders = Lookup.of(
        slice_counts.table.filter("slices > 1").select("leader")
    )
    if multi_slice_leaders.count:
        tiles = _build_cross_slice_tiles(
            with_component(
                multi_slice_leaders.join(candidates), components, "doc_id", "group"
            )
        )
        components = extend_components(
            components, _find_verified_edges(tiles, texts, config)
        )

    component_id = F.when(F.isnotnull("doc_id"), F.col("group"))
    return with_component(
        signatures.drop("bands"), components, "original", "group"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(as_lookup(duplicate_ids), "doc_id", "left_anti")


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    rows_per_band = choose_rows_per_band(config.threshold, config.miss_rate)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_chunks(batches):
            shingle_sets = ShingleSets.of(batch["text"], config.shingle_words)
            sizes = np.diff(shingle_sets.bounds)
            # If one extra shingle puts a set below the threshold, it can only match exact copies.
            needs_bands = _meets_threshold(sizes, sizes + 1, config.threshold)
            keys = band_keys(shingle_sets.sketches()[needs_bands], rows_per_band)
            key_offsets = arrays.lengths_to_offsets(needs_bands * keys.shape[1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(map(bytes, shingle_sets.digests()), pa.binary()),
                    "bands": pa.ListArray.from_arrays(key_offsets, keys.ravel()),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def _meets_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: float
) -> np.ndarray:
    ratio = Fraction(threshold).limit_denominator(10_000)
    return intersection * ratio.denominator >= union * ratio.numerator


def _min_doc_id_per_shared_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the smallest `doc_id` for each value of `key` shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.max("doc_id").alias("largest")
    )
    return id_ranges.filter(F.col(output_col) < F.col("largest")).drop("largest")


def _build_candidate_groups(
    signatures: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, Lookup]:
    """Return the candidates for each `leader`, with their `load` as a fraction of a slice, and a
    lookup of the number of `slices` each candidate group needs."""
    load = F.col("n_shingles") / config.slice_shingles + 1 / _DOCUMENTS_PER_SLICE
    doc_bands = signatures.select(
        "doc_id", load.alias("load"), F.explode("bands").alias("band")
    )
    leaders = Lookup.of(_min_doc_id_per_shared_key(doc_bands, "band", "leader"))
    candidates, _ = spool(
        leaders.join(doc_bands).select("leader", "doc_id", "load").distinct()
    )
    slice_counts = candidates.groupBy("leader").agg(
        F.ceil(F.sum("load")).alias("slices")
    )
    return candidates, Lookup.of(slice_counts)


def _hash_slice(num_slices: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_slices)


def _build_intra_slice_tiles(candidates: DataFrame, slice_counts: Lookup) -> DataFrame:
    """Build one tile per slice, replicating the leader to every slice of its group."""
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    leader_slices = F.when(F.col("doc_id") == F.col("leader"), all_slices)
    assigned = slice_counts.join(candidates).withColumn(
        "slice", F.explode(leader_slices.otherwise(F.array(_hash_slice("slices"))))
    )
    return assigned.selectExpr("*", "slice AS low", "slice AS high", "doc_id AS group")


def _build_cross_slice_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles for the cross-slice pairs that could still merge two components.

    Documents outside a candidate group's largest component are compared with each other and with
    that component. Pairs within it are skipped, so a large duplicate cluster takes linear work.
    """
    candidates, _ = spool(candidates)
    component_loads = candidates.groupBy("leader", "group").agg(
        F.sum("load").alias("load")
    )
    leader_stats = component_loads.groupBy("leader").agg(
        F.max(F.struct("load", "group"))["group"].alias("largest"),
        F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1)).alias("outer"),
        F.ceil(F.max("load")).alias("inner"),
        F.count("*").alias("groups"),
    )
    in_largest = F.col("group") == F.col("largest")
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    slice_id = F.when(in_largest, num_outer + _hash_slice(num_inner)).otherwise(
        _hash_slice(num_outer)
    )
    paired_slices = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        Lookup.of(leader_stats.filter("groups > 1"))
        .join(candidates)
        .withColumns({"slice": slice_id, "facing": F.explode(paired_slices)})
        .withColumns(
            {"low": F.least("slice", "facing"), "high": F.greatest("slice", "facing")}
        )
    )


class _TileDocument(NamedTuple):
    tile: tuple[int, int, int]
    slice: int
    doc_id: int
    group: int
    shingles: np.ndarray
    sketch: np.ndarray


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Join the texts to their tiles and return the verified edges as `src` and `dst`."""

    def iter_tile_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_TileDocument]:
        for batch in arrays.iter_chunks(batches):
            shingle_sets = ShingleSets.of(batch["text"], config.shingle_words)
            yield from map(
                _TileDocument,
                zip(*(batch[name].to_pylist() for name in _TILE_KEY)),
                *(batch[name].to_pylist() for name in ("slice", "doc_id", "group")),
                np.split(shingle_sets.hashes, shingle_sets.bounds[1:-1]),
                shingle_sets.sketches(),
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for _, tile_docs in groupby(
                iter_tile_documents(batches), key=lambda doc: doc.tile
            )
            for edge in _find_spanning_edges(list(tile_docs), config.threshold)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(np.array(edge_batch).T), names=["src", "dst"])

    assignments = tiles.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_TILE_KEY, "slice", "group")).alias("seats")
    )
    tiled_texts = texts.join(as_lookup(assignments), "doc_id").select(
        "doc_id", "text", F.inline("seats")
    )
    sorted_texts = repartition_for_compute(
        tiled_texts, *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "slice")
    return sorted_texts.mapInArrow(find_edges, "src long, dst long")


def _find_spanning_edges(
    tile_docs: list[_TileDocument], threshold: float
) -> Iterator[tuple[int, int]]:
    """Compare the tile's low and high slices and yield the edges that merge two components."""
    _, low, high = tile_docs[0].tile
    _, slices, doc_ids, components, shingles, sketches = zip(*tile_docs)
    slices = np.array(slices)
    components = np.array(components)
    sketches = np.stack(sketches)
    sizes = np.array([len(doc_shingles) for doc_shingles in shingles])
    offsets = arrays.lengths_to_offsets(sizes)
    codes = pa.array(np.concatenate(shingles)).dictionary_encode().indices.to_numpy()
    present = np.zeros(len(codes), dtype=bool)

    high_indices = np.flatnonzero(slices == high)
    for src in np.flatnonzero(slices == low):
        candidates = high_indices[
            (high_indices > src) & (components[high_indices] != components[src])
        ]
        if len(candidates):
            candidates = candidates[
                _may_meet_threshold(sketches, sizes, src, candidates, threshold)
            ]
        if not len(candidates):
            continue
        doc_shingles = codes[offsets[src] : offsets[src + 1]]
        present[doc_shingles] = True
        hits = present[
            codes[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        present[doc_shingles] = False
        intersection = arrays.segment_sums(
            hits, arrays.lengths_to_offsets(sizes[candidates])
        )
        matches = candidates[
            _meets_threshold(
                intersection, sizes[src] + sizes[candidates] - intersection, threshold
            )
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[src]
        yield from ((doc_ids[src], doc_ids[dst]) for dst in matches[first_indices])


def _may_meet_threshold(
    sketches: np.ndarray,
    sizes: np.ndarray,
    src: int,
    candidates: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the candidates that could meet the threshold, allowing for estimation error.

    The buckets sample the union without replacement, so small sets are estimated almost exactly.
    """
    estimate, buckets = estimate_jaccard(
        sketches[src], sketches[candidates], sizes[src], sizes[candidates]
    )
    unsampled_fraction = np.maximum(
        1 - buckets * (1 + threshold) / (sizes[src] + sizes[candidates]), 0
    )
    std_error = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / buckets)
    return estimate >= threshold - _ESTIMATE_MARGIN_SIGMAS * std_error - 1 / buckets
