"""Near-duplicate embedding detection by multi-pass sorting on random hyperplane hashes.

Similar vectors agree on most hash bits, so in some pass they share a long prefix and sort next to
each other (Charikar, "Similarity estimation techniques from rounding algorithms", 2002). Each
vector is compared with a window of its neighbours. When a prefix bucket is larger than the window,
the rest of the bucket is also compared, tile by tile, so dense clusters lose no links. Each pair is
counted only in the first pass that compares it. Tiles return link counts and spanning forests
rather than pairs.

Learned embeddings often lie in a narrow cone, where even unrelated vectors agree on most bits. The
search measures that agreement first and compensates with longer prefixes and more passes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.corpus import int_div
from sirenlake.llm.groups import connected_components, with_component
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import spool
from sirenlake.operators.running import running_total

_HASH_BITS = 63
_LINK_SCHEMA = "vec_id long, links long, root long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and sizing parameters for the near-duplicate search.

    `miss_rate` bounds the probability that no pass compares a pair exactly at the threshold.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-4
    window: int = 32
    block_rows: int = 512

    def prefix_bits(self, vectors: int) -> int:
        """Return the prefix length that gives buckets of about `window` unrelated vectors."""
        return max((vectors // self.window).bit_length(), 1)

    def passes(self, prefix_bits: int) -> int:
        """Return the number of passes needed to stay within `miss_rate`."""
        collision_prob = (1 - math.acos(self.min_cosine) / math.pi) ** prefix_bits
        return math.ceil(
            math.log(self.miss_rate) / math.log(max(1 - collision_prob, self.miss_rate))
        )

    def cheapest_prefix(self, vectors: int, bucket_sizes: Mapping[int, float]) -> int:
        """Return the prefix length, at least `prefix_bits`, that minimizes tiles per vector.

        `bucket_sizes` maps each prefix length to the expected size of a vector's bucket.
        """

        def estimate_tiles(bits: int) -> float:
            return self.passes(bits) * (1 + bucket_sizes.get(bits, 0) / self.block_rows)

        return min(range(self.prefix_bits(vectors), _HASH_BITS + 1), key=estimate_tiles)


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Rows are linked if they have the same `label` and the cosine similarity of their `embedding`, in
    double precision, meets the threshold. The component id is the smallest `vec_id` in the
    connected component, and only that row is marked as kept. Identical vectors are deduplicated
    for the search, but each of their rows counts towards `n_links`.

    A row has no links if its id, label or vector is null, or its vector is zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Rows that share a `vec_id`
    are treated as copies of one row and get the same result. Other columns are ignored.
    Empty input gives empty output.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding"
    ).dropna()
    valid = valid.filter(is_finite & F.exists(vector, lambda x: x != 0))
    # Two hashes of the label and vector form the join key that maps duplicates to their original.
    digest = F.struct(F.xxhash64("label", vector), F.xxhash64(vector, "label")).alias(
        "digest"
    )
    digests, _ = spool(valid.select("vec_id", digest).distinct())
    duplicates = Lookup.of(
        digests.groupBy("digest")
        .agg(F.min("vec_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )

    def with_original(df: DataFrame) -> DataFrame:
        joined = duplicates.join(df, "left").fillna(1, "copies")
        return joined.withColumn("original", F.coalesce("original", "vec_id"))

    distinct, count = spool(
        with_original(valid.select("*", digest))
        .filter("vec_id = original")
        .select(
            "vec_id",
            "copies",
            F.xxhash64("label", F.array_size(vector)).alias("kind"),
            vector,
        )
        .dropDuplicates(["vec_id"])
    )
    prefix_bits = search.cheapest_prefix(count, _estimate_bucket_sizes(distinct))
    matches, _ = spool(_compare_tiles(_tiles(distinct, search, prefix_bits), search))
    components = connected_components(
        matches.selectExpr("vec_id AS src", "root AS dst")
    )
    link_counts = Lookup.of(matches.groupBy("vec_id").agg(F.sum("links"))).named(
        "original", "links"
    )

    linked = with_component(
        link_counts.join(with_original(digests), "left"),
        components,
        "original",
        "group",
    )
    component = F.coalesce("group", "vec_id")
    return (
        embeddings.select(F.col("vec_id").cast("long"))
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return same-dimension vectors as L2-normalized rows, scaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hyperplane_hashes(num_passes: int) -> Column:
    """Return one hash per pass, each bit recording which side of a hyperplane the vector is on."""

    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        bit_values = 1 << np.arange(_HASH_BITS)
        hashes = np.empty((len(vectors), num_passes), np.int64)
        for dim in np.unique(dims):
            unit_vectors = _normalize_vectors(vectors.filter(dims == dim))
            for pass_index in range(num_passes):
                planes = np.random.default_rng(pass_index).standard_normal(
                    (dim, _HASH_BITS)
                )
                hashes[dims == dim, pass_index] = (
                    unit_vectors @ planes > 0
                ) @ bit_values
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_passes, hashes.ravel()
        )

    return hash_vectors("embedding")


def _estimate_bucket_sizes(vectors: DataFrame) -> dict[int, float]:
    """Estimate, for each prefix length, how many vectors of the same `kind` share a given prefix.

    The estimate uses the average fraction of hash bits on which two vectors of a kind agree.
    """
    bit_means = F.array(
        *[F.avg(F.bit_get("hash", F.lit(bit))) for bit in range(_HASH_BITS)]
    )
    matching_bits = F.aggregate(
        bit_means, F.lit(0.0), lambda acc, p: acc + p**2 + (1 - p) ** 2
    )
    kind_stats = (
        vectors.select("kind", _hyperplane_hashes(1)[0].alias("hash"))
        .groupBy("kind")
        .agg(
            F.count("*").alias("size"), (matching_bits / _HASH_BITS).alias("agreement")
        )
    )
    by_length = kind_stats.selectExpr(
        "*", f"explode(sequence(1, {_HASH_BITS})) AS bits"
    ).groupBy("bits")
    mean_bucket_size = F.expr("sum(pow(agreement, bits) * size * size) / sum(size)")
    return dict(by_length.agg(mean_bucket_size).collect())


def _tiles(vectors: DataFrame, search: SearchConfig, prefix_bits: int) -> DataFrame:
    """Replicate each vector to every tile (`low` block, `high` block) where it has candidates.

    Each row includes the vector's `ranks` and `prefixes` for all passes up to the current one, so
    a tile can tell whether an earlier pass already compared a pair.
    """
    hashes = _hyperplane_hashes(search.passes(prefix_bits)).alias("hashes")
    hashed, _ = spool(vectors.select("vec_id", "kind", hashes))
    ranked = running_total(
        hashed.select("vec_id", "kind", F.posexplode("hashes").alias("pass", "hash")),
        F.lit(1),
        group=["pass"],
        order=["kind", "hash", "vec_id"],
        name="rank",
    )
    prefix = F.shiftright("hash", _HASH_BITS - prefix_bits)
    ranked, _ = spool(ranked.withColumn("prefix", prefix).drop("hash"))

    def block_index(rank: Column | str) -> Column:
        return int_div(rank, search.block_rows)

    multi_block_buckets = (
        ranked.groupBy("pass", "kind", "prefix")
        .agg(F.min("rank").alias("from"), F.max("rank").alias("to"))
        .filter(block_index("to") > block_index("from"))
        .withColumn(
            "block", F.explode(F.sequence(block_index("from"), block_index("to")))
        )
    )
    rank = F.col("rank")
    position = F.struct(
        *("pass", "rank", "prefix", "block"),
        block_index(F.least(rank - search.window, "from")).alias("first"),
        block_index(F.greatest(rank + search.window, "to")).alias("last"),
    )
    positions = (
        ranked.withColumn("block", block_index(rank))
        .join(multi_block_buckets, ["pass", "kind", "prefix", "block"], "left")
        .groupBy("vec_id")
        .agg(F.sort_array(F.collect_list(position)).alias("places"))
    )
    return (
        vectors.join(positions, "vec_id")
        .select("*", F.inline("places"))
        .withColumn("facing", F.explode(F.sequence("first", "last")))
        .select(
            *("pass", "block", "vec_id", "copies", "kind", "embedding"),
            F.least("block", "facing").alias("low"),
            F.greatest("block", "facing").alias("high"),
            F.slice("places.rank", 1, F.col("pass") + 1).alias("ranks"),
            F.slice("places.prefix", 1, F.col("pass") + 1).alias("prefixes"),
        )
    )


def _compare_tiles(tiles: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the linked row count and tile-local `root` of each vector with new links in a tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        kinds = tile["kind"].to_numpy()
        parts = [
            _find_new_links(tile.filter(kinds == kind), search)
            for kind in np.unique(kinds)
        ]
        return pa.table(
            list(np.concatenate(parts, axis=1)), names=["vec_id", "links", "root"]
        )

    return tiles.groupBy("pass", "low", "high").applyInArrow(compare_tile, _LINK_SCHEMA)


def _find_new_links(tile: pa.Table, search: SearchConfig) -> np.ndarray:
    ids, copies, block, low, high = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "block", "low", "high")
    )
    ranks, prefixes = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
        for name in ("ranks", "prefixes")
    )
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    low_rows = np.flatnonzero(block == low)
    high_rows = np.flatnonzero(block == high)
    left, right = np.nonzero(
        unit_vectors[low_rows] @ unit_vectors[high_rows].T >= search.min_cosine
    )
    left, right = low_rows[left], high_rows[right]

    def is_candidate_in(pass_index: int) -> np.ndarray:
        in_window = (
            np.abs(ranks[pass_index, left] - ranks[pass_index, right]) <= search.window
        )
        return in_window | (prefixes[pass_index, left] == prefixes[pass_index, right])

    is_new = is_candidate_in(-1) & (ranks[-1, left] < ranks[-1, right])
    for earlier_pass in range(len(ranks) - 1):
        left, right = left[is_new], right[is_new]
        is_new = ~is_candidate_in(earlier_pass)
    edges = np.stack([left[is_new], right[is_new]])

    link_counts = np.zeros_like(ids)
    root = np.arange(len(ids))
    np.add.at(link_counts, edges, copies[edges[::-1]])
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([ids, link_counts, ids[root]])[:, link_counts > 0]
