"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from sirenlake.llm import embedding_dedup
from sirenlake.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from sirenlake.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import smallest_reachable, with_colliding_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(window=4, block_rows=64)],
    ids=["wide", "narrow"],
)
def test_matches_brute_force_reference(spark, search):
    rng = np.random.default_rng(9)
    cluster_sizes = [250, 40, 10, *[3] * 20, *[1] * 200]
    vectors = np.repeat(
        rng.normal(size=(len(cluster_sizes), 24)), cluster_sizes, axis=0
    )
    vectors += rng.normal(size=vectors.shape) * rng.uniform(
        0.05, 0.2, (len(vectors), 1)
    )
    vectors = rng.permutation(
        np.concatenate([vectors, vectors[[0] * 30], vectors[-20:] * 1e200])
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = smallest_reachable(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in components
    ]

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    edge_cases = (
        [(vector, 0) for vector in invalid_vectors]
        + [([1.0], None)] * 2
        + [([1.0], 0), ([1.0, 0.0], 0)]
    )
    rows += [(-1 - n, *row) for n, row in enumerate(edge_cases)] + [
        rows[5],
        (None, *rows[5][1:]),
    ]
    expected += [(-1 - n, 0, -1 - n, True) for n in range(len(edge_cases))]
    expected += [expected[5], (None, 0, None, True)]
    embeddings_df = with_colliding_columns(create_literal_df(spark, rows, SCHEMA))
    assert_same_rows(find_near_duplicate_vectors(embeddings_df, search), expected)


def test_anisotropic_vectors_use_longer_prefixes_without_losing_matches(
    spark, monkeypatch
):
    rng = np.random.default_rng(10)
    search = SearchConfig(window=4, block_rows=32)
    prefix_lengths = []
    vectors = 2 + rng.normal(size=(600, 48))
    vectors[:150] = vectors[150:300] + rng.normal(size=(150, 48)) * 0.4
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbor_counts = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    assert (unit_vectors @ unit_vectors.T).mean() == pytest.approx(0.8, abs=0.02)
    assert neighbor_counts.sum() > 200

    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: prefix_lengths.append(args[-1]) or original_tiles(*args),
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(
        create_literal_df(spark, rows, SCHEMA), search
    )
    assert_same_rows(
        result_df.select("vec_id", "n_links"), enumerate(neighbor_counts.tolist())
    )
    assert prefix_lengths[0] >= search.prefix_bits(len(vectors)) + 5


@pytest.mark.parametrize(("agreement", "bits"), [(0.5, 13), (0.8, 30), (0.97, 13)])
def test_prefix_grows_only_when_it_separates_vectors(agreement, bits):
    run_sizes = {length: 200_000 * agreement**length for length in range(1, 64)}
    assert SearchConfig().cheapest_prefix(200_000, run_sizes) == pytest.approx(
        bits, abs=1
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_literal_df(spark, [], SCHEMA)).isEmpty()


def test_prefix_length_and_pass_count_grow_with_vector_count():
    search = SearchConfig()
    small_input_bits = search.prefix_bits(10**4)
    large_input_bits = search.prefix_bits(10**10)
    assert (small_input_bits, large_input_bits) == (9, 29)
    assert (search.passes(small_input_bits), search.passes(large_input_bits)) == (
        12,
        58,
    )
