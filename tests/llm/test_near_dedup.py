"""Tests for near-duplicate detection against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sirenlake.llm.hyperminhash import ShingleSets, band_keys, estimate_jaccard
from sirenlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    smallest_reachable,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_corpus():
    rng = random.Random(6)
    originals = [random_text(rng, count) for count in (12, 30, 60, 140, 400, 3000)]
    texts = [
        replace_random_words(rng, text, rng.randrange(len(text) // 200 + 2))
        for text in originals * 15
    ]
    texts += [
        replace_random_words(rng, originals[3], rng.randrange(6)) for _ in range(150)
    ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    # Threshold boundary: 17 of 20 shared shingles is exactly 85%, while 16 falls below it.
    numbered_words = [f"n{number}" for number in range(22)]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:19]),
        " ".join(numbered_words[4:]),
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "Two words",
        "two\nWORDS",
        "É",
        "é",
        random_text(rng, 50_000),
    ]
    texts.append(replace_random_words(rng, texts[-1], 300))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.85), SimilarityConfig(5, 0.8, slice_shingles=4000)],
    ids=["whole", "sliced"],
)
def test_matches_brute_force_pairwise_comparison(spark, similarity):
    texts = make_corpus()
    sets = [shingles(text, similarity.shingle_words) for text in texts]

    def is_near_duplicate(left, right):
        overlap = len(left & right)
        threshold_pct = round(100 * similarity.threshold)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_near_duplicate(sets[a], sets[b])
    ]
    cluster_ids = smallest_reachable(range(len(sets)), edges)
    expected = [
        (n, len(sets[n]), cluster_ids[n], cluster_ids[n] == n) for n in range(len(sets))
    ]
    docs = documents(spark, [*enumerate(texts), (9, texts[9]), (None, texts[0])])
    edge_case_rows = [expected[9], (None, len(sets[0]), None, True)]
    assert_same_rows(find_near_duplicates(docs, similarity), expected + edge_case_rows)


def test_keeps_one_document_per_cluster_with_all_columns(spark):
    rng = random.Random(7)
    text = random_text(rng, 200)
    docs = documents(
        spark,
        [(3, text), (2, replace_random_words(rng, text, 1)), (4, text), (5, None)],
    )
    assert collect_rows(drop_near_duplicates(docs)) == collect_rows(
        docs.filter("doc_id IN (2, 5)")
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def make_shingle_sets(*ranges):
    return ShingleSets.of(
        pa.array([" ".join(map(str, numbers)) for numbers in ranges]), 1
    )


@pytest.mark.parametrize("size", [10, 300, 5000])
def test_estimates_are_unbiased_and_bands_collide_at_expected_rate(size):
    estimates, band_collisions = [], []
    for start in range(0, 100 * 2 * size, 2 * size):
        numbers = range(start, start + size)
        sketches = make_shingle_sets(numbers, numbers[: size * 4 // 5]).sketches()
        estimate, _ = estimate_jaccard(
            sketches[0], sketches[1:], size, np.array([size * 4 // 5])
        )
        estimates.append(estimate)
        band_collisions.append(np.equal(*band_keys(sketches, 6)))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.mean(band_collisions) == pytest.approx(0.8**6, abs=0.03)


def test_estimates_correct_for_random_collisions():
    hashes = np.sort(
        np.random.default_rng(8).integers(0, 2**64, (600, 4000), np.uint64)
    )
    sketches = ShingleSets(hashes.ravel(), np.arange(601) * 4000).sketches()
    sizes = np.full(300, 4000)
    estimates = [
        estimate_jaccard(sketch, sketches[300:], 4000, sizes)[0]
        for sketch in sketches[:300]
    ]
    assert (sketches[:300, None] == sketches[300:]).mean() > 1.5e-4
    assert abs(np.mean(estimates)) < 1e-5
