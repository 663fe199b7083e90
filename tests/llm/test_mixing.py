"""Tests for source mixing: hand-computed targets, and blocks that contain exactly the planned words."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenlake.llm.mixing import mix_sources, permuted
from sirenlake.operators.frames import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import with_colliding_columns

# In code point order, the sources have weights 1, 2, 3, 1, 2 and 3. Of 12,000 words, "a" is capped
# at 300, "b" at 2,700 and "empty" at 0. The remaining 9,000 are allocated at 1,500 per unit of
# weight, which puts "é" exactly at its cap.
SOURCE_SIZES = {"B": 7000, "a": 100, "b": 900, "empty": 0, "é": 1000, None: 3000}
TARGET_SIZES = {"B": 1500, "a": 300, "b": 2700, "empty": 0, "é": 3000, None: 4500}


def make_documents_df(spark, rows):
    return with_colliding_columns(
        create_literal_df(spark, rows, "doc_id long, text string, source string")
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(13)
    rows = [(-1, None, "empty"), (-2, " \n", "a")]
    for source, remaining in SOURCE_SIZES.items():
        while remaining:
            size = min(remaining, rng.choice([1, 20, 150, 2500]))
            text = "\n".join(f"{len(rows)}:{position}" for position in range(size))
            rows.append((len(rows), text, source))
            remaining -= size
    return make_documents_df(spark, [*rows, (None, "never taken", "a")])


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, [1, 2, 3], block_words=16, shard_blocks=25)


def test_each_source_meets_its_target_size(docs, mixture):
    sampled_words = Counter()
    rows = mixture.taken().collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            TARGET_SIZES[row.source],
        )
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == TARGET_SIZES


def test_blocks_and_texts_contain_planned_words(docs, mixture):
    blocks = collect_rows(mixture.blocks(docs), "shard", "slot", "words")
    assert [25 * shard + slot for shard, slot, _ in blocks] == list(range(len(blocks)))
    assert sum(len(words) != 16 for *_, words in blocks) <= 3 * len(SOURCE_SIZES)
    word_counts = Counter(word for *_, words in blocks for word in words)
    assert max(word_counts.values()) == 3
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == dict(
        collect_rows(mixture.taken().filter("taken > 0"), "doc_id", "taken")
    )

    texts_df = mixture.texts(docs)
    assert texts_df.columns == docs.columns
    assert (
        Counter(
            word for (text,) in collect_rows(texts_df, "text") for word in text.split()
        )
        == word_counts
    )


def test_shard_counts_follow_multinomial_distribution(mixture):
    slots_df = mixture.pieces.join(mixture.documents.filter("source IS NULL"), "doc_id")
    counts = Counter(shard for shard, _ in set(collect_rows(slots_df, "shard", "slot")))
    full_shard_counts = [counts[shard] for shard in range(30)]
    proportion = 4500 / 12_000
    assert np.mean(full_shard_counts) == pytest.approx(25 * proportion, rel=0.05)
    assert np.std(full_shard_counts) == pytest.approx(
        np.sqrt(25 * proportion * (1 - proportion)), rel=0.4
    )


def test_mix_is_unaffected_by_duplicate_rows_and_repartitioning(docs, mixture):
    duplicated_df = docs.union(docs).repartition(5)
    remixed = mix_sources(duplicated_df, [1, 2, 3], block_words=16, shard_blocks=25)
    assert collect_rows(remixed.pieces) == collect_rows(mixture.pieces)
    assert collect_rows(remixed.taken().dropna(subset="doc_id")) == collect_rows(
        mixture.taken().dropna(subset="doc_id")
    )
    assert collect_rows(remixed.texts(duplicated_df)) == collect_rows(
        mixture.texts(docs)
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_documents_df(
        spark, [(n, "w " * 10, source) for n, source in enumerate(["x", "y", None])]
    )
    sampled_df = mix_sources(docs, {"x": 2, None: 1}, volume=0.5).taken()
    assert collect_rows(sampled_df, "doc_id", "taken") == [(0, 10), (1, 0), (2, 5)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_input_without_text(spark, rows):
    sampled_df = mix_sources(make_documents_df(spark, rows), [1, 2, 3]).taken()
    assert collect_rows(sampled_df, "size", "target", "taken") == [(0, 0.0, 0)] * len(
        rows
    )


def test_permutation_is_bijective_for_any_count(spark):
    positions_df = spark.range(1, 70).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("at")
    )
    rows = collect_rows(
        positions_df.select(
            "*", permuted(F.col("at"), F.col("id"), F.lit(1)).alias("to")
        )
    )
    assert sorted((count, dst) for count, _, dst in rows) == [
        (count, src) for count, src, _ in rows
    ]
    assert sum(src == dst for _, src, dst in rows) < 2 * 70
