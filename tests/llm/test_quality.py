"""Tests for quality metrics against a Python reference, and filtering on synthetic and labelled data."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from sirenlake.llm import quality
from sirenlake.llm.quality import (
    filter_quality,
    fit_references,
    jensen_shannon_distance,
    score_quality,
)
from sirenlake.llm.queries import quality_verdicts
from sirenlake.operators.frames import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    random_text,
    read_documents,
    with_colliding_columns,
    words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_documents_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_colliding_columns(
        create_literal_df(spark, rows_with_ids, "doc_id long, text string, lang string")
    )


def counts_of(text):
    data = (text or "").encode()
    tokens = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        sum(map(data.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(14)
    fragments = [
        "a",
        "A",
        "b#",
        "<é>",
        "longer-than-eight-bytes",
        "\n",
        "\n",
        "\r\n",
        " ",
        "\t",
        "日",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    unique_words = [f"w{n}" for n in range(75)]
    texts += [" ".join(unique_words[:count]) for count in (49, 50)]
    texts += [" ".join(unique_words + unique_words[:count]) for count in (25, 26)]
    texts += [*EDGE_CASE_TEXTS * 2, random_text(rng, 200_000)]
    scored_df = score_quality(
        make_documents_df(spark, [(text, rng.choice(["xx", None])) for text in texts])
    )
    assert [
        row[1:] for row in collect_rows(scored_df, "doc_id", *COUNT_COLUMNS)
    ] == list(map(counts_of, texts))


def test_drops_documents_far_from_language_reference(spark):
    rng = random.Random(15)
    clean_rows = [
        (random_text(rng, rng.randint(50, 600)), lang) for lang in ["xx", None] * 100
    ]
    rare_words = [word for word in words(rng, 400) if word not in COMMON_WORDS]
    outliers = [
        random_text(rng, 200).upper(),
        "$$$ ".join(words(rng, 200)),
        " ".join(rare_words),
    ]
    no_reference_row = (random_text(rng, 60).upper(), "too little text for a reference")
    docs = make_documents_df(
        spark,
        [
            *clean_rows,
            no_reference_row,
            *[(text, "xx") for text in [*outliers, "Too short"]],
        ],
    )
    filtered_df = filter_quality(docs)
    assert collect_rows(filtered_df) == collect_rows(docs.filter("doc_id <= 200"))
    null_distance_df = score_quality(docs).filter(
        "char_distance IS NULL AND word_distance IS NULL"
    )
    assert collect_rows(null_distance_df, "doc_id", "kept") == [
        (200, True),
        (204, False),
    ]


def test_distance_ranges_from_zero_for_identical_to_one_for_disjoint():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 9], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_LANGUAGES", 1)
    text = random_text(random.Random(16), 1000)
    with pytest.raises(ValueError, match="languages"):
        fit_references(make_documents_df(spark, [(text, "xx"), (text, "yy")]))


def test_handles_empty_input(spark):
    assert score_quality(make_documents_df(spark, [])).isEmpty()


def test_verdicts_match_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    verdicts_df = (
        quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_rows(verdicts_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_distances_and_verdicts_match_python_reference(spark, data_root):
    def js_distance(histogram, reference):
        total = 0
        for key in histogram | reference:
            probs = (
                histogram[key] / histogram.total(),
                reference[key] / reference.total(),
            )
            total += sum(p * math.log2(2 * p / sum(probs)) for p in probs if p)
        return math.sqrt(total / 2)

    texts = [
        text
        for _, text, lang, _ in read_documents(data_root / "sf0.001")
        if lang == "en"
    ]
    scored_df = score_quality(
        make_documents_df(spark, [(text, "en") for text in texts])
    )
    passing_texts = [
        texts[doc_id]
        for (doc_id,) in collect_rows(scored_df.filter("NOT base_failed"), "doc_id")
    ]
    word_counts = Counter(
        word for text in passing_texts for word in text.encode().lower().split()
    )
    common_words = dict(word_counts.most_common(quality.NUM_COMMON_WORDS))

    def build_histograms(text):
        word_buckets = [
            word if word in common_words else None
            for word in text.encode().lower().split()
        ]
        return Counter(map(quality.character_class, text)), Counter(word_buckets)

    profiles = list(map(build_histograms, passing_texts))
    references = [
        sum(histograms, Counter()) for histograms in zip(*profiles, strict=True)
    ]

    def score_profile(profile):
        distances = list(map(js_distance, profile, references))
        # Widen the thresholds by the expected sampling noise, which is larger for short texts.
        limits = [
            limit**2 + degrees_of_freedom / (8 * math.log(2) * histogram.total())
            for limit, degrees_of_freedom, histogram in zip(
                (0.28, 0.24), (8, 32), profile, strict=True
            )
        ]
        return *distances, all(
            d**2 <= limit for d, limit in zip(distances, limits, strict=True)
        )

    verdicts_df = scored_df.filter("NOT base_failed").select(
        "char_distance", "word_distance", "kept"
    )
    assert_same_rows(verdicts_df, map(score_profile, profiles))
