"""Tests for toxicity scoring on held-out documents. The insults are made-up words."""

import math
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from sirenlake.llm.arrays import mix64
from sirenlake.llm.queries import toxicity_scores
from sirenlake.llm.toxicity import (
    WINDOW_WORDS,
    fit_model,
    score_toxicity,
    train_toxicity,
)
from sirenlake.operators.frames import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
    words,
)

INSULTS = ["zork", "blargwit", "fnordy", "quuxface"]


def make_text(rng, toxicity):
    tokens = words(rng, rng.randint(30, 200)) + rng.choices(INSULTS, k=3 * toxicity)
    rng.shuffle(tokens)
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return with_colliding_columns(
        create_literal_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    texts = [(n, make_text(rng, toxic)) for n, toxic in labels]
    docs = documents(
        spark, [*texts, *texts[:9], (None, "zork"), (400, None), (401, "zork")]
    )
    edge_case_labels = [*labels[:9], (None, 1), (400, 0), (401, None), (999, 1)]
    return train_toxicity(
        docs, make_labels_df(spark, labels + edge_case_labels), sample_bytes=150_000
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(11)
    docs = documents(spark, [(n, make_text(rng, n % 2)) for n in range(200)])
    scored_df = score_toxicity(docs.withColumnRenamed("rank", "score"), model)
    assert (
        sum(
            n % 2 == predicted
            for n, predicted in collect_rows(scored_df, "doc_id", "predicted")
        )
        >= 196
    )


def reference_score(model, text):
    def hash64(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def encode_word(word):
        byte_hashes = (
            hash64(position << 8 | byte) for position, byte in enumerate(word + b"    ")
        )
        return bytes(hash64(prefix_sum) % 256 for prefix_sum in accumulate(byte_hashes))

    tokens = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").lower().encode())
    windows = [
        tokens[start : start + WINDOW_WORDS]
        for start in range(0, len(tokens), WINDOW_WORDS)
    ]
    savings = [
        model.savings([b"".join(map(encode_word, window))])[0] for window in windows
    ]
    features = [1, *sorted([*savings, 0, 0, 0], reverse=True)[:3]]
    return 1 / (1 + math.exp(-np.dot(features, model.weights)))


def test_scores_match_per_window_reference(spark, model):
    rng = random.Random(13)
    texts = [
        None,
        "",
        "ZORK",
        "Zork, zork-ÉTÉ!",
        *(make_text(rng, n % 3) for n in range(40)),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    expected = {n: reference_score(model, text) for n, text in enumerate(texts)}
    assert dict(collect_rows(scored_df, "doc_id", "score")) == pytest.approx(expected)


def test_large_compression_dictionary_is_fully_used():
    rng = random.Random(14)
    insults = [f"zorkfnordy{rng.getrandbits(64):x}" for _ in range(12_000)]
    toxic_texts = [" ".join(insults[n::40]) for n in range(40)]
    texts = pa.array([*toxic_texts, *(random_text(rng, 100) for _ in toxic_texts)])
    model = fit_model(texts, np.arange(80) < 40, {0: 40, 1: 40})
    assert len(model.toxic) > 250_000
    # Matching only the shared 10-byte prefix would save fewer than 10 bytes.
    assert model.evidence(pa.array(sorted(insults)[::50]))[:, 1].min() > 10


def test_detects_toxicity_at_end_of_long_text_without_length_bias(model):
    long_text = random_text(random.Random(12), 200_000)
    toxic_text = (
        f"{long_text} ZORK! {long_text[:99]}, blargwit {long_text[:99]} fnordy."
    )
    clean_score, toxic_score = model.scores(pa.array([long_text, toxic_text]))
    assert clean_score < 0.5 < toxic_score


def test_edge_case_texts_score_as_non_toxic(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), model
    )
    scores = [score for (score,) in collect_rows(scored_df, "score")]
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS)
    assert 0 <= min(scores) <= max(scores) < 0.5


def test_handles_empty_labels_and_documents(spark):
    untrained_model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert untrained_model.scores(pa.array(["anything", None])).tolist() == [0.5, 0.5]
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    outcomes = collect_rows(scored_df, "toxic", "predicted")
    true_pos, false_neg, false_pos = (
        outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos / (true_pos + false_neg) > 0.85
    assert true_pos / (true_pos + false_pos) > 0.9
