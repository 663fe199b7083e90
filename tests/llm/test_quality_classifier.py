"""Tests for the rule ensemble: features and scores against a Python reference, and held-out accuracy."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from sirenlake.llm.quality_classifier import (
    classify_quality,
    train_quality,
    with_text_features,
)
from sirenlake.llm.queries import quality_scores
from sirenlake.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    evaluate_rule,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from sirenlake.operators.frames import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

MOSTLY_UPPERCASE = Condition("upper_share", True, 0.5)
LOW_WORD_COUNT = Condition("word_count", False, 3)
MODEL = RuleEnsemble(
    2.0, {(MOSTLY_UPPERCASE,): -1.0, (MOSTLY_UPPERCASE, LOW_WORD_COUNT): -3.0}
)


def reference_statistics(text):
    text = text or ""
    words = regex.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line]

    def duplicate_ratio(values):
        return (len(values) - len(set(values))) / max(len(values), 1)

    def char_ratio(pattern):
        return len(regex.findall(pattern, text)) / max(len(text), 1)

    return {
        "word_count": float(len(words)),
        "chars_per_word": len(text) / max(len(words), 1),
        "words_per_line": len(words) / max(len(lines), 1),
        "short_word_share": sum(len(word) <= 3 for word in words) / max(len(words), 1),
        "ended_line_share": sum(line[-1] in '.!?"' for line in lines)
        / max(len(lines), 1),
        "repeated_word_share": duplicate_ratio(words),
        "repeated_triple_share": duplicate_ratio(
            list(zip(words, words[1:], words[2:]))
        ),
        "repeated_line_share": duplicate_ratio(lines),
        "upper_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio("[0-9]"),
        "punctuation_share": char_ratio("[.,;:!?]"),
        "symbol_share": char_ratio(r"""[^\p{L}\p{M}\p{N}\x20\x09-\x0D.,;:!?'"()-]"""),
    }


def make_labelled_texts(count):
    """Generate synthetic (text, label) pairs, corrupting every third text in one of three ways."""
    rng = random.Random(13)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:30] * 20,
    ]
    texts = [f"{random_text(rng, rng.randint(40, 120))}." for _ in range(count)]
    return [
        (text, 1) if i % 3 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_features_and_compiled_rules_match_python_reference(spark):
    texts, labels = zip(*make_labelled_texts(300), strict=True)
    texts = [
        *texts,
        *EDGE_CASE_TEXTS,
        'A 1.\nA 1.\n\n"\xc9" (b)',
        random_text(random.Random(1), 200_000),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = documents(spark, rows).withColumns(
        {"lines": F.lit(1), "upper_share": F.lit("mine")}
    )
    label_rows = [*enumerate(labels[:200]), (4, 1), (None, 0), (250, None), (9999, 0)]
    model = train_quality(docs, make_labels_df(spark, label_rows))
    assert 0 < len(model.weights) < 30

    features_df, feature_cols = with_text_features(docs)
    expected_features = [(doc_id, reference_statistics(text)) for doc_id, text in rows]
    assert_same_rows(
        features_df.select("doc_id", *feature_cols.values()),
        [
            (doc_id, *map(features.get, feature_cols))
            for doc_id, features in expected_features
        ],
    )

    def score(features):
        active_weights = [
            weight
            for rule, weight in model.weights.items()
            if evaluate_rule(rule, features)
        ]
        return 1 / (1 + math.exp(-model.intercept - sum(active_weights)))

    scored_df = classify_quality(docs, model)
    assert scored_df.columns == [*docs.columns, "score", "predicted", "objections"]
    assert_same_rows(
        scored_df.select("doc_id", "score", "upper_share"),
        [(doc_id, score(features), "mine") for doc_id, features in expected_features],
    )
    held_out_predictions = collect_rows(
        scored_df.filter("doc_id BETWEEN 200 AND 299"), "doc_id", "predicted"
    )
    assert held_out_predictions == list(enumerate(labels))[200:]


def test_handwritten_rules_produce_expected_output(spark):
    docs = documents(
        spark, enumerate(["so quiet", "A B C DEFGH", "ABC DEF GHI", "ABcd", None])
    )
    scored_df = classify_quality(docs.withColumn("score", F.lit("mine")), MODEL)
    uppercase_rule = "upper_share > 0.5"
    combined_rule = "upper_share > 0.5 and word_count <= 3"
    assert collect_rows(
        scored_df.selectExpr("doc_id", "round(score, 3)", "predicted", "objections")
    ) == [
        (0, 0.881, 1, []),
        (1, 0.731, 1, [uppercase_rule]),
        (2, 0.119, 0, [combined_rule, uppercase_rule]),
        (3, 0.881, 1, []),
        (4, 0.881, 1, []),
    ]
    assert (
        str(MODEL)
        == f"+2.000 always\n-3.000 if {combined_rule}\n-1.000 if {uppercase_rule}"
    )


def test_scoring_stays_in_jvm_and_skips_unused_features(spark, data_root, capsys):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    classify_quality(docs, MODEL).explain()
    assert not regex.search(
        "Python|Arrow|Exchange|array_distinct", capsys.readouterr().out
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(3)
    activations = np.vstack([np.ones(2000, bool), rng.random((30, 2000)) < 0.3])
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * activations[1] + 2 * activations[2]))
    ) * 1.0
    weights = fit_lasso_logistic(activations, labels, 0.02, np.zeros(31))
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    gradient = activations @ (1 / (1 + np.exp(-weights @ activations)) - labels) / 2000
    assert gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
    assert np.abs(gradient[3:]).max() <= 0.02


def test_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(4)
    features = {name: rng.random(3000) for name in "abcd"}
    is_bad = (features["a"] > 0.6) & (features["b"] <= 0.3)
    model = fit_rule_ensemble(features, (is_bad == (rng.random(3000) < 0.03)) * 1.0)
    weighted_sum = sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    assert np.mean((model.intercept + weighted_sum < 0) == is_bad) > 0.99
    assert {"a", "b"} <= {
        condition.statistic for condition in min(model.weights, key=model.weights.get)
    }


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(0, 1), (1, 1), (2, 1), (3, 1)], 0.9)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, given, score):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scored_df = classify_quality(
        docs, train_quality(docs, make_labels_df(spark, given))
    )
    assert_same_rows(scored_df.select("score"), [(score,)] * len(EDGE_CASE_TEXTS))


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert classify_quality(
        docs, train_quality(docs, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()


def test_capped_training_sample_is_independent_of_row_order(spark):
    texts, labels = zip(*make_labelled_texts(300), strict=True)
    rows = list(enumerate(texts))
    labels_df = make_labels_df(spark, enumerate(labels))
    model = train_quality(documents(spark, rows), labels_df, max_rows=90)
    assert model == train_quality(documents(spark, rows[::-1]), labels_df, max_rows=90)
    assert model != train_quality(documents(spark, rows), labels_df)


def test_held_out_recall_per_class(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = pq.read_table(data_dir / "labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"], strict=True))
    scored_rows = collect_rows(
        quality_scores(spark, str(data_dir)).filter("held_out"), "doc_id", "predicted"
    )
    for label, min_recall in ((0, 0.75), (1, 0.98)):
        predictions = [
            predicted
            for doc_id, predicted in scored_rows
            if true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
