"""Tests for the source audit against a brute-force reference, plus `CountForest` unit tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sirenlake.llm.count_trees import CountForest
from sirenlake.llm.divergence import audit_sources
from sirenlake.llm.queries import source_divergences
from sirenlake.operators.frames import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    read_documents,
    run_reference_sql,
    with_colliding_columns,
    write_documents,
)


def make_corpus_df(spark, rows):
    return with_colliding_columns(
        create_literal_df(spark, rows, "text string, lang string, source string")
    )


def expected_rows(rows, min_docs, smoothing=2):
    docs_by_lang = defaultdict(lambda: defaultdict(list))
    for text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        docs_by_lang[lang or ""][source or ""].append([term.decode() for term in terms])

    for lang, docs_by_source in docs_by_lang.items():
        all_docs = [doc for docs in docs_by_source.values() for doc in docs]
        doc_freqs = Counter(term for doc in all_docs for term in set(doc))
        vocab = [term for term, doc_freq in doc_freqs.items() if doc_freq >= min_docs]

        def compute_distribution(docs, vocab=vocab):
            counts = Counter(term for doc in docs for term in doc)
            total = sum(counts[term] + smoothing for term in vocab)
            return {
                term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab
            }

        lang_dist, source_dists = compute_distribution(all_docs), {
            name: compute_distribution(docs) for name, docs in docs_by_source.items()
        }
        for source, p in source_dists.items():
            source_terms = {
                term for doc in docs_by_source[source] for term in doc
            } & set(vocab)
            pair_divergences = {
                other_source: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in vocab)
                for other_source, q in source_dists.items()
                if other_source != source
            }
            q = lang_dist
            terms = {
                t: (p[t] - q[t]) ** 2 // (p[t] + q[t])
                for t in source_terms
                if p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pair_divergences, None),
                ("term", terms, 10),
            ):
                items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
                for rank, item in enumerate(items[:limit], start=1):
                    yield lang, source, part, item, scores[item], rank


def make_edge_case_rows():
    """Generate documents skewed to one source. Some documents and one language have no terms."""
    rng = random.Random(12)
    sources = ["web"] * 9 + ["books", "Code", "\xe9", "\N{POLICE CAR}", "～", "", None]
    texts = [random_text(rng, rng.randrange(90)) for _ in range(200)]
    rows = [(text, rng.choice(["en", "", None]), rng.choice(sources)) for text in texts]
    rows += [("The THE th\xc9 a1b_c@d[e`f{g\N{NO-BREAK SPACE}h", "en", "books")] * 12
    rows += [(text, "en", "odd") for text in EDGE_CASE_TEXTS] + [
        ("123", "en", "digits")
    ]
    rows += [("rare", "xx", "one"), (None, "xx", "two"), *[("alone", "yy", "one")] * 10]
    return rows + [(random_text(rng, 700_000), "en", "web")]


@pytest.mark.parametrize("bounds", [{}, {"segment_terms": 37, "tile_sources": 3}])
def test_matches_brute_force_reference(spark, bounds):
    rows = make_edge_case_rows()
    result_df = audit_sources(make_corpus_df(spark, rows), min_docs=4, **bounds)
    assert_same_rows(result_df, expected_rows(rows, 4))


def test_matches_hand_computed_divergences(spark):
    rows = [("a a b", "en", "x"), ("a b b b", "en", "y")]
    # Smoothed probabilities of a and b: 4/7 and 3/7 in x, 3/8 and 5/8 in y, 5/11 and 6/11 overall.
    assert collect_rows(audit_sources(make_corpus_df(spark, rows), min_docs=2)) == [
        ("en", "x", "pair", "y", 77_390_469, 1),
        ("en", "x", "term", "a", 13_315_798, 1),
        ("en", "y", "pair", "x", 77_390_469, 1),
        ("en", "y", "term", "b", 5_406_001, 1),
    ]


def test_scaled_counts_beyond_64_bits_do_not_overflow(spark):
    rows = [("a a a b", "en", "x"), ("a b b", "en", "y"), ("b", "en", "z")]
    result_df = audit_sources(make_corpus_df(spark, rows), min_docs=1, smoothing=10**13)
    assert_same_rows(result_df, expected_rows(rows, 1, smoothing=10**13))


def test_handles_empty_input(spark):
    assert audit_sources(make_corpus_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root, tmp_path):
    edge_case_rows = [
        (-1 - i, *row) for i, row in enumerate(make_edge_case_rows()[:-1])
    ]
    data_dir = write_documents(
        tmp_path, read_documents(data_root / "sf0.01") + edge_case_rows
    )
    assert_same_rows(
        source_divergences(spark, data_dir),
        run_reference_sql("source_divergences", data_dir),
    )


@pytest.mark.parametrize("width", [0, 1, 2, 3, 5, 64, 1000])
def test_forest_total_sums_over_all_positions(width):
    counts = np.random.default_rng(width).poisson(1, (3, width))
    forest = CountForest.of(counts)

    def score_pairs(left_nodes, right_nodes):
        return 10 * forest.counts[left_nodes] + forest.counts[right_nodes] ** 2 + 1

    assert (
        forest.total(2, 0, score_pairs) == (10 * counts[2] + counts[0] ** 2 + 1).sum()
    )


def test_forest_deduplicates_subtrees_and_scores_each_distinct_pair_once():
    forest = CountForest.of(np.array([[0, 1] * 2048, [0, 1] * 2048, [7] * 4096]))
    assert forest.roots[0] == forest.roots[1]
    assert forest.size == 3 + 2 * 12
    scored_pairs = []

    def score_pairs(left_nodes, right_nodes):
        scored_pairs.extend(
            zip(forest.counts[left_nodes], forest.counts[right_nodes], strict=True)
        )
        return forest.counts[right_nodes] - forest.counts[left_nodes]

    assert forest.total(0, 2, score_pairs) == 2048 * 13
    assert scored_pairs == [(0, 7), (1, 7)]
