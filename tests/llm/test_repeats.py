"""Tests for exact byte and passage deduplication and their data structures, against brute force."""

import heapq
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sirenlake.llm import anchors, external
from sirenlake.llm.arrays import Texts, window_starts
from sirenlake.llm.external import DiskQueue, Workspace
from sirenlake.llm.induced_sort import build_suffix_array
from sirenlake.llm.parcels import FAN_OUT, ShardRouter
from sirenlake.llm.substring_dedup import dedup_passages, edge_labels, fit_partitioner
from sirenlake.llm.suffix_dedup import dedup_bytes
from tests.compare import collect_records, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)


def make_corpus(length):
    """Generate texts that fully or partly repeat passages of about `length` words, within and across texts."""
    rng = random.Random(length)
    passages = [
        random_text(rng, rng.randint(length - 1, 3 * length)) for _ in range(15)
    ]

    def sample_segment():
        passage = rng.choice(passages)
        suffix = passage[rng.randrange(len(passage)) :]
        return rng.choice(
            [
                passage,
                suffix,
                replace_random_words(rng, passage, 1),
                random_text(rng, length),
            ]
        )

    texts = [
        rng.choice(" \n").join(sample_segment() for _ in range(rng.randrange(5)))
        for _ in range(90)
    ]
    repeated = random_text(rng, 2 * length)
    long_text = random_text(rng, 60_000)
    texts += [
        *EDGE_CASE_TEXTS,
        f"{repeated} x {repeated}",
        long_text,
        long_text[200_000:],
        *[passages[0]] * 40,
    ]
    texts += [
        "z " * 36,
        "y " * 35,
        "ab" * 400,
        "ba" * 30,
        "q" * 50,
        "q" * 49,
        "q" * 300,
    ]
    rng.shuffle(texts)
    return dict(zip(range(-20, 10**12, 7), texts))


def outcome(items, starts, window):
    mask = [False] * len(items)
    for start in starts:
        mask[start : start + window] = [True] * window
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(items)), mask.__getitem__)
        if is_removed
    ]
    spans = [{"start": run[0], "length": len(run)} for run in runs]
    return (
        len(items),
        spans,
        [item for item, is_removed in zip(items, mask) if not is_removed],
    )


def sliding_windows(items, window):
    return [items[start : start + window] for start in range(len(items) - window + 1)]


def collect_by_doc_id(df):
    return {row.pop("doc_id"): tuple(row.values()) for row in collect_records(df)}


@pytest.mark.parametrize(
    ("window", "workspace"),
    [(50, Workspace()), (50, Workspace(4096, 500)), (7, Workspace())],
)
def test_removes_byte_spans_seen_in_earlier_documents(spark, window, workspace):
    texts = {
        n: text and text[: 5000 if window < 50 else None]
        for n, text in make_corpus(10).items()
    }
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        ngrams = sliding_windows(data, window)
        size, spans, retained = outcome(
            data, [i for i, ngram in enumerate(ngrams) if ngram in seen], window
        )
        expected[doc_id] = size, spans, bytes(retained)
        seen.update(ngrams)
    docs = documents(spark, texts.items())
    deduped_df = dedup_bytes(
        docs, window=window, shard_bytes=100_000, workspace=workspace
    )
    assert collect_by_doc_id(deduped_df) == expected


@pytest.mark.parametrize("window", [35, 3])
def test_removes_all_occurrences_of_repeated_passages(spark, window):
    texts = make_corpus(35)
    words_by_doc = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    counts = Counter(
        ngram
        for words in words_by_doc.values()
        for ngram in sliding_windows(words, window)
    )
    expected = {}
    for doc_id, words in words_by_doc.items():
        starts = [
            i
            for i, ngram in enumerate(sliding_windows(words, window))
            if counts[ngram] > 1
        ]
        size, spans, retained = outcome(words, starts, window)
        expected[doc_id] = size, spans, b" ".join(retained).decode()
    docs = documents(spark, texts.items())
    assert (
        collect_by_doc_id(dedup_passages(docs, window=window, shard_bytes=20_000))
        == expected
    )


@pytest.mark.parametrize("dedup", [dedup_bytes, dedup_passages])
def test_multi_stage_shuffle_matches_direct_shuffle(spark, monkeypatch, dedup):
    docs = documents(spark, make_corpus(35).items())
    expected = collect_by_doc_id(dedup(docs, shard_bytes=40_000))
    monkeypatch.setattr(anchors, "FAN_OUT", 3)
    assert anchors.ShardedTexts(docs, 40_000).sharding.count > 3**2
    assert collect_by_doc_id(dedup(docs, shard_bytes=40_000)) == expected


def test_shuffle_bytes_per_batch_are_stable_across_shard_counts():
    rng = np.random.default_rng(6)
    records = pa.record_batch(
        {name: rng.integers(2**62, size=200_000) for name in "ab"}
    )

    def measure_shuffle_bytes(num_shards):
        shuffle_blocks = ShardRouter(num_shards).send(
            records, rng.integers(num_shards, size=len(records))
        )
        assert len(shuffle_blocks) <= FAN_OUT
        return shuffle_blocks.nbytes

    assert max(
        map(measure_shuffle_bytes, [250, 60_000, 8_000_000])
    ) < 1.3 * measure_shuffle_bytes(40)


def test_handles_null_ids_and_duplicate_rows(spark):
    rng = random.Random(4)
    text_a = random_text(rng, 40)
    text_b = random_text(rng, 40)
    docs = documents(
        spark,
        [
            (None, text_a),
            (None, text_a),
            (0, text_a),
            (1, text_b),
            (1, text_b),
            (2, text_b),
        ],
    )
    assert collect_rows(dedup_bytes(docs).selectExpr("doc_id", "string(kept)")) == [
        *[(0, text_a), (1, text_b), (1, text_b), (2, "")],
        *[(None, text_a)] * 2,
    ]
    assert collect_rows(dedup_passages(docs), "doc_id", "kept") == [
        *[(0, text_a), (1, ""), (1, ""), (2, "")],
        *[(None, text_a)] * 2,
    ]


@pytest.mark.parametrize("dedup", [dedup_bytes, dedup_passages])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, dedup, rows):
    assert collect_rows(dedup(documents(spark, rows)), "doc_id", "spans") == [
        (n, []) for n, _ in rows
    ]


def test_partitioner_extends_hot_prefix_to_avoid_skew(spark):
    texts = [" ".join(f"hot w{doc}x{n}" for n in range(500)) for doc in range(20)]
    depths = (1, 3, 8, 35)
    partitioner = fit_partitioner(documents(spark, enumerate(texts)), depths, groups=10)
    words = Texts.of(pa.array(texts)).words()
    starts, _ = window_starts(words.bounds, 35)
    sizes = np.bincount(
        partitioner.groups_of(edge_labels(words.hashes(), starts, depths))
    )
    assert len(partitioner.frequent) == 1
    assert sizes.max() < 1.2 * sizes.mean()


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4), st.booleans())
def test_induced_sort_builds_suffix_and_lcp_arrays(symbols, repeats, on_disk):
    text = [*symbols * repeats, 0]
    suffix_array, lcp = build_suffix_array(
        np.array(text), 4, Workspace(64, 7) if on_disk else Workspace()
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_disk_queue_spills_and_pops_in_heap_order(monkeypatch):
    spill_files = []
    open_file = external._scratch_file
    monkeypatch.setattr(
        external,
        "_scratch_file",
        lambda: spill_files.append(open_file()) or spill_files[-1],
    )
    queue = DiskQueue(2, 100, Workspace(resident_bytes=2000))
    heap = []

    def pop_and_verify(count):
        rows = queue.peek(count)
        assert rows.tolist() == [heapq.heappop(heap) for _ in rows]
        queue.pop(len(rows))
        return len(rows)

    for keys in np.sort(np.random.default_rng(5).permutation(5000).reshape(50, 100)):
        queue.push(np.stack([keys, -keys], axis=1))
        for key in keys.tolist():
            heapq.heappush(heap, [key, -key])
        assert pop_and_verify(30)
    while pop_and_verify(70):
        pass
    assert not heap
    assert len(spill_files) > 10
