"""Round-trip tests for sequence packing, checked against the tokenizer's token IDs."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sirenlake.llm.pack_plan import (
    enumerate_exact_packs,
    nonnegative_least_squares,
    plan_packs,
)
from sirenlake.llm.packing import (
    ID_TYPE,
    build_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from sirenlake.llm.queries import packed_pieces
from sirenlake.llm.tokens import Encoder
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_documents

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER = str(TOKENIZER_DIR / "byte_bpe_50k.json")
PAD_ID = 70_000

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x85",
    "\x1c",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    "ll",
    "the",
    "é",
    "ß",
    "12",
    "!?",
    "<|endoftext|>",
    "日本",
    "\N{POLICE CAR}",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (TOKENIZER_DIR / request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_every_token_is_packed_exactly_once(spark):
    rng = random.Random(17)
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER)
    texts = [random_text(rng, int(rng.lognormvariate(4, 1))) for _ in range(600)]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, random_text(rng, 30_000), *[texts[0]] * 200]
        )
    )
    rows += [rows[1], (None, texts[2])]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), BYTE_LEVEL_TOKENIZER, window=1024, end_id=1
    )
    packed_df = pack_pieces(chunks_df, window=1024)
    sequence_rows = collect_rows(
        build_sequences(packed_df, window=1024, pad_id=PAD_ID), "sequence_id", "ids"
    )
    assert [sequence_id for sequence_id, _ in sequence_rows] == list(
        range(len(sequence_rows))
    )
    sequences = [np.frombuffer(ids, ID_TYPE).tolist() for _, ids in sequence_rows]

    expected = Counter()
    actual = Counter()
    token_counts = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 1024])
            for start in range(0, len(ids), 1024)
        )
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids] += 1
    assert actual == expected
    for sequence_id, ids in enumerate(sequences):
        num_tokens = token_counts[sequence_id]
        assert ids[num_tokens:] == [PAD_ID] * (
            0 if num_tokens.bit_count() == 1 else 1024 - num_tokens
        )
    assert token_counts.total() > 0.97 * 1024 * len(sequences)


def test_handles_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), BYTE_LEVEL_TOKENIZER, window=64, end_id=1
    )
    assert pack_pieces(chunks_df, window=64).isEmpty()


def test_padding_overhead_is_low_on_sample_data(spark, data_root):
    packed_df = packed_pieces(spark, str(data_root / "sf0.01"))
    token_counts = [
        length
        for _, length in collect_rows(packed_df.groupBy("sequence_id").sum("length"))
    ]
    assert max(token_counts) == 2048
    assert np.mean(token_counts) > 0.99 * 2048


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_exactly_once(histogram):
    assigned = Counter()
    for pack, repeats in plan_packs(histogram, 24, 3).items():
        assert sum(pack) <= 24
        assigned.update({length: pack.count(length) * repeats for length in pack})
    assert assigned == histogram


def test_least_squares_finds_optimal_packing_where_greedy_fails():
    assert plan_packs({5: 1000, 4: 1000, 3: 3000, 2: 1000}, 10, 3).total() == 2000


def test_enumerates_exact_packs():
    assert list(enumerate_exact_packs(5, 3)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


def test_least_squares_satisfies_optimality_conditions():
    rng = np.random.default_rng(18)
    matrix = rng.random((30, 80))
    target = rng.random(30)
    solution = nonnegative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() == 0
    assert gradient.max() < 1e-8
    assert np.abs(gradient[solution > 0]).max() < 1e-8


def test_chunk_checksums_match_tokenizer_output(spark, data_root):
    data_dir = data_root / "sf0.001"
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER)
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text, *_ in read_documents(data_dir)
    }
    chunks = collect_rows(
        packed_pieces(spark, str(data_dir)), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in chunks) == sum(
        map(len, ids_by_doc.values())
    )
    for doc_id, start, length, checksum in chunks:
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length].tobytes()
        )
