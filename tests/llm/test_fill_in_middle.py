"""Tests for fill-in-the-middle against a pure Python reference, including exact round trips."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sirenlake.llm.fill_in_middle import InfillConfig, fill_in_middle, restore_text
from sirenlake.llm.queries import infilled_texts
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_documents,
    run_reference_sql,
    write_documents,
)

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "char": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}
RESULT_COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]


def expected(doc_id, text, config):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    split_hash_a, split_hash_b, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)
    )
    has_sentinel = any(sentinel in text for sentinel in config.marks)
    if (
        not text
        or doc_id is None
        or has_sentinel
        or sample_hash % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    segments = [
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    ]
    prefix, middle, suffix = map(str.__add__, config.marks, segments)
    if order_hash % 100 < config.suffix_first_percent:
        return (
            len(units),
            "spm",
            len(segments[0]),
            len(segments[1]),
            suffix + prefix + middle,
        )
    return (
        len(units),
        "psm",
        len(segments[0]),
        len(segments[1]),
        prefix + suffix + middle,
    )


def make_edge_case_texts():
    """Generate texts that mix letters, multibyte characters and sentinel token fragments."""
    rng = random.Random(11)
    fragments = [
        *"aZz@[`{ \n<>PSM\xe9日\N{POLICE CAR}",
        "\r\n",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
    ]
    return [
        *random_texts,
        *EDGE_CASE_TEXTS,
        "a <P> b",
        "<S>",
        "x<M>",
        "[PRE] x",
        random_text(rng, 250_000),
    ]


@pytest.mark.parametrize(
    "infilling",
    [
        InfillConfig(),
        InfillConfig(unit="char", percent=100, suffix_first_percent=50, seed=7),
        InfillConfig(
            unit="line", prefix_mark="[PRE]", suffix_mark="[SUF]", middle_mark="▁MID"
        ),
    ],
)
def test_matches_python_reference_and_round_trips(spark, infilling):
    rows = list(enumerate(make_edge_case_texts(), start=-20))
    rows += [rows[5], (None, "no id"), (2**63 - 1, "the last id")]
    result_df = fill_in_middle(documents(spark, rows), infilling)
    restored_col = restore_text(F.col("output"), F.col("form"), infilling)
    expected_rows = [
        (doc_id, *expected(doc_id, text, infilling), text or "")
        for doc_id, text in rows
    ]
    assert {row[2] for row in expected_rows} == {"plain", "psm", "spm"}
    assert_same_rows(
        result_df.select("doc_id", *RESULT_COLUMNS, restored_col), expected_rows
    )


def test_preserves_extra_columns_and_overwrites_colliding_ones(spark):
    docs_df = documents(spark, [(1, "one two three")])
    docs_df = docs_df.withColumns({"result": F.lit("mine"), "form": F.lit(7)})
    result_df = fill_in_middle(docs_df, InfillConfig(percent=0))
    assert result_df.columns == [*docs_df.drop("form").columns, *RESULT_COLUMNS]
    assert collect_rows(result_df, "result", *RESULT_COLUMNS) == [
        ("mine", 5, "plain", None, None, "one two three")
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_handles_empty_and_null_input(spark, texts):
    result_df = fill_in_middle(documents(spark, enumerate(texts)))
    assert collect_rows(result_df, *RESULT_COLUMNS) == [
        (0, "plain", None, None, "")
    ] * len(texts)


@pytest.mark.parametrize(
    "choice",
    [
        {"unit": "page"},
        {"prefix_mark": "<S>"},
        {"middle_mark": "##"},
        {"suffix_mark": ""},
    ],
)
def test_rejects_invalid_or_irreversible_config(choice):
    with pytest.raises(ValueError):
        InfillConfig(**choice)


def test_query_matches_reference_sql(spark, data_root, tmp_path):
    rows = read_documents(data_root / "sf0.001") + list(
        enumerate(make_edge_case_texts(), start=-1000)
    )
    data_dir = write_documents(tmp_path, rows)
    assert_same_rows(
        infilled_texts(spark, data_dir), run_reference_sql("infilled_texts", data_dir)
    )
