"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import time
from itertools import combinations

import numpy as np
import pytest
import regex
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sirenlake.llm import (
    edit_similarity,
    line_blocks,
    line_crowds,
    line_dedup,
    line_prints,
)
from sirenlake.llm.edit_similarity import is_within_edit_distance, within_edits
from sirenlake.llm.line_dedup import dedup_lines
from sirenlake.llm.line_forms import normalize_lines
from sirenlake.llm.queries import deduplicated_lines
from sirenlake.operators.frames import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    find_python_operators,
    smallest_reachable,
    list_work_tables,
    write_documents,
)


def normal_form(line):
    return " ".join(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row, right_chars = offsets, np.array(list(right))
    for i, char in enumerate(left, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def expected_texts(texts, chars_per_edit=5):
    normalized_lines = {
        normal_form(line) for text in texts if text for line in text.split("\n")
    } - {""}
    edges = [
        (shorter, longer)
        for shorter, longer in combinations(sorted(normalized_lines, key=len), 2)
        if chars_per_edit * (len(longer) - len(shorter)) <= len(longer)
        and chars_per_edit * edit_distance(shorter, longer) <= len(longer)
    ]
    components = smallest_reachable(normalized_lines, edges)
    seen = set()

    def should_keep(line):
        component = components.get(normal_form(line))
        return component is None or (component not in seen and not seen.add(component))

    return edges, [
        text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts
    ]


def test_matches_brute_force_reference(spark):
    rng = random.Random(2)
    originals = [random_text(rng, rng.randint(20, 60)) for _ in range(12)]
    lines = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(3))
        for _ in range(150)
    ]
    lines += [f"the {line}" for line in originals] + [
        f"** {line.upper()}!\r" for line in originals
    ]
    # Lines with reordered words share many n-grams but exceed the edit distance threshold.
    lines += [" ".join(reversed(line.split())) for line in originals]
    lines += ["la " * repeats for repeats in range(1, 30)] + [
        "",
        "---",
        "Read more",
    ] * 20
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::40]) for start in range(40)] + EDGE_CASE_TEXTS
    texts += [random_text(rng, 40_000)] * 2

    docs_df = documents(spark, [*enumerate(texts), (7, texts[7]), (None, texts[0])])
    result_df = dedup_lines(docs_df)
    edges, expected = expected_texts(texts)
    assert len(edges) > 100
    expected_rows = [*enumerate(expected), (7, expected[7]), (None, texts[0])]
    assert_same_rows(result_df.select("doc_id", "text"), expected_rows)
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_removed_lines"]
    edge_case_df = result_df.where("doc_id IN (40, 41, 49)")
    assert collect_rows(
        edge_case_df, "doc_id", "n_lines", "n_removed_lines", "gone", "raw"
    ) == [
        (40, 0, 0, "gone", "raw"),
        (41, 1, 0, "gone", "raw"),
        (49, 1, 1, "gone", "raw"),
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_detects_single_character_edits_at_any_line_length(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdefgé日本", k=size)) for size in range(5, 50)]
    lines += [random_text(rng, size) for size in range(3, 60, 3)]
    # Inject a synthetic typo in the middle of each line.
    typos = [f"{line[: len(line) // 2]}q{line[len(line) // 2 + 1 :]}" for line in lines]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (lines, typos, [f"{line}q" for line in lines])
    ]
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    assert collect_rows(result_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, ""),
        (2, ""),
    ]


@pytest.mark.parametrize(("min_similarity", "chars_per_edit"), [(0.8, 5), (0.75, 4)])
def test_short_lines_match_brute_force_reference(spark, min_similarity, chars_per_edit):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abé", k=rng.randint(1, 14))) for _ in range(300)]
    edges, expected = expected_texts(texts, chars_per_edit)
    assert len(edges) > 20
    result_df = dedup_lines(
        documents(spark, enumerate(texts)), min_similarity=min_similarity
    )
    assert_same_rows(result_df.select("doc_id", "text"), list(enumerate(expected)))


def test_detects_long_near_duplicate_when_lowest_hash_words_differ(spark):
    words = random_text(random.Random(5), 600).split()
    sorted_by_hash = sorted(
        set(words), key=lambda word: xxhash.xxh64_intdigest(word.encode(), 42) ^ 2**63
    )
    # Inject synthetic typos only into the words with the smallest signed hashes.
    edited_words = [
        f"{word}q" if word in sorted_by_hash[:31] else word for word in words
    ]
    result_df = dedup_lines(
        documents(spark, enumerate(map(" ".join, (words, edited_words))))
    )
    assert collect_rows(result_df, "doc_id", "n_removed_lines") == [(0, 0), (1, 1)]


def with_typos(rng, line, percent):
    """Return the line with the given percentage of its characters replaced by synthetic typos."""
    chars = list(line)
    positions = [position for position, char in enumerate(line) if char != " "]
    for position in rng.sample(positions, len(line) * percent // 100):
        chars[position] = rng.choice("cjqwz")
    return "".join(chars)


def test_recall_under_scattered_typos(spark):
    rng = random.Random(6)
    min_recall = {5: 97, 10: 72, 15: 20, 20: 1}
    cases = [(size, percent) for size in (30, 80, 300) for percent in min_recall]
    lines_by_case = [
        [f"{random_text(rng, size)[: size - 1]}x" for _ in range(100)]
        for size, _ in cases
    ]
    lines_by_case.append(
        ["".join(rng.choices("日本語の文字列", k=400)) for _ in range(100)]
    )
    cases.append((400, 5))
    texts = [
        "\n".join(lines + [with_typos(rng, line, percent) for line in lines])
        for lines, (_, percent) in zip(lines_by_case, cases, strict=True)
    ]
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    recall = {
        cases[doc_id]: count
        for doc_id, count in collect_rows(result_df, "doc_id", "n_removed_lines")
    }
    print("Pairs found of 100, by line length and percent changed:", recall)
    assert all(
        min_recall[percent] <= count <= 100 for (_, percent), count in recall.items()
    )


def test_edit_distance_check_is_exact_at_threshold(spark):
    rng = random.Random(7)
    lines = [random_text(rng, rng.randint(1, 40)) for _ in range(60)]
    mutations = [
        lambda line: with_typos(rng, line, 15),
        lambda line: f"{random_text(rng, 3)} {replace_random_words(rng, line, 1)}",
        lambda line: line.replace(" ", "", 2),
        lambda line: " ".join(sorted(line.split())),
    ]
    pairs = [(line, mutate(line)) for line in lines for mutate in mutations]
    at_threshold = [
        (*ordered, int(edit_distance(*ordered)))
        for pair in pairs
        for ordered in (pair, pair[::-1])
    ]
    over_threshold = [
        (left, right, distance - 1)
        for left, right, distance in at_threshold
        if distance
    ]
    pairs_df = create_literal_df(
        spark, at_threshold + over_threshold, "one string, other string, allowed int"
    )
    assert_same_rows(within_edits(pairs_df), at_threshold)


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return a function that runs `is_within_edit_distance` on (left, right, max edits) tuples."""
    is_match = is_within_edit_distance(F.col("one"), F.col("other"), F.col("allowed"))

    def evaluate(cases):
        pairs_df = create_literal_df(
            spark, cases, "one string, other string, allowed int"
        )
        return [row[0] for row in pairs_df.select(is_match).collect()]

    return evaluate


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.text("abcé ", max_size=70), *[st.text("ab日", max_size=9)] * 2)
    )
)
def test_edit_distance_check_matches_levenshtein_reference(verdicts, parts):
    left = "".join(shared + suffix for shared, suffix, _ in parts)
    right = "".join(shared + suffix for shared, _, suffix in parts) + "."
    distance = int(edit_distance(left, right))
    cases = [
        (*pair, distance - delta)
        for pair in ((left, right), (right, left))
        for delta in (0, 1)
    ]
    assert verdicts(cases) == [True, False] * 2


def test_edit_distance_check_handles_maximum_allowed_shift(verdicts):
    rng, cases = random.Random(11), []
    for shift in range(1, 150, 4):
        line = "".join(rng.choices("abcdefgh", k=rng.randint(64, 700)))
        pair = "x" * shift + line, with_typos(rng, line, 12) + "y" * rng.randint(
            1, 2 * shift
        )
        distance = int(edit_distance(*pair))
        cases += [
            (*ordered, distance - delta)
            for ordered in (pair, pair[::-1])
            for delta in (0, 1)
        ]
    assert verdicts(cases) == [True, False] * (len(cases) // 2)


def test_skewed_block_keeps_all_members_and_is_spread_across_partitions(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    view_ids = np.arange(3000)
    block_keys = np.where(view_ids % 3, view_ids, 0)
    block_keys[2] = block_keys[1]
    blocks_df = create_literal_df(
        spark, zip(block_keys, view_ids), "block long, view long"
    )
    oversized_blocks = line_blocks._find_oversized_blocks(blocks_df)
    explode_pair_expr = "explode(array(one.view, other.view)) AS view"
    regular_df = line_blocks._pair_within_blocks(
        blocks_df, oversized_blocks, 10
    ).selectExpr("false AS is_crowded", "block", explode_pair_expr)
    oversized_df = line_blocks._get_oversized_block_members(
        blocks_df, oversized_blocks
    ).selectExpr("true", "explode(blocks)", "view")
    result_pdf = (
        regular_df.union(oversized_df)
        .withColumn("shard", F.spark_partition_id() % 10)
        .toPandas()
    )
    assert result_pdf["shard"].value_counts().max() < 150
    members_by_block = result_pdf.groupby(["is_crowded", "block"])["view"]
    assert [(key[0], sorted(members)) for key, members in members_by_block] == [
        (False, [1, 2]),
        (True, list(range(0, 3000, 3))),
    ]


def test_edit_distance_check_avoids_quadratic_time_on_long_similar_lines(spark):
    rng = random.Random(8)
    line = random_text(rng, 100_000)
    pair = f"first {line}", f"{with_typos(rng, line, 5)} last", len(line) // 5
    start_time = time.monotonic()
    pairs_df = create_literal_df(spark, [pair], "one string, other string, allowed int")
    assert within_edits(pairs_df).count() == 1
    assert time.monotonic() - start_time < 60


def test_long_lines_match_despite_typos_or_shifts_without_false_candidates(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(10), []
    vocabulary = random_text(rng, 600).split()
    lines = [" ".join(rng.choices(vocabulary, k=3000)) for _ in range(12)]
    lines += [with_typos(rng, lines[0], 5), f"{random_text(rng, 400)} {lines[1]}"]

    def within_edits_spy(pairs_df):
        candidate_counts.append(pairs_df.count())
        return within_edits(pairs_df)

    monkeypatch.setattr(line_dedup, "within_edits", within_edits_spy)
    result_df = dedup_lines(documents(spark, enumerate(lines)))
    assert collect_rows(result_df.where("n_removed_lines > 0"), "doc_id") == [
        (12,),
        (13,),
    ]
    assert sum(candidate_counts) == 2


def test_line_normalization_matches_reference(spark):
    rng = random.Random(9)
    characters = (
        "aZ7 \t.-\xe9\xa0日\N{COMBINING ACUTE ACCENT}\N{POLICE CAR}\U0001d400  "
    )
    lines = ["".join(rng.choices(characters, k=rng.randrange(9))) for _ in range(2000)]
    normalized_df = create_literal_df(spark, zip(lines), "line string").select(
        normalize_lines(F.col("line"))
    )
    assert [row[0] for row in normalized_df.collect()] == list(map(normal_form, lines))
    lines += ["ΟΔΟΣ, ΣΤΟΑ", "İz", "ǅ Ÿ"]
    index_rows = line_dedup._build_line_index(
        documents(spark, [(0, "\n".join(lines))])
    ).collect()
    normalized_by_line = {row.line: row.form for row in index_rows if row.form}
    normalized_by_position = {
        row.position: normalized_by_line[row.line] for row in index_rows
    }
    assert [normalized_by_position.get(i, "") for i in range(len(lines))] == list(
        map(normal_form, lines)
    )


def make_overlapping_lines(rng, count):
    """Generate mostly dissimilar lines with a shared prefix, plus a near-duplicate of every tenth."""
    passage = random_text(rng, 12)
    lines = [f"{passage} {random_text(rng, 7)}" for _ in range(count)]
    return lines + [f"{line}q" for line in lines[::10]]


@pytest.mark.parametrize("lines_per_slice", [4096, 16])
def test_overlapping_lines_do_not_shuffle_text_for_every_pair(
    spark, monkeypatch, lines_per_slice
):
    texts = make_overlapping_lines(random.Random(12), 90)
    candidate_counts = []

    def within_edits_spy(pairs_df):
        candidate_counts.append(pairs_df.count())
        return within_edits(pairs_df)

    monkeypatch.setattr(line_dedup, "within_edits", within_edits_spy)
    monkeypatch.setattr(line_crowds, "_LINES_PER_SLICE", lines_per_slice)
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    edges, expected = expected_texts(texts)
    assert len(edges) >= 9
    assert_same_rows(result_df.select("doc_id", "text"), list(enumerate(expected)))
    assert sum(candidate_counts) < 10 * len(texts)


def test_batched_pair_verification_is_exact(spark, monkeypatch):
    rng, lines = random.Random(13), []
    for size in [0, 1, 63, 64, 65, 128, *range(2, 250, 2)]:
        line = "".join(rng.choices("abé日 ", k=size))
        position = rng.randint(0, size)
        insertion = "x" * rng.randrange(12)
        variants = (
            insertion + line[size // 9 :],
            line[:position] + insertion + line[position + 5 :],
            line[::-1],
        )
        lines += [
            text
            for variant in variants
            for text in (line + "a" * 32, variant[:200] + "ab" * 16)
        ]
    line_indices = np.arange(len(lines))
    distances = np.array(
        [edit_distance(*lines[i : i + 2]) for i in line_indices[::2]]
    ).repeat(2)
    line_indices, max_edits = np.tile(line_indices, 20), np.tile(
        np.concatenate([distances, distances - 1]), 10
    )
    monkeypatch.setattr(edit_similarity, "within_edits", None)
    rows = [
        (row_id // 64, row_id, lines[i], max_edits[row_id])
        for row_id, i in enumerate(line_indices)
    ]
    batches_df = create_literal_df(
        spark, rows, "bundle long, line long, form string, allowed int"
    )
    edges_df = edit_similarity.find_similar_pairs(
        batches_df, F.expr("one.line ^ other.line = 1")
    )
    match_counts = np.bincount(
        [edge.src for edge in edges_df.collect()], minlength=len(line_indices)
    )
    assert match_counts.tolist() == ([True] * len(lines) + [False] * len(lines)) * 10


def test_bottom_k_hashes_are_correct_with_duplicates(spark):
    rng = np.random.default_rng(14)
    hash_pools = [
        rng.integers(2**32, size=size, dtype=np.uint32) for size in (1, 50, 90, 5000)
    ]
    segments = [
        rng.choice(pool, size) for pool in hash_pools for size in (1, 80, 107, 3000)
    ]
    signed_hashes = [
        (segment.astype(np.int64) - 2**31).tolist() for segment in segments
    ]
    rows = [
        (view_id, 1, len(hashes), hashes)
        for view_id, hashes in enumerate(signed_hashes)
    ]
    views_df = create_literal_df(
        spark, rows, "view long, copies long, length int, hashes array<int>"
    )

    def explode_hashes(df):
        positions_df = df.selectExpr("*", "explode(sequence(1, length)) AS at")
        return positions_df.withColumn("hash", F.expr("element_at(hashes, at)"))

    result_df = line_prints._compute_bottom_k_hashes(views_df, explode_hashes, 80, 3)
    sketches = [row.voters for row in result_df.orderBy("view").collect()]
    expected = [np.unique(segment)[:80].tolist() for segment in segments]
    assert [
        [hash_value + 2**31 for hash_value in sketch] for sketch in sketches
    ] == expected


def test_work_tables_are_deleted_before_result_is_read(spark):
    tables_before = list_work_tables(spark)
    result_df = dedup_lines(
        documents(spark, enumerate(["one line\nanother", "One line!"]))
    )
    assert list_work_tables(spark) == tables_before
    assert collect_rows(result_df, "doc_id", "text") == [
        (0, "one line\nanother"),
        (1, ""),
    ]


def test_multi_pass_search_and_verification_find_all_matches(spark, monkeypatch):
    texts = make_overlapping_lines(random.Random(15), 40)
    monkeypatch.setattr(line_blocks, "_MIN_BLOCKS_PER_PASS", 600)
    monkeypatch.setattr(line_blocks, "BLOCKS_PER_SHARD", 100)
    monkeypatch.setattr(line_dedup, "_MIN_CHARS_PER_PASS", 5000)
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    assert_same_rows(
        result_df.select("doc_id", "text"), list(enumerate(expected_texts(texts)[1]))
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_finds_all_matches_in_regular_and_oversized_blocks(spark, monkeypatch, crowd):
    rng = random.Random(16)
    passage = random_text(rng, 18)
    texts = [
        f"{random_text(rng, 3)} {passage} {random_text(rng, 4)}" for _ in range(40)
    ]
    monkeypatch.setattr(line_blocks, "_VIEWS_PER_COUNTED", 1)
    monkeypatch.setattr(line_blocks, "_CROWD", crowd)
    monkeypatch.setattr(line_crowds, "_LINES_PER_SLICE", 16)
    monkeypatch.setattr(line_crowds, "_LINES_PER_BUNDLE_SIDE", 4)
    edges, expected = expected_texts(texts)
    assert 10 < len(edges) < 200
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "text"), list(enumerate(expected)))


def test_query_needs_no_python_workers_for_oversized_blocks_or_repetitive_lines(
    spark, tmp_path
):
    texts = [*make_overlapping_lines(random.Random(17), 90), "a" * 900, "a" * 901]
    data_dir = write_documents(
        tmp_path, [(*row, "en", "web") for row in enumerate(texts)]
    )

    def run_query():
        result_df = deduplicated_lines(spark, data_dir).select("doc_id", "text")
        assert_same_rows(result_df, list(enumerate(expected_texts(texts)[1])))

    assert find_python_operators(spark, run_query) == set()
