"""Tests for keyed tables: merges, layout, failed writes, change feeds and incremental counts."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sirenlake.lake.spec import TableSpec
from sirenlake.lake.table import (
    POINTER_FILE,
    ConcurrentWriteError,
    Table,
    existing_value,
)
from sirenlake.operators import materialize
from sirenlake.operators.frames import count_by, create_literal_df
from sirenlake.operators.keys import MAX_INLINE_KEYS
from sirenlake.operators.rules import DuplicateKeyError
from sirenlake.streaming.changes import process_changes, refresh_counts
from tests.compare import collect_rows
from tests.records import at

ITEMS = TableSpec("test", "items", "made_up", ("name",), "name string, size int")
DATED_ITEMS = replace(ITEMS, schema=f"{ITEMS.schema}, time timestamp", dated_by="time")
EVOLVING_ITEMS = replace(ITEMS, grows=True)
SIZES = TableSpec("test", "sizes", "items", ("size",), "size int, items bigint")


@pytest.fixture
def items(spark):
    """Return a factory for item DataFrames that uses each size as the row's timestamp month."""
    time_col = F.expr("make_timestamp(2025, size, 1, 0, 0, 0)")
    return lambda **sizes: create_literal_df(
        spark, sizes.items(), ITEMS.schema
    ).withColumn("time", time_col)


def test_unwritten_table_is_empty_with_declared_schema(lake):
    assert lake.read(ITEMS).dtypes == [("name", "string"), ("size", "int")]
    assert lake.read(ITEMS).isEmpty()


@pytest.mark.parametrize("spec", [ITEMS, EVOLVING_ITEMS, DATED_ITEMS])
def test_merge_upserts_rows_and_preserves_created_at(lake, items, spec):
    replace(lake, run_time=at(0)).table(spec).merge(items(a=1, b=2))
    table = replace(lake, run_time=at(5)).table(spec)
    assert table.merge(items(a=1, b=None, c=3)) == 2
    assert collect_rows(
        table.read(lineage=True), "name", "size", "_created_at", "_updated_at"
    ) == [
        ("a", 1, at(0), at(0)),
        ("b", None, at(0), at(5)),
        ("c", 3, at(5), at(5)),
    ]
    assert table.merge(table.read()) == 0
    pointer_file, *load_dirs = sorted(
        path.name for path in Path(lake.root, "test", "items").iterdir()
    )
    assert (pointer_file, len(load_dirs)) == (POINTER_FILE, 2)


def test_merge_rewrites_only_partitions_with_updated_rows(lake, items):
    table = lake.table(DATED_ITEMS)
    table.merge(items(a=1, b=2, c=2, d=3))
    january, february, march = table.snapshot().folders
    table.merge(items(a=1, b=4, e=3))
    assert {january, february, march} & set(table.snapshot().folders) == {
        january,
        march,
    }
    assert collect_rows(table.read(), "name", "size") == [
        ("a", 1),
        ("b", 4),
        ("c", 2),
        ("d", 3),
        ("e", 3),
    ]


def test_small_table_is_compacted_into_one_directory(lake, items):
    table = lake.table(ITEMS)
    for batch_df in (items(a=1), items(b=2), items(b=3)):
        table.merge(batch_df)
    table.merge(items(a=1), batch=7)
    table.merge(items(a=9), batch=7)
    assert collect_rows(table.read()) == [("a", 1), ("b", 3)]
    assert (len(table.snapshot().folders), table.snapshot().batch) == (1, 7)


def test_inserting_existing_keys_skips_commit(lake, items):
    table = lake.table(ITEMS)
    table.insert_new(items(a=1))
    load_id = table.snapshot().load
    assert table.insert_new(items(a=2)) == 0
    assert table.snapshot().load == load_id
    assert collect_rows(table.read()) == [("a", 1)]


@pytest.mark.parametrize("spec", [ITEMS, EVOLVING_ITEMS, DATED_ITEMS])
def test_key_check_rejects_duplicate_keys(lake, items, spec):
    table = lake.table(replace(spec, check_key=True))
    with pytest.raises(DuplicateKeyError):
        table.merge(items(a=1).union(items(a=2)))
    assert table.snapshot().load is None


def test_merge_expressions_can_reference_existing_values(lake, items):
    table = lake.table(ITEMS)
    table.merge(items(a=5, b=5))
    assignments = {"size": F.col("size") + F.zeroifnull(existing_value("size"))}
    table.merge(
        items(a=1, b=9, c=2),
        update_if=F.col("size") > existing_value("size"),
        values=assignments,
    )
    assert collect_rows(table.read()) == [("a", 5), ("b", 14), ("c", 2)]


def test_dataframe_keeps_its_snapshot_after_overwrite(lake, items):
    table = lake.table(ITEMS)
    table.merge(items(a=1))
    snapshot_df = table.read()
    table.replace(items(b=2))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


@pytest.mark.parametrize("spec", [ITEMS, DATED_ITEMS])
def test_failure_before_commit_leaves_table_unchanged(
    lake, items, fail_next_commit, spec
):
    table = lake.table(spec)
    table.merge(items(a=1))
    fail_next_commit("items")
    with pytest.raises(InterruptedError):
        table.merge(items(a=2, b=2))
    assert collect_rows(table.read(), "name", "size") == [("a", 1)]
    table.merge(items(a=2, b=2))
    assert collect_rows(table.read(), "name", "size") == [("a", 2), ("b", 2)]


def test_concurrent_write_conflict_rejects_later_commit(lake, items, monkeypatch):
    slow_writer = lake.table(ITEMS)
    original_commit = Table._commit

    def commit_after_concurrent_write(*args):
        lake.table(ITEMS).merge(items(a=1))
        original_commit(slow_writer, *args)

    monkeypatch.setattr(slow_writer, "_commit", commit_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.merge(items(a=2))
    assert collect_rows(slow_writer.read()) == [("a", 1)]


@pytest.mark.parametrize("broadcast_bytes", [0, materialize.BROADCAST_LIMIT_BYTES])
def test_large_merge_is_correct_with_and_without_broadcast(
    lake, items, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    existing = {f"k{n}": n % 2 + 1 for n in range(3 * MAX_INLINE_KEYS)}
    batch = {f"k{n}": 2 for n in range(2 * MAX_INLINE_KEYS, 4 * MAX_INLINE_KEYS)}
    lake.table(DATED_ITEMS).merge(items(**existing))
    assert lake.table(DATED_ITEMS).merge(items(**batch)) == 1.5 * MAX_INLINE_KEYS
    assert collect_rows(lake.read(DATED_ITEMS), "name", "size") == sorted(
        (existing | batch).items()
    )


def test_change_feed_delivers_each_committed_change_once(lake, items, fail_next_commit):
    def consume_changes():
        rows = []
        process_changes(
            lake,
            DATED_ITEMS,
            SIZES,
            lambda changes: rows.extend(changes.latest().collect()),
        )
        return sorted((row.name, row.size, row.withdrawn) for row in rows)

    table = lake.table(DATED_ITEMS)
    assert consume_changes() == []
    table.merge(items(a=1, b=1, c=1))
    assert consume_changes() == [("a", 1, False), ("b", 1, False), ("c", 1, False)]

    fail_next_commit("items")
    with pytest.raises(InterruptedError):
        table.merge(items(never=1))
    for batch_df in (items(a=2, b=None, d=4), items(a=3, d=None)):
        table.merge(batch_df, remove_if=F.isnull("size"))
    assert consume_changes() == [("a", 3, False), ("b", None, True), ("d", None, True)]
    assert consume_changes() == []


def count_sizes(lake):
    refresh_counts(
        lake,
        DATED_ITEMS,
        SIZES,
        lambda df: count_by(df, "size", name="items"),
        ["size"],
    )
    return collect_rows(lake.read(SIZES))


def test_refresh_after_backfill_does_not_double_count(spark, lake, items):
    lake.table(DATED_ITEMS).merge(items(a=1))
    assert count_sizes(lake) == [(1, 1)]
    lake.table(DATED_ITEMS).merge(items(b=1))
    lake.table(SIZES).replace(create_literal_df(spark, [(1, 2)], SIZES.schema))
    assert count_sizes(lake) == [(1, 2)]


def test_random_merges_match_reference_dict(lake, items):
    rng = random.Random(7)
    table = lake.table(DATED_ITEMS)
    expected = {f"k{n}": n % 4 + 1 for n in range(60)}
    table.merge(items(**expected))

    for step in range(12):
        batch = {
            f"k{rng.randrange(55, 65)}": rng.choice([None, 1, 5, 6]) for _ in range(6)
        }
        table.merge(items(**batch), remove_if=F.isnull("size"))
        expected = {
            name: size for name, size in (expected | batch).items() if size is not None
        }
        assert collect_rows(table.read(), "name", "size") == sorted(expected.items())
        if step % 3 == 2:
            assert count_sizes(lake) == sorted(Counter(expected.values()).items())
