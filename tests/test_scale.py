"""Tests for query plan and session properties that matter on a large cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sirenlake import registry
from sirenlake.analytics import addresses, links
from sirenlake.feeds import CALLS, FEEDS
from sirenlake.functions.times import Period
from sirenlake.lake import catalog
from sirenlake.lake.table import existing_value
from sirenlake.layers import facts
from sirenlake.operators.keys import KeySet
from sirenlake.plans.single_tables import silver_population
from sirenlake.plans.views import DerivedTables
from sirenlake.reports.offenses import top_categories
from sirenlake.reports.summary import period_records, period_summary
from sirenlake.session import get_shared_dir
from tests.compare import collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_feed_is_column_pruned_and_partially_deduplicated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(DerivedTables(spark, sample_dir).calls_by_hour_day)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = {column.split(":")[0] for column in read_schema.split(",")}
    assert columns == {"delivery_id", "received_at", "incident_number", "datetime"}
    assert "row_number(), 1, Partial" in plan


def test_area_assignment_avoids_shuffles_and_python_udfs(sample_lake, plan_of):
    calls = sample_lake.read(catalog.SILVER[CALLS])
    plan = plan_of(
        facts.with_call_keys(calls, sample_lake.read(catalog.DIM_NEIGHBORHOOD))
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|NestedLoop|Cartesian|Python", plan)


def test_table_read_has_no_join_or_shuffle(sample_lake, plan_of):
    assert not re.search("Join|Exchange", plan_of(sample_lake.read(catalog.FACT_CRIME)))


@pytest.mark.parametrize(
    ("size", "narrowed_by"), [(1, "EqualTo"), (20, "In"), (5000, "LeftSemi")]
)
def test_merge_sorts_only_matching_stored_keys(
    spark, sample_lake, plan_of, size, narrowed_by
):
    batch_df = spark.range(size).selectExpr("string(id) AS event_id")
    snapshot = sample_lake.table(catalog.FACT_CALLS).snapshot()
    matched_df = snapshot.matching(batch_df.hint("merge"), KeySet.of(batch_df))
    plan = plan_of(
        matched_df.select(
            "event_id", existing_value("_digest"), existing_value("_folder")
        )
    )
    assert re.search(
        rf"PushedFilters: .*{narrowed_by}\(|BroadcastHashJoin {narrowed_by}", plan
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<event_id:string,_digest:bigint>"
    ]


@pytest.mark.parametrize(("name", "jobs"), [("bronze_calls", 3), ("silver_crime", 3)])
def test_initial_load_writes_once_without_reading_back(
    spark, sample_dir, lake, name, jobs
):
    sc = spark.sparkContext
    sc.setJobGroup(name, "counted")
    try:
        registry.all_queries()[name](spark, sample_dir, lake)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(name)) == jobs


def test_census_codegen_compiles_without_fallback(spark, sample_dir, lake):
    spark.conf.set("spark.sql.codegen.fallback", False)
    try:
        for _ in ("first load", "merge"):
            assert not silver_population(spark, sample_dir, lake).isEmpty()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_monthly_reports_prune_other_partitions(spark, sample_lake):
    for report in (period_summary, period_records):
        files = report(spark, sample_lake.root, Period.of_month(2024, 12)).inputFiles()
        assert set(re.findall(r"period=([^/]+)", " ".join(files))) == {"2024-12"}


@pytest.mark.parametrize(
    "name",
    [
        *["period_kpis", "period_summary", "period_records", "gold_table_counts"],
        *[
            "fact_link_audit",
            "area_assignment_agreement",
            "calls_crime_daily_correlation",
        ],
    ],
)
def test_report_on_raw_input_scans_each_feed_once(
    spark, sample_dir, sample_sql, monkeypatch, name
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    result = registry.all_queries()[name](spark, sample_dir)
    sample_sql.check(name, result)
    scan_counts = Counter(
        file for df in [*checkpointed_dfs, result] for file in df.inputFiles()
    )
    assert {
        n
        for file, n in scan_counts.items()
        if any(f.input_table in file for f in FEEDS)
    } == {1}


def test_top_n_avoids_global_sort(spark, sample_lake, plan_of):
    assert "TakeOrderedAndProject" in plan_of(top_categories(spark, sample_lake.root))


def test_sessionization_and_clustering_handle_skewed_address(spark):
    num_calls = 30_000
    calls = spark.range(num_calls).selectExpr(
        "format_string('%05d', id) AS event_id",
        "timestamp_seconds(id) AS call_datetime",
        "'AID' AS event_type",
        "'1 Oak St' AS address",
        "47.6D + id % 7 * 2e-4 AS latitude",
        "-122.3D AS longitude",
    )
    assert collect_rows(
        addresses.sessionize_calls(calls), "call_count", "type_count"
    ) == [(num_calls, 1)]
    clusters = (
        links.cluster_calls(calls)
        .groupBy("cluster_id", "cluster_size")
        .agg(F.count("*"))
    )
    assert collect_rows(clusters) == [("00000", num_calls, num_calls)]


@pytest.mark.parametrize(
    ("in_use", "switches"),
    [(None, 1), ("file:/tmp/other/1", 1), ("hdfs://main:8020/shared/1", 0)],
)
def test_shared_dir_uses_configured_checkpoint_dir(in_use, switches):
    assigned_dirs = []
    sc = SimpleNamespace(
        getCheckpointDir=lambda: in_use, setCheckpointDir=assigned_dirs.append
    )
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    get_shared_dir(SimpleNamespace(sparkContext=sc, conf=conf))
    assert assigned_dirs == ["hdfs:///shared/"] * switches


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
