"""Test the command-line interface and report parameters."""

import pytest

from sirenlake import cli, registry
from sirenlake.reports.offenses import trend_lines
from sirenlake.reports.summary import period_records
from tests.compare import collect_rows
from tests.records import call, write_inputs


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    listed = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    }
    assert listed == set(registry.all_queries())


@pytest.mark.usefixtures("spark")
def test_job_runs_as_of_given_run_time(tmp_path, capsys):
    calls = [call(1), call(2, datetime="2025-06-01")]
    dir_args = [
        "--data",
        write_inputs(tmp_path, dispatch_calls=calls),
        "--lake",
        f"{tmp_path}/lake",
    ]
    cli.main(["run", "silver_calls", *dir_args, "--run-time", "2025-04-01"])
    stdout = capsys.readouterr().out
    assert "C1" in stdout
    assert "C2" not in stdout

    cli.main(
        [
            "show",
            "calls_quarantine",
            *dir_args[2:],
            "--columns",
            "reason",
            "_created_at",
        ]
    )
    assert "|future|2025-04-01 00:00:00|" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_refresh_reports_each_layer(tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path, dispatch_calls=[call(1), call(2, datetime="2025-03-01Z")]
    )
    cli.main(["refresh", "calls", "--data", data_dir, "--lake", f"{tmp_path}/lake"])
    report = capsys.readouterr().out.replace(" ", "")
    assert "|silver|calls|2020-01-0100:00:00|1|1|" in report
    assert "|gold|calls|2020-01-0100:00:00|1|0|" in report


def test_gold_tables_are_registered_in_catalog_and_read_by_name(
    spark, sample_lake, capsys
):
    cli.main(["catalog", "--lake", sample_lake.root, "--database", "sample"])
    assert "`sample`.safety_profile" in capsys.readouterr().out
    assert not spark.table("sample.safety_profile").isEmpty()
    options = [
        "--table",
        "dim_location",
        "--where",
        "neighborhood = 'TOP'",
        "--columns",
        "beat",
    ]
    cli.main(
        ["run", "gold_table_read", "--data", sample_lake.root, *options, "--limit", "1"]
    )
    assert "|beat|" in capsys.readouterr().out.replace(" ", "")
    options = ["--feed", "calls", "--keys", "C-8"]
    cli.main(["run", "record_lookup", "--data", sample_lake.root, *options])
    assert "|calls|C-8|bronze|future|" in capsys.readouterr().out.replace(" ", "")


def test_rejects_option_unsupported_by_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "heatmap_peak", "--data", "anywhere", "--period", "2025"])
    assert "heatmap_peak cannot use --period" in capsys.readouterr().err


@pytest.mark.parametrize("period", ["2024", "2024-12", "2025-03-01", "all"])
def test_period_summary_matches_kpi_row(
    spark, sample_lake, sample_sql, tmp_path, period
):
    output = str(tmp_path / "result")
    options = ["--data", sample_lake.root, "--period", period, "--output", output]
    cli.main(["run", "period_summary", *options])
    kpis = [tuple(row.values()) for row in sample_sql.records("period_kpis")]
    assert collect_rows(spark.read.parquet(output)) == [
        row[2:] for row in kpis if row[1] == period
    ]


def test_period_records_returns_latest_records_in_period(
    spark, sample_lake, sample_sql
):
    df = period_records(spark, sample_lake.root, cli.parse_period("2024"), count=5)
    expected = [
        (row["position"], row["offense_id"])
        for row in sample_sql.records("recent_crimes")
        if row["year"] == 2024 and row["position"] <= 5
    ]
    assert collect_rows(
        df.filter("feed = 'crime'"), "position", "record_key"
    ) == sorted(expected)


def test_trend_lines_ignores_empty_filters(spark, sample_lake, sample_sql):
    all_rows_df = trend_lines(spark, sample_lake.root, neighborhoods=[], categories=[])
    assert sum(row[2] for row in collect_rows(all_rows_df)) == len(
        sample_sql.records("fact_crime")
    )
    filtered_df = trend_lines(
        spark, sample_lake.root, neighborhoods=["TOP", "top"], categories=[]
    )
    assert collect_rows(filtered_df) == [("2025-03", "TOP", 1)]
