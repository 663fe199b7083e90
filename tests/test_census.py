"""Test census file ingestion against Python's CSV reader. The malformed files are synthetic."""

import csv
import io
import logging
import random
import re
from itertools import product

import pytest

from sirenlake.audits.deliveries import census_file_validation
from sirenlake.feeds import CENSUS_HEADERS
from sirenlake.lake import catalog
from sirenlake.plans import single_tables
from sirenlake.plans.population import (
    FILE_COLUMNS,
    LoadCounts,
    census_file_landing,
    census_verdicts,
    load_census_files,
    load_census_sheets,
    population_load_job,
    read_file_statuses,
)
from sirenlake.sources import census_csv, census_scan
from sirenlake.sources.inputs import InputReader
from tests.compare import DuckDbRunner, assert_same_rows, collect_rows
from tests.records import append_input_file, at, census_row, read_table, write_inputs

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
REQUIRED_HEADERS = {"Neighborhood Name", "Total Population"}
EXPECTED_HEADERS = (
    set(CENSUS_HEADERS.values()) - REQUIRED_HEADERS - {"Neighborhood Type"}
)
HEADER = "Neighborhood Name,Total Population"

csv.field_size_limit(1_000_000)


def census_file(number, text, acs_year=2024):
    columns = "file_name", "acs_year", "uploaded_at", "csv_text"
    return dict(zip(columns, (f"f{number}", acs_year, at(number), text), strict=True))


def make_csv_reader(file):
    return csv.DictReader(
        io.StringIO((file["csv_text"] or "").removeprefix(BOM), newline="")
    )


def parse_csv(file):
    reader = make_csv_reader(file)
    rows = [
        {"row_id": row_id, "acs_year": file["acs_year"]}
        | {column: record.get(header) for column, header in CENSUS_HEADERS.items()}
        for row_id, record in enumerate(reader)
    ]
    return set(reader.fieldnames or []), rows


def verdict(file):
    header, rows = parse_csv(file)
    failures = {
        "absent": file["csv_text"] is None,
        "empty": not rows,
        "missing_columns": REQUIRED_HEADERS - header,
    }
    status = next((reason for reason, failed in failures.items() if failed), "ok")
    missing = [
        "|".join(sorted(names - header))
        for names in (REQUIRED_HEADERS, EXPECTED_HEADERS)
    ]
    return file["file_name"], status, len(rows), len(header), *missing


def random_csv_text(rng, length_limit):
    return "".join(rng.choices('ab ,,""\\\n\r', k=rng.randrange(length_limit)))


def make_fuzzed_csv(rng):
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerows(
        [random_csv_text(rng, 6) for _ in range(rng.randrange(6))] for _ in range(4)
    )
    return f"{HEADER},Male\n{buffer.getvalue()}"


@pytest.fixture(scope="module")
def files(data_root):
    rng = random.Random(8)
    texts = [
        BOM,
        f"\n{HEADER}\nAsh,1",
        f"{HEADER}\r\n\r\n",
        f'{BOM}"Total Population",{HEADER}\n1,"Ash, ""Old""\r\nTown",2\n\n \nShort',
        f'{HEADER}\n"{"long " * 50_000}",3',
        f'{HEADER},,Notes,\nElm,4,unnamed," a\rb ",,beyond',
        *[make_fuzzed_csv(rng) for _ in range(300)],
    ]
    edge_cases = [
        census_file(number, text, acs_year=number) for number, text in enumerate(texts)
    ]
    return read_table(data_root / "sf0.001", "census_files") + edge_cases


def test_validation_matches_python_csv_reader(spark, tmp_path, files):
    rng = random.Random(9)
    files = files + [
        census_file(-n, f"{HEADER},Male\n{random_csv_text(rng, 30)}")
        for n in range(1, 300)
    ]
    data_dir = write_inputs(tmp_path, census_files=files)
    assert_same_rows(census_file_validation(spark, data_dir), map(verdict, files))


def test_parsed_records_match_python_csv_reader(spark, tmp_path, files):
    files_df = InputReader(spark, write_inputs(tmp_path, census_files=files)).read(
        "census_files"
    )
    expected = [tuple(row.values()) for file in files for row in parse_csv(file)[1]]
    assert_same_rows(
        census_csv.records(census_csv.validate(files_df)).drop(*FILE_COLUMNS), expected
    )


def test_malformed_quotes_do_not_drop_records(spark, tmp_path):
    rng = random.Random(10)
    files = [
        census_file(n, f"{HEADER},Male\n{random_csv_text(rng, 30)}", acs_year=n)
        for n in range(300)
    ]
    files_df = InputReader(spark, write_inputs(tmp_path, census_files=files)).read(
        "census_files"
    )
    actual = collect_rows(
        census_csv.records(census_csv.validate(files_df)).drop("cells")
    )
    expected = [
        (row["row_id"], row["acs_year"]) for file in files for row in parse_csv(file)[1]
    ]
    assert [row[:2] for row in actual] == sorted(expected)


def test_bronze_keeps_every_cell_of_first_valid_record(spark, tmp_path, files):
    newest_first = sorted(files, key=lambda file: file["uploaded_at"], reverse=True)
    file_by_year = {
        file["acs_year"]: file for file in newest_first if verdict(file)[1] == "ok"
    }
    rows = [row for file in file_by_year.values() for row in parse_csv(file)[1]]
    data_dir = write_inputs(tmp_path, census_files=files, census_rows=rows)
    records_by_year = {
        year: list(make_csv_reader(file)) for year, file in file_by_year.items()
    }

    def unpivot_record(name, year, row_id, population, *_):
        for header, cell in records_by_year[year][row_id].items():
            if header and cell:
                text = cell.replace("\r\n", "\n").replace("\r", "\n")
                yield name, year, header, text, population, file_by_year[year][
                    "file_name"
                ]

    bronze_records = DuckDbRunner(data_dir).records("bronze_population")
    expected = [
        cell for record in bronze_records for cell in unpivot_record(*record.values())
    ]
    assert ("Elm", 5, "Notes", " a\nb ", 4, "f5") in expected
    assert_same_rows(census_file_landing(spark, data_dir), expected)


def test_validation_result_is_stored_for_every_rejected_file(spark, tmp_path, lake):
    invalid_files = [
        census_file(number, "Name\nAsh", acs_year=number) for number in range(130)
    ]
    population_load_job(spark, write_inputs(tmp_path, census_files=invalid_files), lake)
    statuses = collect_rows(
        lake.read(catalog.CENSUS_VALIDATION_RESULTS), "file_name", "status"
    )
    assert statuses == sorted(
        (file["file_name"], "missing_columns") for file in invalid_files
    )


def test_job_loads_first_valid_file_per_year(spark, tmp_path, files):
    newest_first = sorted(files, key=lambda file: file["uploaded_at"], reverse=True)
    file_by_year = {
        file["acs_year"]: file for file in newest_first if verdict(file)[1] == "ok"
    }
    rows = [row for file in file_by_year.values() for row in parse_csv(file)[1]]
    data_dir = write_inputs(tmp_path, census_files=files, census_rows=rows)

    loaded_df = population_load_job(spark, data_dir)
    DuckDbRunner(data_dir).check("dim_demographics", loaded_df.drop("file_name"))
    for year, file_name in collect_rows(loaded_df, "acs_year", "file_name"):
        assert file_name == file_by_year[year]["file_name"]


def test_year_is_loaded_once_and_recorded_only_on_completion(
    spark, tmp_path, lake, fail_next_commit, caplog
):
    initial_files = [census_file(1, None), census_file(2, f"{HEADER}\nAsh,10\nElm,N")]
    inputs = InputReader(spark, write_inputs(tmp_path, census_files=initial_files))
    fail_next_commit("dim_demographics")
    with pytest.raises(InterruptedError), caplog.at_level(logging.WARNING):
        load_census_files(lake, inputs.read("census_files"))
    assert "f1 is refused: absent" in caplog.text
    assert "f2 lacks optional columns" in caplog.text
    assert lake.read(catalog.CENSUS_LOADS).isEmpty()
    load_census_files(lake, inputs.read("census_files"))

    new_files = [
        census_file(3, f"{HEADER}\nElm,20"),
        census_file(4, f"{HEADER}\nAsh,5\nOak,6\n,7", acs_year=2020),
    ]
    append_input_file(tmp_path, "census_files", new_files)
    assert load_census_files(lake, inputs.read("census_files")) == LoadCounts(
        read=3, loaded=2
    )
    assert load_census_files(lake, inputs.read("census_files")) == LoadCounts(
        read=0, loaded=0
    )
    areas_df = lake.read(catalog.DIM_DEMOGRAPHICS)
    assert collect_rows(areas_df, "neighborhood_name", "total_population") == [
        ("Ash", 10),
        ("Oak", 6),
    ]


def test_reads_files_from_landing_directory(spark, tmp_path, caplog):
    (tmp_path / "areas_2023_00017.csv").write_text(
        f'{BOM}{HEADER}\nAsh,"1,200"', encoding="utf-8"
    )
    (tmp_path / "notes.csv").write_text(f"{HEADER}\nElm,1", encoding="utf-8")
    loaded_df = population_load_job(spark, str(tmp_path), csv_path=str(tmp_path))
    columns = "neighborhood_name", "acs_year", "total_population", "file_name"
    assert collect_rows(loaded_df, *columns) == [
        ("Ash", 2023, 1200, "areas_2023_00017.csv")
    ]
    assert "notes.csv is refused: no_year" in caplog.text


def test_explicit_year_overrides_year_in_file_name(spark, tmp_path, lake, caplog):
    (tmp_path / "sheet_1999.csv").write_text(
        f"Trees,{HEADER}\n7,Ash,12", encoding="utf-8"
    )
    assert census_file_landing(spark, "", lake, f"{tmp_path}/lost.csv", 2024).isEmpty()
    assert "lost.csv is refused: absent" in caplog.text
    bronze_df = census_file_landing(spark, "", lake, f"{tmp_path}/sheet_1999.csv", 2024)
    assert collect_rows(bronze_df, "acs_year", "header", "cell") == [
        (2024, "Neighborhood Name", "Ash"),
        (2024, "Total Population", "12"),
        (2024, "Trees", "7"),
    ]


def write_census_files(spark, data_dir, files):
    for file in files:
        path = data_dir / file["file_name"]
        if file["csv_text"] is not None:
            path.write_bytes(file["csv_text"].encode())
        yield census_scan.open_census_file(
            spark, str(path), file["acs_year"], file["uploaded_at"]
        )


def as_scanned(cell):
    return (re.sub("\r+\n", "\n", cell) or None) if isinstance(cell, str) else cell


def test_spark_csv_source_matches_python_csv_reader(spark, tmp_path, files):
    files = [
        *files[:60],
        census_file(0, f"{HEADER}\nAsh,1") | {"file_name": "a [b]+%20*.txt"},
    ]
    files = [file | {"acs_year": number} for number, file in enumerate(files)]
    for file in files:
        # Records in the fuzzed files end in CRLF, so their headers must use CRLF too.
        text = file["csv_text"]
        file["csv_text"] = text and text.replace(
            f"{HEADER},Male\n", f"{HEADER},Male\r\n"
        )
    csv_files = list(write_census_files(spark, tmp_path, files))
    validated_df = census_scan.validate(spark, csv_files)
    columns = (
        "status",
        "row_count",
        "column_count",
        "missing_required",
        "missing_expected",
    )
    assert_same_rows(validated_df.select("file_name", *columns), map(verdict, files))

    rows = [row.values() for file in files for row in parse_csv(file)[1]]
    expected = [tuple(map(as_scanned, row)) for row in rows]
    actual_df = census_scan.records(csv_files, validated_df).drop(*FILE_COLUMNS)
    assert sorted(
        tuple(map(as_scanned, row)) for row in collect_rows(actual_df)
    ) == sorted(expected)


def test_scan_handles_mixed_line_endings(spark, tmp_path):
    texts = [
        f'{HEADER}{a}Ash,1 {b}"Elm\nHill","2"{c}{b}Oak,{b}Yew{c}'
        for a, b, c in product(["\n", "\r\n"], repeat=3)
    ]
    files = [census_file(number, text) for number, text in enumerate(texts)]
    df = census_scan.scan(spark, list(write_census_files(spark, tmp_path, files)))
    expected = [("Ash", "1 "), ("Elm\nHill", "2"), ("Oak", None), ("Yew", None)]
    assert_same_rows(df.selectExpr("row[0] AS name", "row[1] AS people"), expected * 8)


def test_large_file_is_read_by_record_with_one_scan_per_header(spark, tmp_path, capsys):
    large_csv = "\n".join([HEADER, *[f"Area {number},5" for number in range(200_000)]])
    texts = [large_csv, f"{HEADER}\nAsh,1", f"Trees,{HEADER}\n7,Elm,2"]
    files = [census_file(number, text) for number, text in enumerate(texts)]
    df = census_scan.scan(spark, list(write_census_files(spark, tmp_path, files)))
    df.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 2
    stats_df = df.selectExpr("count(*)", "max(length(array_join(row, '')))")
    assert collect_rows(stats_df) == [(200_002, len("Area 1999995"))]


def test_reports_load_status_of_each_file(spark, tmp_path, lake, fail_next_commit):
    files = [
        census_file(1, "Neighborhood Name\nAsh"),
        census_file(2, f"{HEADER}\nAsh,N\n Ash ,1\nAsh,2\n,3\n\nElm,4"),
        census_file(3, f"{HEADER}\nOak,1") | {"uploaded_at": at(2)},
        census_file(4, HEADER),
        census_file(5, None, acs_year=2025),
        census_file(6, f"{HEADER}\nAsh,0", acs_year=2020),
    ]
    csv_files = list(write_census_files(spark, tmp_path, files))
    fail_next_commit("census_loads")
    with pytest.raises(InterruptedError):
        load_census_sheets(lake, csv_files)
    assert read_file_statuses(lake).isEmpty()

    for batch in (csv_files, csv_files[::-1]):
        load_census_sheets(lake, batch)
        assert collect_rows(
            read_file_statuses(lake).drop("missing_required", "missing_expected")
        ) == [
            ("f1", 2024, "refused", "missing_columns", 1, 0, 0, 0, "f2"),
            ("f2", 2024, "loaded", "ok", 5, 2, 2, 1, "f2"),
            ("f3", 2024, "skipped", "ok", 1, 0, 0, 0, "f2"),
            ("f4", 2024, "refused", "empty", 0, 0, 0, 0, "f2"),
            ("f5", 2025, "refused", "absent", 0, 0, 0, 0, None),
            ("f6", 2020, "loaded", "ok", 1, 0, 1, 0, "f6"),
        ]
    inline_csv_status_df = census_verdicts(
        spark, write_inputs(tmp_path, census_files=files)
    )
    assert collect_rows(inline_csv_status_df) == collect_rows(read_file_statuses(lake))


def test_silver_population_filters_by_year(spark, tmp_path):
    rows = [census_row(1, "Ash"), census_row(2, "Ash", acs_year=2023)]
    data_dir = write_inputs(tmp_path, census_rows=rows)
    silver_df = single_tables.silver_population(spark, data_dir, acs_year=2023)
    assert collect_rows(silver_df, "acs_year") == [(2023,)]
