"""Load census data from CSV files or records through to the demographics dimension."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.lake import catalog
from sirenlake.lake.store import Lake
from sirenlake.lake.table import existing_value
from sirenlake.layers import bronze, dimensions, silver
from sirenlake.operators.frames import count_by
from sirenlake.operators.materialize import materialize, materialize_with_metrics
from sirenlake.operators.ranking import first_per_key
from sirenlake.session import run_together
from sirenlake.sources import census_csv, census_scan
from sirenlake.sources.inputs import InputReader

logger = logging.getLogger(__name__)

# Bronze columns that are only populated for records loaded from a file.
FILE_COLUMNS = ("file_name", "cells")


@dataclass(frozen=True)
class LoadCounts:
    """Number of rows read and written by a load step."""

    read: int
    loaded: int

    @property
    def skipped(self) -> int:
        """Number of rows that were rejected or already loaded."""
        return self.read - self.loaded


def _log_load_counts(table_name: str, read: int, loaded: int) -> LoadCounts:
    counts = LoadCounts(read, loaded)
    logger.info(
        "%s: read %d, loaded %d, skipped %d", table_name, read, loaded, counts.skipped
    )
    return counts


def land_population(lake: Lake, census_rows: DataFrame) -> LoadCounts:
    """Insert the census records whose area and year are not in bronze yet."""
    table = lake.table(catalog.BRONZE_POPULATION)
    null_columns = {
        name: F.lit(None) for name in FILE_COLUMNS if name not in census_rows.columns
    }
    bronze_df = bronze.population(census_rows).withColumns(null_columns)
    counts = run_together(
        lake.spark, census_rows.count, lambda: table.insert_new(bronze_df)
    )
    return _log_load_counts(table.spec.name, *counts)


def clean_population(
    lake: Lake, bronze_df: DataFrame, acs_year: int | None = None
) -> LoadCounts:
    """Clean bronze census records and upsert them into silver, optionally for a single year."""
    if acs_year is not None:
        bronze_df = bronze_df.filter(F.col("acs_year") == acs_year)
    table = lake.table(catalog.SILVER_POPULATION)
    counts = run_together(
        lake.spark, bronze_df.count, lambda: table.merge(silver.population(bronze_df))
    )
    return _log_load_counts(table.spec.name, *counts)


def load_demographics(lake: Lake, silver_df: DataFrame) -> None:
    """Upsert each area's latest demographics. An older year never overwrites a newer one."""
    lake.table(catalog.DIM_DEMOGRAPHICS).merge(
        dimensions.build_dim_demographics(silver_df),
        update_if=F.col("acs_year") >= existing_value("acs_year"),
    )


def load_census_rows(lake: Lake, census_rows: DataFrame) -> LoadCounts:
    """Load census records into bronze, silver and the dimension, and return the bronze counts."""
    counts = land_population(lake, census_rows)
    clean_population(lake, lake.read(catalog.BRONZE_POPULATION))
    load_demographics(lake, lake.read(catalog.SILVER_POPULATION))
    return counts


def load_census_files(lake: Lake, files_df: DataFrame) -> LoadCounts:
    """Load files supplied as rows of the `census_files` table. See `load_census_sheets`."""
    return _load_validated_files(
        lake, census_csv.validate(files_df), census_csv.records
    )


def load_census_sheets(
    lake: Lake, files: Sequence[census_scan.CensusFile]
) -> LoadCounts:
    """Load the first valid file for each year not yet loaded, and mark the year complete.

    A rejected file does not block the others. File statuses are written last, so no file is marked
    'loaded' before its year is complete.
    """
    validated_df = census_scan.validate(lake.spark, files)
    return _load_validated_files(
        lake, validated_df, partial(census_scan.records, files)
    )


def _load_validated_files(
    lake: Lake, validated_df: DataFrame, read_records: Callable[[DataFrame], DataFrame]
) -> LoadCounts:
    files_df = materialize(validated_df)
    load_log = lake.table(catalog.CENSUS_LOADS)
    counts = LoadCounts(0, 0)
    _log_validation_errors(files_df)
    pending_df = files_df.filter(F.col("status") == "ok").join(
        load_log.read(), "acs_year", "left_anti"
    )
    selected_df, metrics = materialize_with_metrics(
        first_per_key(pending_df, ["acs_year"], ["uploaded_at", "file_name"]),
        files=F.count("*"),
    )
    if metrics["files"]:
        records_df = materialize(read_records(selected_df))
        counts = load_census_rows(lake, records_df)
        load_log.insert_new(_summarize_completed_years(lake, records_df))
    statuses_df = _build_file_statuses(files_df, load_log.read())
    lake.table(catalog.CENSUS_VALIDATION_RESULTS).merge(
        statuses_df, update_if=existing_value("verdict") != "loaded"
    )
    return counts


def _summarize_completed_years(lake: Lake, records_df: DataFrame) -> DataFrame:
    """Summarize each year's load, counting inserts in bronze to stay correct after a restart."""
    file_key = ["acs_year", "file_name"]
    inserted_df = count_by(
        lake.read(catalog.BRONZE_POPULATION), *file_key, name="rows_inserted"
    )
    return (
        bronze.validate_census(records_df)
        .groupBy(*file_key)
        .agg(F.count("*").alias("row_count"), F.count("reason").alias("rows_dropped"))
        .join(inserted_df, file_key, "left")
        .fillna(0, "rows_inserted")
        .withColumn("status", F.lit("complete"))
    )


def _build_file_statuses(files_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    count_columns = ["rows_inserted", "rows_dropped"]
    loaded_df = load_log_df.select("acs_year", "file_name", *count_columns)
    load_status = F.when(F.col("status") != "ok", "refused").when(
        F.isnull("rows_inserted"), "skipped"
    )
    derived_columns = {
        "year": F.coalesce(F.col("acs_year").cast("string"), F.lit("unstated")),
        "verdict": load_status.otherwise("loaded"),
        "rows_repeated": F.expr("row_count - rows_inserted - rows_dropped"),
    }
    statuses_df = files_df.join(
        loaded_df, ["acs_year", "file_name"], "left"
    ).withColumns(derived_columns)
    return statuses_df.fillna(0, [*count_columns, "rows_repeated"])


def read_file_statuses(lake: Lake) -> DataFrame:
    """Return the status of every census file seen so far and the file its year was loaded from."""
    statuses_df = lake.read(catalog.CENSUS_VALIDATION_RESULTS).drop("year")
    years_df = lake.read(catalog.CENSUS_LOADS).selectExpr(
        "acs_year", "file_name AS year_loaded_from"
    )
    return statuses_df.join(years_df, "acs_year", "left").select(
        *statuses_df.columns, "year_loaded_from"
    )


def _log_validation_errors(validated_df: DataFrame) -> None:
    """Log one warning per error type, which keeps the output small regardless of file count."""
    error_expr = F.expr(
        "IF(status = 'ok', 'lacks optional columns: ' || nullif(missing_expected, ''),"
        " 'is refused: ' || status)"
    )
    errors_df = validated_df.groupBy(error_expr).agg(F.min("file_name"), F.count("*"))
    for error, example_file, file_count in (
        errors_df.toDF("kind", "example", "files").dropna().collect()
    ):
        logger.warning(
            "%s %s (%d such files in census_verdicts)", example_file, error, file_count
        )


def _load_census_source(
    lake: Lake, data_dir: str, csv_path: str | None, acs_year: int | None
) -> None:
    if csv_path and acs_year is None:
        load_census_sheets(lake, census_scan.list_census_files(lake.spark, csv_path))
    elif csv_path:
        load_census_sheets(
            lake, [census_scan.open_census_file(lake.spark, csv_path, acs_year)]
        )
    elif acs_year is None:
        load_census_files(lake, InputReader(lake.spark, data_dir).read("census_files"))
    else:
        raise ValueError("A census year can only be stated for the file in csv_path")


def census_verdicts(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    csv_path: str | None = None,
    acs_year: int | None = None,
) -> DataFrame:
    """Load census files as in `population_load_job` and return each file's load status.

    A file is 'refused' if it fails validation (see `status`), 'skipped' if its year was loaded from
    another file, or 'loaded'. Records in a loaded file are counted as inserted, dropped as invalid,
    or duplicates of an area name.
    """
    lake = lake or Lake.scratch(spark)
    _load_census_source(lake, data_dir, csv_path, acs_year)
    return read_file_statuses(lake)


def census_file_landing(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    csv_path: str | None = None,
    acs_year: int | None = None,
) -> DataFrame:
    """Load census files as in `population_load_job` and return one row per cell stored in bronze.

    Unrecognized columns are included, so new source fields are preserved for future use.
    """
    lake = lake or Lake.scratch(spark)
    _load_census_source(lake, data_dir, csv_path, acs_year)
    return lake.read(catalog.BRONZE_POPULATION).select(
        *bronze.CENSUS_KEY, F.inline("cells"), "total_population", "file_name"
    )


def population_load_job(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    csv_path: str | None = None,
    acs_year: int | None = None,
) -> DataFrame:
    """Load yearly census files from `csv_path`, or from the `census_files` table by default.

    If `acs_year` is set, `csv_path` is a single file for that year. Otherwise it is a directory of
    files with the year in their names. Returns the demographics dimension with each area's source
    file.
    """
    lake = lake or Lake.scratch(spark)
    _load_census_source(lake, data_dir, csv_path, acs_year)
    demographics_df = lake.read(catalog.DIM_DEMOGRAPHICS)
    return demographics_df.join(
        lake.read(catalog.CENSUS_LOADS), "acs_year", "left"
    ).select(*demographics_df.columns, "file_name")
