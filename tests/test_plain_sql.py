"""Compare results with their reference SQL on the sample dataset, including its edge cases."""

import pytest

from sirenlake import plain_sql, registry
from sirenlake.lake import catalog
from sirenlake.lake.catalog import ORIGIN_COLUMNS
from sirenlake.lake.store import Lake
from sirenlake.plans import cold_start
from sirenlake.plans.population import FILE_COLUMNS
from sirenlake.plans.views import DerivedTables, StoredTables
from sirenlake.sources.inputs import InputReader
from tests.compare import DuckDbRunner, assert_same_rows, collect_rows
from tests.records import write_inputs

QUERIES = registry.all_queries()
READ_ONLY_QUERIES = [
    name
    for package in ("reports", "analytics", "models")
    for name in registry.queries_in(package)
]
# Serving queries are tested separately.
SERVING_QUERIES = registry.queries_in("serving")
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if plain_sql.has_statement(name) and name not in SERVING_QUERIES
]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in READ_ONLY_QUERIES]
)
def test_jobs_and_audits_match_sql_on_raw_input(spark, sample_dir, sample_sql, name):
    sample_sql.check(name, QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name in READ_ONLY_QUERIES]
)
def test_read_only_queries_match_sql_on_lake(spark, sample_lake, sample_sql, name):
    sample_sql.check(name, QUERIES[name](spark, sample_lake.root))


@pytest.mark.parametrize("spec", catalog.MAIN_TABLES, ids=lambda spec: spec.name)
def test_full_build_tables_match_sql(sample_lake, sample_sql, spec):
    internal_columns = (
        [*ORIGIN_COLUMNS, *FILE_COLUMNS] if spec.layer == "bronze" else ["delivery_id"]
    )
    sample_sql.check(spec.name, sample_lake.read(spec).drop(*internal_columns))


@pytest.mark.parametrize(
    ("view", "key"),
    [
        ("location_counts", ["location_id", "neighborhood"]),
        ("offense_counts", ["offense_dim_id"]),
        ("neighborhood_counts", ["neighborhood"]),
    ],
)
def test_derived_counts_match_stored_counts(spark, sample_dir, sample_lake, view, key):
    derived_df = getattr(DerivedTables(spark, sample_dir), view)
    stored_df = getattr(StoredTables(sample_lake), view)
    assert_same_rows(
        derived_df.select(*key, "crime_count"),
        collect_rows(stored_df, *key, "crime_count"),
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_lake(spark, empty_dir):
    lake = Lake.scratch(spark)
    cold_start.build_lake(lake, InputReader(spark, empty_dir))
    return lake


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_read_only_queries_handle_empty_lake(spark, empty_dir, empty_lake, name):
    result = QUERIES[name](spark, empty_lake.root)
    if plain_sql.has_statement(name):
        DuckDbRunner(empty_dir).check(name, result)
    else:
        assert result.isEmpty()
