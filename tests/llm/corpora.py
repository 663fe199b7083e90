"""Helpers for building small test corpora. All words and texts here are synthetic."""

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake import plain_sql
from sirenlake.operators.frames import create_literal_df
from sirenlake.session import get_shared_dir

SYLLABLES = "ka lo mi ra su ten vor ul é ßa ño dex pri gon bat hy".split()
COMMON_WORDS = "the of and to in is that it".split()

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    """line position group gone raw words wanted whole key size shard digest kept
    length start rank verdict others message part n_words""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\N{NO-BREAK SPACE}",
    "\0",
    "日本 \N{POLICE CAR}",
    "\n",
]

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate a random mix of common stop words and rare synthetic words."""
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    """Generate a single line of `count` random words."""
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return the text with `count` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), count):
        tokens[position] = "".join(rng.choices(SYLLABLES, k=3))
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id`, `text` and columns with colliding names."""
    return with_colliding_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Repartition `df` and add a string column for each name in `COLLIDING_COLUMN_NAMES`."""
    return df.repartition(3).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    )


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def list_work_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of all Parquet tables under the session's shared directory."""
    return {
        file.parent
        for file in Path(urlparse(get_shared_dir(spark)).path).rglob("*.parquet")
    }


def find_python_operators(spark: SparkSession, job: Callable[[], object]) -> set[str]:
    """Run the job and return the operators in its physical plans that need Python workers."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    previous_ids = {e.executionId() for e in list_executions()}
    job()
    new_executions = [
        e for e in list_executions() if e.executionId() not in previous_ids
    ]
    plans = "\n".join(e.physicalPlanDescription() for e in new_executions)
    operators = re.findall(r"^\(\d+\) (\w+)", plans, re.MULTILINE)
    assert operators
    return {
        operator for operator in operators if re.search("Python|Pandas|Arrow", operator)
    }


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write (doc_id, text, lang, source) rows to `documents.parquet` and return its directory."""
    records = [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, _DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_documents(data_dir: Path) -> list[tuple]:
    """Read `documents.parquet` as tuples in the format that `write_documents` accepts."""
    table = pq.read_table(
        data_dir / "documents.parquet", columns=_DOCUMENTS_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run the named reference query in DuckDB against the `documents` table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    return connection.execute(plain_sql.build_statement(query_name)).fetchall()
