"""Micro-batch counters, stored as small JSON files so that saving them needs no Spark job."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sirenlake.lake.spec import parse_column_types
from sirenlake.operators.frames import create_empty_df
from sirenlake.sources.folders import HadoopFolder


@dataclass(frozen=True)
class CounterSpec:
    """A named set of counters recorded for each batch and topic."""

    name: str
    counts: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The DDL schema of the stored counters."""
        return ", ".join(
            [
                "batch_id bigint, topic string",
                *[f"{name} bigint" for name in self.counts],
            ]
        )


class CounterStore:
    """Storage for one counter set. Topics use separate files, so they can be saved concurrently."""

    def __init__(self, spark: SparkSession, location: str, spec: CounterSpec) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, location)
        self._spec = spec

    def save(self, batch_id: int, topic: str, **counts: int) -> None:
        """Save the counters for a batch. A replayed batch overwrites its previous record."""
        record = {"batch_id": batch_id, "topic": topic} | counts
        self._folder.put_text(f"{topic}_{batch_id}.json", json.dumps(record))

    def read(self) -> DataFrame:
        """Return the stored counters, with one row per batch and topic."""
        if not self._folder.exists("."):
            return create_empty_df(self._spark, parse_column_types(self._spec.schema))
        return self._spark.read.schema(self._spec.schema).json(self._folder.location)
