"""Input tables: one Parquet dataset per table name under a data folder, or DataFrames by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Tables = str | Mapping[str, DataFrame]


def read_input(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, or take the table from a mapping that holds it."""
    if isinstance(tables, Mapping):
        return tables[name]
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
