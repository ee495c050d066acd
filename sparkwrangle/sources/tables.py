"""Access to the raw input tables, stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkwrangle.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema when one is known.

    The declared schema fails fast when a producer changes a column type. A declared
    column that the files lack is an error, as Spark would otherwise read it as NULL.
    """
    stored = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return stored
    table = spark.read.schema(schema).parquet(table_path(base_dir, name))
    missing = [c for c in table.columns if c not in stored.columns]
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    return table
