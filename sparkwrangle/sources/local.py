"""Small tables supplied with a job (labels, lookups), built on the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_from_local(spark: SparkSession, data, columns: Sequence[str] | None = None, schema: str | None = None) -> DataFrame:
    """``pd.DataFrame(...)``: from a dict of lists, a list of dicts, or rows plus column names.

    Only for small, fixed inputs such as label tables; data tables are read from storage.
    """
    if isinstance(data, dict):
        names = list(data)
        rows = list(zip(*[data[n] for n in names]))
    elif data and isinstance(data[0], dict):
        names = list(columns) if columns else sorted({k for r in data for k in r})
        rows = [tuple(r.get(n) for n in names) for r in data]
    else:
        names = list(columns)
        rows = [tuple(r) for r in data]
    if schema is None:
        return spark.createDataFrame(rows, names)
    return spark.createDataFrame(rows, schema)
