"""CSV, JSON and text files: readers with declared schemas and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparkwrangle.sources.workspace import Workspace

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def scan_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",", encoding: str = "UTF-8", header: bool = True, timestamp_format: str = TIMESTAMP_FORMAT, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """``read_csv``: header row, a declared schema (inference only when none is given),
    separator, encoding and date formats. Malformed rows fail the read."""
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .option("dateFormat", date_format)
        .option("mode", "FAILFAST")
    )
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, timestamp_format: str = TIMESTAMP_FORMAT) -> str:
    """Headed CSV files (one per partition), UTF-8, with the given timestamp format.

    The path must not exist yet; nothing already there is replaced.
    """
    (
        df.write.mode("errorifexists")
        .option("header", header)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .csv(path)
    )
    return path


JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def scan_json(spark: SparkSession, path: str, schema: str, multiline: bool = False, timestamp_format: str = JSON_TIMESTAMP_FORMAT) -> DataFrame:
    """JSON Lines (split across tasks), or with ``multiline`` files holding one array of objects."""
    reader = spark.read.schema(schema).option("multiLine", multiline).option("timestampNTZFormat", timestamp_format)
    return reader.json(path)


def write_json(df: DataFrame, path: str, timestamp_format: str = JSON_TIMESTAMP_FORMAT) -> str:
    """One JSON object per line, with microseconds in times, to a path that does not exist yet."""
    df.write.mode("errorifexists").option("timestampNTZFormat", timestamp_format).json(path)
    return path


def write_lines(df: DataFrame, col: str, path: str) -> str:
    """Write one text line per row from a string column to a path that does not exist yet."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
    return path


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (source_file, line) rows."""
    return spark.read.text(path).select(F.input_file_name().alias("source_file"), F.col("value").alias("line"))


def load_csv_apart(spark: SparkSession, path: str, schema: str, space: Workspace, **options) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)`` of headed CSV files, damaged records set apart instead of failing the load.

    ``rejected`` has each damaged record's ``text`` and a ``reason``: a field that doesn't fit its
    declared type, or another number of fields than the header. Both are written to ``space``. Columns
    come in the order of the files; a header that lacks a declared one, or has others, is an error.
    Quoted text may hold separators and line breaks; ``""`` is empty text, and nothing is null.
    """
    declared = StructType.fromDDL(schema)
    # Spark reads an empty field as the null mark, so a mark that no text has keeps "" apart from it.
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "PERMISSIVE", "nullValue": "\0", "emptyValue": ""} | options
    header = spark.read.options(**options).csv(path).columns
    missing, unknown = [c for c in declared.names if c not in header], [c for c in header if c not in declared.names]
    if missing or unknown:
        raise ValueError(f"{path}: header lacks {', '.join(missing) or 'nothing'}, has unknown {', '.join(unknown) or 'nothing'}")
    ordered = StructType([declared[c] for c in header])
    read = spark.read.options(**options, columnNameOfCorruptRecord="_damaged").schema(StructType([*ordered, StructField("_damaged", StringType())])).csv(path)
    read = space.write_and_read(read, "records")
    rows = space.write_and_read(read.where("_damaged is null").select(*declared.names), "rows")

    parts = {k: v for k, v in options.items() if k not in ("header", "multiLine")}
    raw = F.from_csv("_damaged", ", ".join(f"`{c}` string" for c in header), parts)
    wrong = [F.when(raw[f.name].isNotNull() & F.col(f.name).isNull(), F.lit(f"{f.name} is no valid {f.dataType.simpleString()}")) for f in ordered if f.dataType != StringType()]
    reason = F.coalesce(*wrong, F.lit("wrong number of fields"))
    rejected = space.write_and_read(read.where("_damaged is not null").select(F.col("_damaged").alias("text"), reason.alias("reason")), "rejected")
    return rows, rejected
