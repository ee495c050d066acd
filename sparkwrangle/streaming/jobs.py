"""Streaming jobs over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.functions.text import norm_lower
from sparkwrangle.plans.feed import CLEAN_COLUMNS, clean_order_lines
from sparkwrangle.plans.logs import parse_log_lines
from sparkwrangle.sources.schemas import SCHEMAS
from sparkwrangle.sources.workspace import Workspace

BATCH = "_batch"


def read_landing(spark: SparkSession, path: str, schema: str, max_files: int = 1) -> DataFrame:
    """A file stream with a declared schema; each trigger takes at most ``max_files`` new files,
    oldest first, and the checkpoint records which files were taken."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer, checkpoint: str):
    """Take all files that have landed. State such as seen ids is kept on disk, not in executor memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        spark.conf.set(_STATE_STORE, before)
    if q.exception() is not None:
        raise q.exception()
    return q


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by the batches of a stream (empty when none ran)."""
    try:
        return spark.read.parquet(path).drop(BATCH)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- first deliveries

def _first_deliveries(rows: DataFrame, keys, order_by) -> DataFrame:
    """The events that are new with a batch, each as in its earliest delivery.

    The keyed state holds each event's earliest delivery and the batch that brought its first
    one. A batch emits the events that are new with it, so it looks up its own keys only, however
    many came before. The batch's timestamp tells batches apart; a redone batch has the same one.
    """
    earliest = F.min(F.struct(*order_by, *(c for c in rows.columns if c not in order_by))).alias("_first")
    seen = rows.withColumn("_came", F.current_timestamp()).groupBy(*(F.col(c).alias(f"_key_{c}") for c in keys)).agg(earliest, F.min("_came").alias("_came"))
    return seen.where(F.col("_came") == F.current_timestamp()).select(*(F.col("_first")[c].alias(c) for c in rows.columns))


def stream_dedup(spark: SparkSession, landing: str, ws: Workspace, keys=("event_id",), order_by=("arrival_time", "event_id"), schema: str = SCHEMAS["user_actions"], max_files: int = 1) -> DataFrame:
    """Emit each event once, on its first delivery, across restarts. Late events are kept."""
    out = ws.path_of("first_deliveries")
    new = _first_deliveries(read_landing(spark, landing, schema, max_files), keys, order_by)
    _run(spark, new.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: _write_batch(df, out, batch_id)), ws.path_of("_checkpoint_dedup"))
    return read_batches(spark, out, schema)


def stream_dedup_watermarked(spark: SparkSession, landing: str, ws: Workspace, delay: str = "6 hours", max_files: int = 1) -> DataFrame:
    """Dedup with bounded state: rows arriving more than ``delay`` behind the latest event
    time seen are dropped, and keys are forgotten once the watermark passes them."""
    s = read_landing(spark, landing, SCHEMAS["user_actions"], max_files).withColumn("_et", F.col("event_time").cast("timestamp"))
    d = s.withWatermark("_et", delay).dropDuplicatesWithinWatermark(["event_id"]).drop("_et")
    out = ws.path_of("deduplicated")
    _run(spark, d.writeStream.format("parquet").option("path", out).outputMode("append"), ws.path_of("_checkpoint_wm"))
    return spark.read.schema(SCHEMAS["user_actions"]).parquet(out)


# ---------------------------------------------------------------- running aggregates

def _replacing(path: str):
    """Each update replaces the whole table; a redone update replaces it once more."""
    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return batch


def stream_counts(spark: SparkSession, landing: str, ws: Workspace, max_files: int = 1) -> DataFrame:
    """Running count of distinct events per normalized action.

    Redeliveries are dropped with Spark's checkpointed dedup state (copies of an event
    agree on the action, so whichever copy is kept counts the same); the counts
    live in checkpointed aggregation state, and each update rewrites the table.
    """
    s = read_landing(spark, landing, SCHEMAS["user_actions"], max_files)
    counts = s.dropDuplicates(["event_id"]).groupBy(norm_lower("action").alias("action_norm")).agg(F.count("*").alias("n"))
    out = ws.path_of("action_counts")
    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(_replacing(out)), ws.path_of("_checkpoint_counts"))
    return read_batches(spark, out, "action_norm string, n bigint")


def stream_distinct_count(spark: SparkSession, landing: str, ws: Workspace, key: str = "user_id", max_files: int = 1) -> DataFrame:
    """Number of distinct ``key`` values seen so far."""
    s = read_landing(spark, landing, SCHEMAS["user_actions"], max_files)
    n = s.dropDuplicates([key]).groupBy().agg(F.count("*").alias("users"))
    out = ws.path_of("distinct_users")
    _run(spark, n.writeStream.outputMode("complete").foreachBatch(_replacing(out)), ws.path_of("_checkpoint_distinct"))
    return read_batches(spark, out, "users bigint")


def stream_log_level_counts(spark: SparkSession, landing: str, ws: Workspace, max_files: int = 1) -> DataFrame:
    """Running counts of parsed log lines per (service, level)."""
    s = read_landing(spark, landing, SCHEMAS["service_logs"], max_files)
    counts = parse_log_lines(s).filter("parsed").groupBy("service", "level").agg(F.count("*").alias("n"))
    out = ws.path_of("level_counts")
    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(_replacing(out)), ws.path_of("_checkpoint_levels"))
    return read_batches(spark, out, "service string, level string, n bigint")


# ---------------------------------------------------------------- heavy hitters

def stream_heavy_hitters(spark: SparkSession, landing: str, ws: Workspace, key: str = "user_id", share: float = 0.01, counters: int = 1000, schema: str = SCHEMAS["user_actions"], max_files: int = 1) -> DataFrame:
    """``(key, count_low, count_high, total)``: every value with more than ``share`` of all rows, and bounds on its count.

    Between batches only ``counters`` counts are kept. Where there are more, the next largest is taken off
    all of them, so a count is too low by at most ``total / counters``, and only values near the share or
    above it are reported. A redone batch starts from the counts of the batch before it.
    """
    out = ws.path_of("heavy")
    shape = f"{key} string, n bigint, off bigint, total bigint"

    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.groupBy(F.col(key).cast("string").alias(key)).agg(F.count("*").alias("n"))
        before = spark.read.schema(shape).parquet(f"{out}/{BATCH}={batch_id - 1}") if batch_id else spark.createDataFrame([], shape)
        off, total = before.where("total is not null").select("off", "total").first() or (0, 0)
        counts = before.where("total is null").select(key, "n").unionByName(new).groupBy(key).agg(F.sum("n").alias("n")).persist()
        total += new.agg(F.sum("n")).first()[0] or 0
        largest = counts.orderBy(F.desc("n"), key).limit(counters + 1)
        lowest = largest.agg(F.count("*"), F.min("n")).first()
        less = lowest[1] if lowest[0] > counters else 0
        kept = largest.select(key, (F.col("n") - less).alias("n")).where("n > 0")
        sums = spark.createDataFrame([(None, None, off + less, total)], shape)
        _write_batch(sums.unionByName(kept, allowMissingColumns=True), out, batch_id)
        ws.write(kept.select(key, F.col("n").alias("count_low"), (F.col("n") + off + less).alias("count_high"), F.lit(total).cast("bigint").alias("total")).where(F.col("count_high") > share * total), "heavy_now")
        counts.unpersist()

    _run(spark, read_landing(spark, landing, schema, max_files).writeStream.foreachBatch(batch), ws.path_of("_checkpoint_heavy"))
    return read_batches(spark, ws.path_of("heavy_now"), f"{key} string, count_low bigint, count_high bigint, total bigint")


# ---------------------------------------------------------------- rolling state per user

def stream_rolling_mean(spark: SparkSession, landing: str, ws: Workspace, n: int = 3, max_files: int = 1) -> DataFrame:
    """Per user in arrival order, the mean of each event's value and up to n - 1 before it.

    Only an event's first delivery counts, and only if it has a value. Each batch leaves every user's
    last values for the next one, and a redone batch starts from those of the batch before it.
    Deliveries of an event must agree on its user.
    """
    out, kept = ws.path_of("rolling"), ws.path_of("last_values")
    columns = ["event_id", "user_id", "value", "arrival_time"]
    events = read_landing(spark, landing, SCHEMAS["user_actions"], max_files).select(*columns)
    shape = "event_id string, user_id string, value double, arrival_time timestamp_ntz, came bigint"
    user, order = Window.partitionBy("user_id"), ["came", "arrival_time", "event_id"]
    last = F.collect_list("value").over(user.orderBy(*order).rowsBetween(1 - n, 0))
    total = F.aggregate("last", F.lit(0).cast("decimal(30,6)"), lambda s, v: (s + v.cast("decimal(30,6)")).cast("decimal(30,6)"))
    mean = F.bround(total / F.size("last"), 2).cast("double").alias("mean3")

    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.where("value is not null").withColumn("came", F.lit(batch_id).cast("bigint")).persist()
        before = spark.read.schema(shape).parquet(f"{kept}/{BATCH}={batch_id - 1}") if batch_id else spark.createDataFrame([], shape)
        rows = before.unionByName(new)
        _write_batch(rows.withColumn("last", last).where(F.col("came") == batch_id).select("event_id", "user_id", "value", mean), out, batch_id)
        newest = F.row_number().over(user.orderBy(*(F.desc(c) for c in order)))
        _write_batch(rows.withColumn("newest", newest).where(F.col("newest") <= n).drop("newest"), kept, batch_id)
        new.unpersist()

    new = _first_deliveries(events, ("user_id", "event_id"), ("arrival_time", "event_id"))
    _run(spark, new.writeStream.outputMode("update").foreachBatch(batch), ws.path_of("_checkpoint_rolling"))
    return read_batches(spark, out, "event_id string, user_id string, value double, mean3 double")


# ---------------------------------------------------------------- feed file ingest

def stream_order_feed(spark: SparkSession, landing: str, ws: Workspace, max_bytes: int = 256 << 20) -> DataFrame:
    """Clean order lines from dropped files as they arrive: each new file is taken once,
    cleaned rows are appended to the orders table and short lines to the quarantine.

    Feed files are small and many, so a trigger takes as many as make up ``max_bytes``.
    """
    orders, quarantine = ws.path_of("orders"), ws.path_of("quarantine")

    def batch(df: DataFrame, batch_id: int) -> None:
        cleaned = clean_order_lines(df).persist()
        _write_batch(cleaned.filter(F.col("n_fields") >= 4).select(*CLEAN_COLUMNS), orders, batch_id)
        _write_batch(cleaned.filter(F.col("n_fields") < 4).select("line_id", "source_file", "line_no", "n_fields"), quarantine, batch_id)
        cleaned.unpersist()

    lines = spark.readStream.schema(SCHEMAS["order_feed"]).option("maxBytesPerTrigger", max_bytes).parquet(landing)
    _run(spark, lines.writeStream.foreachBatch(batch), ws.path_of("_checkpoint_feed"))
    return read_batches(spark, orders, ", ".join(f"{c} {'bigint' if c in ('line_id', 'line_no') else 'string'}" for c in CLEAN_COLUMNS))
