"""Jobs over service log lines: parsing, reports, counts, search and text views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions import text as tx
from sparkwrangle.functions.dates import parse_iso_timestamp
from sparkwrangle.operators import aggregate, ordering, summaries, word_index
from sparkwrangle.operators import text as text_ops
from sparkwrangle.plans.common import codes, load
from sparkwrangle.sources.workspace import Workspace

LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
_NW = f"{tx.NOT_WS}+"
_HEAD = rf"(?s)\A{tx.WS}*{_NW}{tx.WS}+{_NW}{tx.WS}+{_NW}{tx.WS}+{_NW}(.*)\z"


def parse_log_lines(logs: DataFrame) -> DataFrame:
    """Parse each line's first physical line: date, time, LEVEL, service, message.

    A line parses when it has at least five words and its third word, upper-cased,
    is a known level. ``parsed`` flags it; the other fields are NULL otherwise.
    """
    first = tx.first_line("line")
    w = F.col("_w")  # the column, not its expression, so that a line is split once
    level = F.upper(F.get(w, 2))
    ok = (F.size(w) >= 5) & level.isin(*LEVELS)
    return logs.withColumn("_w", tx.words(first)).select(
        "*",
        ok.alias("parsed"),
        F.when(ok, F.get(w, 0)).alias("log_date"),
        F.when(ok, F.get(w, 1)).alias("log_time"),
        F.when(ok, level).alias("level"),
        F.when(ok, F.get(w, 3)).alias("service"),
        F.when(ok, tx.strip_ws(F.regexp_extract(first, _HEAD, 1))).alias("message"),
    ).drop("_w")


def service_log_report(logs: DataFrame) -> DataFrame:
    """Counts by level, by service, errors by service, the worst service, and unparsed lines."""
    p = parse_log_lines(logs)
    parsed = p.filter("parsed")
    report = aggregate.log_report(parsed, "level", "service", "ERROR", first_seen=["received_at", "log_id"])
    unparsed = p.filter(~F.col("parsed")).agg(F.count("*").alias("n")).select(
        F.lit("unparsed").alias("dimension"), F.lit(None).cast("string").alias("value"), "n"
    )
    return report.unionByName(unparsed)


def service_log_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write parsed and unparsed lines apart; return the report."""
    ws = Workspace(spark, "service_log_report")
    parsed = ws.write_and_read(parse_log_lines(load(spark, base_dir, "service_logs")), "parsed_lines")
    ws.write(parsed.filter(~F.col("parsed")).select("log_id", "received_at", "host", "line"), "unparsed_lines")
    report = aggregate.log_report(parsed.filter("parsed"), "level", "service", "ERROR", first_seen=["received_at", "log_id"])
    unparsed = parsed.filter(~F.col("parsed")).agg(F.count("*").alias("n")).select(
        F.lit("unparsed").alias("dimension"), F.lit(None).cast("string").alias("value"), "n"
    )
    return report.unionByName(unparsed)


def service_daily_error_rate_job(spark, base_dir):
    p = parse_log_lines(load(spark, base_dir, "service_logs"))
    day = F.when(F.col("log_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("log_date").try_cast("date"))
    out = p.withColumn("day", day).groupBy("service", "day").agg(F.count("day").alias("lines"), F.count_if(F.col("level").isin("ERROR", "CRITICAL")).alias("errors"))
    # Lines without a day are left out by group: a filter on the lines would parse each of them again.
    return out.filter("lines > 0").withColumn("error_rate", F.col("errors") / F.col("lines"))


def service_error_patterns(logs: DataFrame) -> DataFrame:
    """Each service's error messages with every number replaced by ``#``: lines, hosts, first
    and last sighting. Spacing and the case of the level don't matter."""
    errors = logs.select("host", "received_at", tx.words(tx.first_line("line")).alias("_w")).filter((F.size("_w") >= 5) & (F.upper(F.get("_w", F.lit(2))) == "ERROR"))
    message = F.array_join(F.slice("_w", 5, F.size("_w")), " ")
    per_host = errors.groupBy(F.get("_w", F.lit(3)).alias("service"), F.regexp_replace(message, "[0-9]+", "#").alias("pattern"), "host").agg(
        F.count("*").alias("lines"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")
    )
    return per_host.groupBy("service", "pattern").agg(
        F.sum("lines").alias("lines"), F.count("host").alias("hosts"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def service_error_patterns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_error_patterns(load(spark, base_dir, "service_logs"))


def log_level_counts_over_domain_job(spark, base_dir):
    logs, code_lists = load(spark, base_dir, "service_logs", "code_lists")
    p = parse_log_lines(logs).filter("parsed").select("level")
    domain = codes(code_lists, "log_level").select(F.col("code").alias("level"))
    return aggregate.counts_over_domain(p, domain, "level")


def log_word_counts_job(spark, base_dir):
    p = parse_log_lines(load(spark, base_dir, "service_logs")).filter("parsed")
    word_class = "[\\p{L}" + tx.digit_class()[1:]
    tokens = F.transform(F.regexp_extract_all("message", F.lit(word_class + "+"), F.lit(0)), lambda x: F.lower(x))
    return aggregate.token_counts(p, tokens, name="word", count="n")


def log_line_parse_job(spark, base_dir):
    logs = load(spark, base_dir, "service_logs")
    fields = text_ops.parse_space_fields(F.col("line"))
    return logs.select("log_id", *[v.alias(k) for k, v in fields.items()])


def log_stack_trace_lines_job(spark, base_dir):
    logs = load(spark, base_dir, "service_logs").filter(F.col("line").rlike(tx.LINE_BREAK))
    return text_ops.explode_lines(logs.select("log_id", "line"), "line").select("log_id", "pos", "text")


def log_message_key_value_job(spark, base_dir):
    logs = load(spark, base_dir, "service_logs").select("log_id", "line")
    return text_ops.parse_key_values(logs, "line").select("log_id", "pos", "key", "value")


def log_previews_job(spark, base_dir, max_length: int = 80):
    logs = load(spark, base_dir, "service_logs")
    return logs.select("log_id", text_ops.text_previews("line", max_length).alias("preview"))


SEARCH_TERMS = ("timeout", "refused", "deadlock")


def log_search_terms_job(spark, base_dir, terms=SEARCH_TERMS):
    logs = load(spark, base_dir, "service_logs").select("log_id", "line")
    return text_ops.search_text(logs, "line", terms).select("log_id", "term", "first_pos", "last_pos", "n")


def first_log_lines_job(spark, base_dir, n: int = 5):
    logs = load(spark, base_dir, "service_logs")
    out = ordering.head_rows(logs, ["received_at", "log_id"], n)
    return out.select(F.col("pos").cast("int"), "log_id", "received_at", "line")


def last_log_lines_job(spark, base_dir, n: int = 5):
    logs = load(spark, base_dir, "service_logs")
    out = ordering.tail_rows(logs, ["received_at", "log_id"], n)
    return out.select(F.col("pos").cast("int"), "log_id", "received_at", "line")


def log_message_mask_job(spark, base_dir):
    logs = load(spark, base_dir, "service_logs")
    digits = {str(d): "#" for d in range(10)}
    return logs.select("log_id", text_ops.substitute_text("line", translate=digits, expand_tabs=8).alias("masked"))


WORD_SEARCHES = ("timeout lock", "upstream refused", "deadlock checkout", "unhandled failure ledger", "retrying")


def log_word_index_job(spark: SparkSession, base_dir: str, searches=WORD_SEARCHES) -> DataFrame:
    """Write an index of all words of the log lines and answer searches for several words from it."""
    space = Workspace(spark, "log-word-index")
    index = space.write_and_read(word_index.build_word_index(load(spark, base_dir, "service_logs"), "log_id", "line"), "index")
    return word_index.search_word_index(index, searches).select("search", F.col("id").alias("log_id"))


LOG_WORD_INDEX_SQL = f"""
WITH s AS (SELECT unnest([{', '.join(f"'{s}'" for s in WORD_SEARCHES)}]) AS search),
w AS (SELECT log_id, list_distinct([lower(x) FOR x IN regexp_extract_all(line, '[\\p{{L}}\\p{{Nd}}]+')]) AS words FROM service_logs)
SELECT search, log_id FROM w, s WHERE list_has_all(words, string_split(search, ' '))
"""


def request_durations(logs: DataFrame) -> DataFrame:
    """``(service, at, ms)`` of the lines that tell how long a request took."""
    w = tx.words(tx.first_line("line"))
    parts = logs.select(w.alias("_w")).where(F.size("_w") >= 8)
    word = lambda k: F.get("_w", F.lit(k))
    stamp = F.concat_ws(" ", word(0), word(1))
    at = F.when(stamp.rlike(r"\A.{10} .{8}\z"), parse_iso_timestamp(stamp))
    ms = F.regexp_extract(word(7), r"\A([0-9]{1,9})ms\z", 1)
    told = (word(4) == "request") & (word(5) == "served") & (word(6) == "in") & (ms != "")
    return parts.where(told).select(word(3).alias("service"), at.alias("at"), ms.try_cast("long").alias("ms")).where("at is not null")


def service_latency_percentiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service and month: requests, and the median, 95th and 99th percentile of their durations.

    The job writes one sketch per service and day; months, like any other period, come from those.
    """
    space = Workspace(spark, "service-latency")
    durations = request_durations(load(spark, base_dir, "service_logs")).withColumn("day", F.to_date("at"))
    daily = space.write_and_read(summaries.daily_quantile_sketches(durations, ["service"], "day", "ms"), "daily_durations")
    month = F.trunc("day", "month").alias("month")
    return summaries.quantiles_of_sketches(daily, ["service", month], {"p50": 0.5, "p95": 0.95, "p99": 0.99}, count="requests")
