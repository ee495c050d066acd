"""Chat transcripts rebuilt from an event log and rendered as training text.

Events of a conversation, in order of ``seq``: ``message`` starts a turn's text, ``delta``
appends to it, ``edit`` replaces it, and ``regenerate`` replaces it and drops what later
turns held until then. Everything is DataFrame expressions and windows by conversation.

A turn is rendered as ``<s>role<m>text</s>``. Inside roles and texts a backslash goes in
front of each backslash and after the ``<`` of a control string, so no text can pose as a
turn, and taking out each backslash but keeping the character behind it gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"<(?=/?[sm]>)", r"<\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final ``(conv_id, turn, role, text)`` of a log of ``(conv_id, seq, turn, event, role, text)``.

    A null text counts as empty, an unknown or null event as ``message``. Events with the
    same ``seq`` apply in the order of their text. The role is the last one that an event names.
    """
    e = events.select("conv_id", "seq", "turn", F.lower("event").alias("event"), "role", F.coalesce("text", F.lit("")).alias("text"))
    resets = F.coalesce(F.col("event") != "delta", F.lit(True)).cast("int")
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "turn").orderBy("seq", "text").rowsBetween(Window.unboundedPreceding, 0)
    live = e.withColumn("cut", F.max(F.when(F.col("event") == "regenerate", F.col("seq"))).over(earlier_turns))
    live = live.where("cut is null or seq > cut").withColumn("version", F.sum(resets).over(so_far))
    parts = live.groupBy("conv_id", "turn").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "text"))).alias("role"),
        F.array_sort(F.collect_list(F.struct("version", "seq", "text"))).alias("parts"),
    )
    last = F.filter("parts", lambda p: p["version"] == F.element_at("parts", -1)["version"])
    return parts.select("conv_id", "turn", "role", F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text"))


def render_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, the parts to learn from.

    A span ``(start, length)`` counts characters of ``formatted`` from 1 and covers the escaped
    text of one turn of ``learned_role``. A null role or text counts as empty. Turns with the
    same number follow in the order of role and text.
    """
    t = turns.select("conv_id", "turn", escaped(F.coalesce("role", F.lit(""))).alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    t = t.withColumn("piece", F.concat(F.lit("<s>"), "head", F.lit("<m>"), "body", F.lit("</s>")))
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "body").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    span = F.when(F.col("head") == learned_role, F.struct((F.col("at") + F.length("head") + 7).alias("start"), F.length("body").alias("length")))
    found = t.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
    return found.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"), "loss_spans")


def read_back(rendered: DataFrame) -> DataFrame:
    """``rendered`` with ``turns``, an array of role and text, and ``loss_text``, both read from the formatted text."""
    pieces = F.filter(F.split("formatted", "</s>"), lambda p: p != "")
    turn = lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, 4, 2**31 - 1), "<m>", 1)).alias("role"),
        unescaped(F.substring_index(p, "<m>", -1)).alias("text"),
    )
    spans = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"].cast("int"), s["length"])))
    return rendered.withColumns({"turns": F.transform(pieces, turn), "loss_text": F.array_join(spans, "")})


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format a table of ``(conv_id, turn, role, text)`` and describe each conversation as read back from its output.

    Each row becomes one message event. Rows that share a turn stay separate turns, in the
    order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("seq"), F.lit("message").alias("event"))
    found = read_back(render_conversations(fold_events(events.withColumn("turn", F.col("seq")))))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
