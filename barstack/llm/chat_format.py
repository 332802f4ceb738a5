r"""Chat conversations as one text each, with a loss mask, in a grammar that reads back exactly.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Reading is deterministic: every ``<|``
belongs to the grammar, and ``<\|`` inside a text stands for ``<|`` (each further backslash for
one less). Each turn is first written as it is and read back. Where that doesn't return the turn,
its content collides with the grammar and is escaped, which makes the round trip identical.

The loss mask lists the stretches of the formatted text that are assistant texts. Offsets are
code points. A conversation becomes one value, so it must fit in one; its turns are formatted
before they are gathered.

Defined cases: a null role or text counts as empty. Turns with the same number are ordered by role
and text, turns without a number come first, and repeated rows stay. Rows without ``conv_id`` form
one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def parsed(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|end\|>", -1)
    whole = F.slice(blocks, 1, F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        parts = F.split(F.substring(block, len(TURN) + 1, F.length(block)), r"<\|text\|>", 2)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(F.coalesce(F.get(parts, 1), F.lit(""))).alias("text"))

    return F.transform(whole, turn)


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss`` (array of start and end) and ``escaped_turns``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("read", parsed(_rendered(F.col("role"), F.col("text"))))
    same = (F.size("read") == 1) & (F.get("read", 0) == F.struct("role", "text"))
    safe = plain.select(
        "conv_id", "turn", "role", "text", (~same).alias("collides"),
        F.when(same, F.col("role")).otherwise(escaped(F.col("role"))).alias("safe_role"),
        F.when(same, F.col("text")).otherwise(escaped(F.col("text"))).alias("safe_text"),
    )
    written = safe.withColumn("piece", _rendered(F.col("safe_role"), F.col("safe_text"))).withColumn("length", F.length("piece"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = written.select(
        "conv_id", "role", "piece", "collides", "safe_text",
        F.row_number().over(order).alias("at"),
        F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("end"),
    )
    text_end = F.col("end") - len(END)
    mask = F.when(F.col("role") == TRAINED_ROLE, F.struct((text_end - F.length("safe_text")).alias("start"), text_end.alias("end")))
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece", mask.alias("mask")))).alias("turns"), F.sum(F.col("collides").cast("int")).alias("escaped_turns")
    )
    pieces, masks = F.transform("turns", lambda t: t["piece"]), F.array_compact(F.transform("turns", lambda t: t["mask"]))
    return gathered.select("conv_id", F.array_join(pieces, "").alias("formatted"), masks.alias("loss"), "escaped_turns")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted texts hold, for comparing them with their source."""
    turns = F.transform(parsed(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss", lambda m: F.substring("formatted", m["start"] + 1, m["end"] - m["start"]))
    read = formatted.select(
        "conv_id", "formatted", "escaped_turns", turns.alias("turns"), F.array_join(F.transform(learned, unescaped), "").alias("learned")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "escaped_turns",
    )
