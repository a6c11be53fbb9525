"""Conversations as training text, checked by reading the text back.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control strings of this and of other
common templates that occur inside a role or text get a backslash after their first character, or one more
if they have some, so that no text can open or close a turn and reading takes away exactly what was added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What may not stand in a text as it is: first character and rest of each control string.
CONTROL_STRINGS = (r"([<\[])(\\*)"
                   r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_STRINGS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_STRINGS.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def transcript(turns: Column) -> Column:
    """Role and text of each turn, a line break after both: what two readings are compared by."""
    return _joined(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``, still escaped."""
    closed = F.split(formatted, r"<\|im_end\|>", -1)
    written = F.slice(closed, F.lit(1), F.size(closed) - 1)
    sides = F.transform(written, lambda t: F.split(t, r"<\|im_sep\|>", 2))
    return F.transform(sides, lambda s: F.struct(F.substr(s[0], F.lit(len(OPEN) + 1)).alias("role"), s[1].alias("text")))


def _unescaped(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` of each conversation in rows ``(conv_id, turn, role, text)``.

    Turns are in order of ``turn``, null first; those with an equal number in order of role and text, and
    repeated rows are turns of their own.  Null roles and texts are empty.  ``loss_spans`` lists where in
    ``formatted``, in code points from 0, the texts of ``trained_role`` stand.

    Each conversation is read back and compared with its rows; a difference fails the job.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = (conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    written = F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), escape(t["role"]), F.lit(BETWEEN), escape(t["text"]), F.lit(CLOSE)))
    formatted = turns.select("conv_id", _joined(written).alias("formatted"), transcript(F.col("turns")).alias("source"))
    parsed = formatted.withColumn("read", read_turns(F.col("formatted")))
    marks = len(OPEN) + len(BETWEEN)
    ends = F.aggregate("read", F.array(F.lit(0)), lambda done, t: F.array_append(
        done, F.element_at(done, -1) + marks + len(CLOSE) + F.length(t["role"]) + F.length(t["text"])))
    spans = F.transform("read", lambda t, i: F.struct(
        t["role"].alias("role"), (F.get("ends", i) + marks + F.length(t["role"])).alias("start"), F.length(t["text"]).alias("length")))
    same = transcript(_unescaped(F.col("read"))) == F.col("source")
    checked = F.when(same, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("not read back as written: conversation "), F.col("conv_id").cast("string"))))
    return (parsed.withColumn("ends", ends).withColumn("spans", spans)
            .select("conv_id", checked.alias("formatted"),
                    F.transform(F.filter("spans", lambda s: s["role"] == trained_role),
                                lambda s: F.struct(s["start"], s["length"])).alias("loss_spans")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation its turns, the text under the loss mask and the length, as read from ``formatted``.

    ``turns_sha256`` covers role and text of each turn with a line break after both, ``loss_sha256`` the
    masked texts with nothing between; both are taken after escapes are undone.
    """
    masked = _joined(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))))
    return (formatted.withColumn("turns", _unescaped(read_turns(F.col("formatted")))).withColumn("masked", masked)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(transcript(F.col("turns")), 256).alias("turns_sha256"),
                    F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
