r"""Chat conversations as training text, with a grammar that reads them back.

A turn is written ``<s>role[INST]text</s>``. The parser finds turns by these
control strings and takes one backslash out of any escaped one (``<\/s>``).
Each turn is first written as it is and parsed again; only where that does not
give back the same role and text, a backslash is added inside every control
string, and to those already escaped, which makes the round trip exact for any
content. The finished conversation is parsed once more and must match.

The loss mask lists the code-point spans of assistant texts.

Defined results: null roles and texts read back as empty; rows of one
conversation follow ``turn``, then role and text, and repeated rows are
repeated turns; rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TURN = r"(?s)<s>(.*?)\[INST\](.*?)</s>"
_CONTROL = r"([<\[])(\\*+/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*+/?(?:s>|INST\]))"


def escape(content: Column) -> Column:
    """Add a backslash inside control strings, escaped ones included."""
    return F.regexp_replace(content, _CONTROL, r"$1\\$2")


def unescape(content: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(content, _ESCAPED, "$1$2")


def _write(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<s>"), role, F.lit("[INST]"), text, F.lit("</s>"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    part = lambda group: F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(group))
    return F.zip_with(
        part(1), part(2), lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    )


def masked_text(formatted: Column, mask: Column) -> Column:
    """The text under a loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(mask, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["end"] - span["start"]))), ""
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask.

    ``turns`` has conv_id, turn, role and text. Turns are written and checked
    row by row; only their finished text meets in the conversation's group.
    """
    clean = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    source = F.array(F.struct("role", "text"))
    same = parse(_write(F.col("role"), F.col("text"))) == source
    written = clean.select(
        "conv_id", "turn", "role", "text",
        F.when(same, F.col("role")).otherwise(escape(F.col("role"))).alias("safe_role"),
        F.when(same, F.col("text")).otherwise(escape(F.col("text"))).alias("safe_text"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = _write(F.col("safe_role"), F.col("safe_text"))
    ends = F.sum(F.length(whole)).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length(F.lit("</s>"))
    placed = written.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("place"), "role", "text", whole.alias("whole"),
            (ends - F.length("safe_text")).cast("int").alias("start"), ends.cast("int").alias("end"),
        ).alias("turn"),
    )
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "turns", F.array_join("turns.whole", "").alias("formatted")
    )
    recovered = parse(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))
    )
    return chats.select(
        "conv_id",
        F.when(recovered, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation does not read back"))).alias("formatted"),
        spans.alias("loss_mask"),
    )
