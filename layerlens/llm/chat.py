"""Training examples from conversations: one for each reply of the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the template. A turn is OPEN role SAYS text CLOSE.
OPEN, SAYS, CLOSE = "<|turn|>", "<|says|>", "<|end|>"
#: What begins a control string of this template or of other common ones, after its first character.
CONTROL_TAILS = r"(?=\||/?s>|/?INST\]|/?SYS>)"
#: The role whose texts are learnt.
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break control strings in a text by a backslash after their first character.

    One that already stands there gets another, so ``unescape`` restores every text.
    """
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL_TAILS, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL_TAILS, "$1")


def reply_examples(turns: DataFrame, reply_role: str = REPLY_ROLE) -> DataFrame:
    """Expand each conversation into one example for each reply, with all earlier turns as context.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn,
    then role and text, and repeated rows are turns of their own. Null roles and texts are empty. A
    null conv_id is a conversation like any other.

    Returns conv_id, example (from 0), n_turns (in the example), context, reply and closing. The three
    texts, joined, are the formatted example, and only ``reply`` is trainable. Turns after the last
    reply, or a conversation without a reply, come as a last example whose ``reply`` is null: it
    completes the conversation and trains nothing.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    said = F.struct("turn", empty("role").alias("role"), empty("text").alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    formatted = F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(CLOSE)))
    is_reply = lambda t: t["role"] == reply_role
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: is_reply(F.element_at("turns", i)) | (i == F.size("turns")))
    examples = talks.select("conv_id", "turns", formatted.alias("formatted"), F.posexplode(ends).alias("example", "end"))
    last = F.element_at("turns", F.col("end"))
    whole = F.element_at("formatted", F.col("end"))
    opening = F.concat(F.lit(OPEN), escape(last["role"]), F.lit(SAYS))
    earlier = F.array_join(F.slice("formatted", F.lit(1), F.col("end") - 1), "")
    return examples.select(
        "conv_id", "example", F.col("end").alias("n_turns"),
        F.concat(earlier, F.when(is_reply(last), opening).otherwise(whole)).alias("context"),
        F.when(is_reply(last), escape(last["text"])).alias("reply"),
        F.when(is_reply(last), F.lit(CLOSE)).otherwise("").alias("closing"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Restore each conversation from its examples: conv_id, turns (role, text), learnt, formatted.

    ``learnt`` is all trainable text in order, unescaped; ``formatted`` is the longest example.
    """
    part = F.struct("example", "reply")
    whole = F.concat("context", F.coalesce("reply", F.lit("")), "closing")
    talks = examples.groupBy("conv_id").agg(F.max_by(whole, "example").alias("formatted"), F.array_sort(F.collect_list(part)).alias("parts"))
    marked = F.filter(F.split("formatted", r"<\|turn\|>", -1), lambda t: t != "")
    turn = lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.split(F.substring_index(t, SAYS, -1), r"<\|end\|>", -1)[0]).alias("text"))
    learnt = F.array_join(F.transform("parts", lambda p: unescape(F.coalesce(p["reply"], F.lit("")))), "")
    return talks.select("conv_id", F.transform(marked, turn).alias("turns"), learnt.alias("learnt"), "formatted")
