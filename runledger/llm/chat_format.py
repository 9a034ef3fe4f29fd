"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: the turns before it are
context, and its text alone is trained on.  The template marks each turn as
``<|role|>text</s>``.  Markers that occur inside a text, and those of other
common templates, get a backslash that ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</s>"
# First characters of the markers <|  |>  <s>  </s>  [INST]  [/INST], each followed by the rest of its marker.
_FIRST = "<(?=\\\\{n}(?:\\||/?s>))|\\|(?=\\\\{n}>)|\\[(?=\\\\{n}/?INST\\])"


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside each marker, so that none is left in it."""
    return F.regexp_replace(text, f"({_FIRST.replace('{n}', '*')})", "$1\\\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, f"({_FIRST.replace('{n}', '+')})\\\\", "$1")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Examples of ``conversations`` (conv_id, turn, role, text): conv_id, example, formatted, loss_start, loss_chars.

    ``example`` counts from 0 within the conversation.  The code points of
    ``formatted`` from ``loss_start`` (0-based) on, ``loss_chars`` of them, are
    trained on.  Turns after the last assistant turn, or a conversation without
    one, make a last example with NULL in both, so that all turns are in the
    output; filter it out for training.

    NULL texts and roles count as empty.  Turns are ordered by ``turn``, NULL
    first, then by role and text; repeated rows stay.  Rows without a conv_id
    make one conversation.  Other columns are not read.  An example holds all
    turns before its own, so a conversation has to fit one row.
    """
    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    marked = F.transform(
        F.sort_array(F.collect_list(said)),
        lambda t: F.struct(
            (t["role"] == "assistant").alias("learn"),
            F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>")).alias("head"),
            t["text"].alias("text"),
        ),
    )
    turns = conversations.groupBy("conv_id").agg(marked.alias("turns"))
    targets = F.filter(
        F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["learn"] | (i == F.size("turns"))
    )
    examples = turns.select("conv_id", "turns", F.posexplode(targets).alias("example", "upto"))
    last = F.element_at("turns", F.col("upto"))
    before = F.array_join(
        F.transform(F.slice("turns", F.lit(1), F.col("upto") - 1), lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END))), ""
    )
    prompt = F.concat(before, last["head"])
    return examples.select("conv_id", "example", last.alias("last"), prompt.alias("prompt")).select(
        "conv_id",
        "example",
        F.concat("prompt", "last.text", F.lit(TURN_END)).alias("formatted"),
        F.when(F.col("last.learn"), F.length("prompt")).alias("loss_start"),
        F.when(F.col("last.learn"), F.length("last.text")).alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    parts = F.split(formatted, TURN_END, -1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.regexp_extract(p, r"(?s)^<\|(.*?)\|>", 1)).alias("role"),
            unescape(F.regexp_extract(p, r"(?s)^<\|.*?\|>(.*)$", 1)).alias("text"),
        ),
    )
