"""Chat formatting: conversations rendered as marked-up training text, with a loss mask.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. ``parse_turns`` is the grammar's deterministic
parser. Every rendered turn is parsed again and compared with its source; a turn
that does not come back identical holds control strings (or strings that look
escaped) and is escaped, so that parsing a conversation always returns exactly
what was said, and no text can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    """Break every ``<|`` by a backslash; strings already broken get one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role ends at the line break, so line breaks inside it are percent-encoded."""
    return escape_text(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_text(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; a malformed turn is NULL.

    The text before the first turn mark must be empty, else the whole result is NULL.
    """
    pieces = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substr(piece, F.length(role) + 2), TURN_END, 1)
        well_formed = piece == F.concat(role, F.lit("\n"), text, F.lit(TURN_END + "\n"))
        return F.when(well_formed, F.struct(unescape_role(role).alias("role"), unescape_text(text).alias("text")))

    return F.when(F.get(pieces, F.lit(0)) == "",
                  F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn))


def _comes_back(role: Column, text: Column, written_role: Column, written_text: Column) -> Column:
    parsed = parse_turns(render_turn(written_role, written_text))
    first = F.get(parsed, F.lit(0))
    return F.coalesce((F.size(parsed) == 1) & (first["role"] == role) & (first["text"] == text), F.lit(False))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    Takes rows (conv_id, turn, role, text); other columns are ignored. Turns are
    ordered by ``turn``, NULL first, ties by role and text; repeated rows stay
    repeated turns. NULL roles and texts are written as empty strings. NULL
    conversation ids form one conversation. ``segments`` cuts ``formatted`` into
    pieces (text, trained); ``trained`` marks assistant texts, the loss mask. An
    empty table gives an empty result.

    A conversation becomes one string, so its turns meet in one task; nothing else does.
    """
    turns = conversations.select("conv_id", "turn", text_or_empty("role").alias("role"),
                                 text_or_empty("text").alias("text"))
    as_is = _comes_back(F.col("role"), F.col("text"), F.col("role"), F.col("text"))
    written = (turns.withColumn("as_is", as_is)
               .withColumn("written_role", F.when(F.col("as_is"), F.col("role")).otherwise(escape_role(F.col("role"))))
               .withColumn("written_text", F.when(F.col("as_is"), F.col("text")).otherwise(escape_text(F.col("text")))))
    escaped_ok = _comes_back(F.col("role"), F.col("text"), F.col("written_role"), F.col("written_text"))
    checked = written.withColumn("written_text", F.when(F.col("as_is") | escaped_ok, F.col("written_text")).otherwise(
        F.raise_error(F.lit("a turn does not survive formatting")).cast("string")))
    ordered = checked.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "written_role", "written_text"))).alias("turns"))

    def cut(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(TURN_START), turn["written_role"], F.lit("\n")).alias("text"),
                     F.lit(False).alias("trained")),
            F.struct(turn["written_text"].alias("text"), (turn["role"] == TRAINED_ROLE).alias("trained")),
            F.struct(F.lit(TURN_END + "\n").alias("text"), F.lit(False).alias("trained")))

    return (ordered.select("conv_id", F.flatten(F.transform("turns", cut)).alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    kept = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(kept, lambda s: unescape_text(s["text"])), "")
