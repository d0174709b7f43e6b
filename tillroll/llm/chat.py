"""Chat transcripts as training text, with a mask of what the model learns to say.

A turn reads ``<turn role="assistant">text</turn>``. Each turn is rendered as it is, parsed again
and compared with its source; where they differ, the text holds a control string, and more and
more control strings are escaped until the parser gives back the source. A control string is
escaped by a backslash after its first character, and one that already has backslashes there
gets one more, so nothing is lost and the string itself never occurs inside a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bound

START, NAMED, END = '<turn role="', '">', "</turn>"
#: Whose texts the model learns.
LEARNT = "assistant"


def _escape(text: Column, mark: str) -> Column:
    return F.regexp_replace(text, rf"{mark[0]}(\\*)\Q{mark[1:]}\E", rf"{mark[0]}\\$1{mark[1:]}")


def _unescape(text: Column, mark: str) -> Column:
    return F.regexp_replace(text, rf"{mark[0]}\\(\\*)\Q{mark[1:]}\E", rf"{mark[0]}$1{mark[1:]}")


def source_text(escaped: Column) -> Column:
    """A text as it was before any control string in it was escaped."""
    return _unescape(_unescape(escaped, END), START)


def parse_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted transcript, in order. A turn that breaks the grammar has a null role and text."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, NAMED, 1)
        body = F.substring(part, F.length(head) + len(NAMED) + 1, F.length(part))
        sound = part.startswith(START) & (head != part) & ~F.contains(body, F.lit(START))
        role = F.substring(head, F.lit(len(START) + 1), F.length(head))
        return F.struct(F.when(sound, source_text(_unescape(role, NAMED))).alias("role"),
                        F.when(sound, source_text(body)).alias("text"))

    parts = F.split(formatted, END)
    # What follows the last end mark is no turn; if there is anything, the text breaks off there.
    return F.transform(F.filter(parts, lambda part, i: (part != "") | (i < F.size(parts) - 1)), turn)


def format_turns(rows: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """``rows`` with ``head`` and ``body``: each turn's opening mark and its text, escaped as far as the parser needs it.

    Works row by row, so a conversation may have any number of turns. Null roles and texts count as empty.
    """
    def verified(said: Column) -> Column:
        tries = [said["text"], _escape(said["text"], END), _escape(_escape(said["text"], END), START)]
        found = F.raise_error(F.lit("a turn cannot be read back"))
        for body in reversed(tries):
            same = parse_turns(F.concat(said["head"], body, F.lit(END))) == F.array(said["source"])
            found = F.when(same, body).otherwise(found)
        return found

    name, words = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    head = F.concat(F.lit(START), _escape(_escape(_escape(name, END), START), NAMED), F.lit(NAMED))
    said = F.struct(head.alias("head"), words.alias("text"), F.struct(name.alias("role"), words.alias("text")).alias("source"))
    return rows.withColumns({"head": head, "body": bound(said, verified)})


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row for each conversation: its id and ``pieces``, which joined together are the transcript.

    Each piece has ``text`` and ``learn``, true for what the ``LEARNT`` role says; a tokeniser can
    mask the loss piece by piece. Rows that share a turn number follow each other by role and text,
    those without one come first, and rows without a conversation form one together. A conversation
    is one value of at most 2 GB; ``format_turns`` has no such limit.
    """
    plain = rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                        F.col(text).alias("text"))
    turns = format_turns(plain).select("conversation", F.struct(
        "turn", "head", "body", F.col("role").eqNullSafe(LEARNT).alias("learn")).alias("said"))
    piece = lambda value, learn: F.struct(value.alias("text"), learn.alias("learn"))
    pieces = F.flatten(F.transform("said", lambda s: F.array(
        piece(s["head"], F.lit(False)), piece(s["body"], s["learn"]), piece(F.lit(END), F.lit(False)))))
    return (turns.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select(F.col("conversation").alias(conversation), pieces.alias("pieces")))


def transcript(pieces: Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learnt_text(pieces: Column) -> Column:
    """All text under the loss mask, as its authors wrote it."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learn"]), lambda p: source_text(p["text"])), "")
