"""Training texts from the event logs of chats.

A chat service logs what happens to a conversation: a message is begun, text streams in, someone edits it, or an answer is
regenerated.  The log is partitioned by conversation, and each message's events are folded in order of their sequence number
into its final text.  Then the conversation is rendered:

    [INST] user
    How are you?[/INST]<s>Fine.</s>

Assistants' texts stand between <s> and </s>, all others between [INST] and [/INST] after a line with the role.  Only the assistants' texts are
trained on, which is why a rendered conversation is a list of segments with a flag.  A marker inside a text gets
a backslash after its first character, and one more if it has some already, so that every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of events.  MESSAGE begins a message with its role and first text, DELTA adds text, EDIT replaces the text, and
#: REGENERATE drops it, so that the deltas after it write it anew.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"

_MARKER = r"([<\[])(\\*/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARKER, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, message, role and text of every message after all of its ``events``.

    ``events`` has conv_id, seq, message (its place in the conversation), kind, role and text.  Events delivered again, with all values equal, count
    once.  Null texts and roles count as empty; a message whose beginning is missing has an empty role and the text that is there.
    Events without a conv_id, a message or a seq are left out.
    """
    # Partitioned by conversation, so that messages are put together without another shuffle.
    logs = events.filter("conv_id is not null and message is not null and seq is not null").repartition("conv_id")
    text = F.when(F.col("kind") == REGENERATE, "").otherwise(F.coalesce("text", F.lit("")))
    folded = logs.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(F.struct("seq", text.alias("text")))).alias("events"),
        F.max(F.when(F.col("kind") != DELTA, F.col("seq"))).alias("since"),
        F.max(F.when(F.col("kind") == MESSAGE, F.col("role"))).alias("role"))
    valid = F.filter("events", lambda event: F.col("since").isNull() | (event["seq"] >= F.col("since")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(valid, lambda event: event["text"]), "").alias("text"))


def _segment(text: Column | str, loss: bool) -> Column:
    return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(loss).alias("loss"))


def _rendered(message: Column) -> Column:
    text = escape(message["text"])
    other = F.concat(F.lit("[INST] "), F.url_encode(message["role"]), F.lit("\n"), text, F.lit("[/INST]"))
    return F.when(message["role"] == "assistant", F.array(_segment("<s>", False), _segment(text, True), _segment("</s>", False))).otherwise(
        F.array(_segment(other, False)))


def rendered_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, message, role, text): conv_id and segments.

    The segments' texts, joined, are the training text; ``loss`` marks those that are trained on.  A conversation is one
    row, so its text has to fit in one.  Roles may hold any characters; they are written as in a URL.
    """
    ordered = F.sort_array(F.collect_list(F.struct("message", "role", "text")))
    chats = messages.groupBy("conv_id").agg(ordered.alias("messages"))
    return chats.select("conv_id", F.flatten(F.transform("messages", _rendered)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole training text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as an array of role and text."""
    def turn(piece: Column) -> Column:
        inner = F.substring(piece, F.lit(8), F.length(piece) - 14)
        role = F.substring_index(inner, "\n", 1)
        answer = F.substring(piece, F.lit(4), F.length(piece) - 7)
        return F.when(piece.startswith("<s>"), F.struct(F.lit("assistant").alias("role"), unescape(answer).alias("text"))).otherwise(
            F.struct(F.url_decode(role).alias("role"), unescape(F.substring(inner, F.length(role) + 2, F.length(inner))).alias("text")))

    pieces = F.split(formatted, r"(?=\[INST\]|<s>)")
    return F.transform(F.filter(pieces, lambda piece: piece != ""), turn)


def read_loss_text(segments: Column) -> Column:
    """All text that is trained on, as it was before rendering, nothing between."""
    trained = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(trained, lambda segment: unescape(segment["text"])), "")
