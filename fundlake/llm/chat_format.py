"""Chat transcripts rendered to one training string each, with a loss mask.

Turns of a conversation are sorted, neighbouring turns of one role become one message,
and messages are joined into a string::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

``<|im_sep|>`` keeps the original turn borders inside a merged message.  A text that
itself contains ``<|`` gets a backslash between the two characters (and one more where
backslashes already stand there), so no text can imitate a control mark and
:func:`parse_chats` returns exactly the turns that went in.  Role names are URL-encoded,
which leaves ordinary names as they are.

Defined results for odd rows: a null text or role is an empty one; a null ``turn`` sorts
first; turns with the same number are ordered by role and text; repeated rows are turns
of their own; rows with a null conversation id form one conversation; an empty table
gives an empty result; columns other than the four named ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape_marks(text: Column) -> Column:
    """``text`` without any ``<|``; reversed by :func:`unescape_marks`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, conv: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into consecutive pieces with a ``loss`` flag: true
    for the text of assistant turns, false for everything else.  It is the loss mask in
    run-length form and needs no offsets into long strings.
    """
    rows = turns.select(
        F.col(conv).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"),
                 F.url_encode(F.coalesce(F.col(role), F.lit(""))).alias("role"),
                 escape_marks(F.coalesce(F.col(text), F.lit(""))).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # Positions at which a message starts: the role differs from the turn before.
    starts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    messages = F.transform(F.col("starts"), lambda begin, k: F.struct(
        F.get("turns", begin)["role"].alias("role"),
        F.transform(
            F.slice("turns", begin + 1,
                    F.coalesce(F.get("starts", k + 1), F.size("turns")) - begin),
            lambda t: t["text"]).alias("texts")))

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def message_pieces(m: Column) -> Column:
        trained = m["role"] == TRAINED_ROLE
        head = piece(F.concat(F.lit(START), m["role"], F.lit("\n")), F.lit(False))
        body = F.flatten(F.transform(m["texts"], lambda x, i: F.when(
            i > 0, F.array(piece(F.lit(SEPARATOR), F.lit(False)), piece(x, trained))
        ).otherwise(F.array(piece(x, trained)))))
        return F.concat(F.array(head), body, F.array(piece(F.lit(END + "\n"), F.lit(False))))

    segments = F.flatten(F.transform("messages", message_pieces))
    return (sorted_turns.withColumn("starts", starts)
            .withColumn("messages", messages)
            .select("conv_id", segments.alias("segments"))
            .select("conv_id",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments"))


def parse_chats(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        role_end = F.instr(message, "\n")
        role = F.url_decode(F.substring(message, F.lit(len(START) + 1), role_end - len(START) - 1))
        body = F.substring(message, role_end + 1, F.length(message))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda t: F.struct(
            role.alias("role"), unescape_marks(t).alias("text")))

    return F.flatten(F.transform(messages, turns_of))


def loss_text(segments: Column) -> Column:
    """The unescaped text under the loss mask, without anything between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape_marks(s["text"])), "")


def format_report(turns: DataFrame) -> DataFrame:
    """Formatted conversations with what a reader gets back from them.

    Lengths are code points; digests are lower-case hex SHA-256 of the turns (role, line
    end, text, line end) and of the text under the loss mask.
    """
    read_back = format_chats(turns).select(
        "conv_id", "formatted", parse_chats(F.col("formatted")).alias("turns"),
        loss_text(F.col("segments")).alias("loss"))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listing, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted")
