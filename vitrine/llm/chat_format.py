r"""Chat template rendering that is checked by reading the rendered text back.

Grammar of a formatted conversation::

    conversation := turn*
    turn         := "<|im_start|>" role "\n" text "<|im_end|>" "\n"

No role and no text may hold ``<|``, so the parser is deterministic.  Every turn is rendered as it
is and parsed again; where the recovered turn differs from its source, its control strings are
escaped (one backslash is put into ``<|``, ``<\|``, ... and taken out again by the parser), after
which it reads back identically.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, CONTROL = "<|im_start|>", "<|im_end|>", "<|"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for raw, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(raw), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for raw, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(raw))
    return role


def _read_turn(rendered: Column) -> Column:
    """The turn at the start of ``rendered`` (which begins after its opening marker)."""
    role = F.substring_index(rendered, "\n", 1)
    text = F.substring_index(F.substr(rendered, F.length(role) + 2), CONTROL, 1)
    return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))


def parse_conversation(formatted: Column) -> Column:
    """array<struct<role, text>> of a formatted conversation."""
    chunks = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(chunks, 2, F.greatest(F.size(chunks) - 1, F.lit(0))), _read_turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation with its rendered text and loss mask.

    Columns: the conversation id; ``formatted``, the rendered text; ``segments``
    array<struct<text, in_loss>>, the same text cut where the loss mask changes, with ``in_loss``
    true exactly on the texts of ``trained_role``; ``round_trip``, whether parsing ``formatted``
    gave back every source turn.

    Turns are ordered by ``turn``, then role and text, so ties and repeated rows have a fixed
    order; repeated rows are kept.  A NULL role or text reads as empty, NULL turn numbers come
    first, and rows with a NULL conversation id form one conversation.  Other columns are ignored.
    An empty table gives no conversation.
    """
    source_role, source_text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(conversation).alias("c"), F.col(turn).alias("n"),
                        source_role.alias("role"), source_text.alias("text"))
    plain = F.concat(F.col("role"), F.lit("\n"), F.col("text"), F.lit(CLOSE + "\n"))
    unchanged = _read_turn(plain) == F.struct("role", "text")
    rows = rows.select(
        "c", "n", "role", "text",
        F.when(unchanged & ~F.contains("role", F.lit("<")), F.col("role")).otherwise(_escape_role(F.col("role"))).alias("shown_role"),
        F.when(unchanged, F.col("text")).otherwise(escape(F.col("text"))).alias("shown_text"))
    grouped = rows.groupBy("c").agg(F.sort_array(F.collect_list(
        F.struct("n", "role", "text", "shown_role", "shown_text"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), t["shown_role"], F.lit("\n")).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(t["shown_text"].alias("text"), (t["role"] == trained_role).alias("in_loss")),
        F.struct(F.lit(CLOSE + "\n").alias("text"), F.lit(False).alias("in_loss")))))
    rendered = (grouped.withColumn("segments", segments)
                .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rendered.select(F.col("c").alias(conversation), "formatted", "segments",
                           (parse_conversation(F.col("formatted")) == source).alias("round_trip"))


def formatted_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, computed from the rendered text and its loss mask alone.

    Per conversation: its number of turns, the SHA-256 of all roles and texts, the length and
    SHA-256 of the text that the loss covers, the length of the rendered text and ``round_trip``.
    """
    read = formatted.select(
        conversation, "round_trip", "formatted", parse_conversation(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])),
                     "").alias("loss_text"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "round_trip")
