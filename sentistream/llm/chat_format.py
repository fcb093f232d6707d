"""Conversations as marked-up training text that can always be read back.

A turn is written as ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``, a line feed.  ``format_chats`` writes
every conversation with this template and ``parse`` reads it with a deterministic grammar.  Texts may hold the template's
own marks.  Each turn is therefore written plainly first and read back; where that does not give the turn again, its text
and role are escaped until it does:

* every run of bars behind a ``<`` gets one more bar, so ``<|im_end|>`` in a text becomes ``<||im_end|>``;
* a line feed in a role becomes ``<|n|>``.

Reading takes one bar from each such run.  The grammar accepts no mark inside a turn, so a text that merely looks escaped
fails the comparison too and is escaped in turn.

A formatted conversation is a list of ``pieces``, each with its ``text`` and whether the training ``loss`` counts it: the
texts of the assistant do, marks and all other texts do not.  The pieces joined give the whole text.

Everything is built from column functions.  Turns are escaped and checked one by one, wherever they lie; only then are the
turns of a conversation gathered into its one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
ROLE_BREAK = "<|n|>"
LEARNED = "assistant"


def _literal(mark: str) -> str:
    return mark.replace("|", r"\|").replace("\n", r"\n")


def escape(text: Column) -> Column:
    """One more bar for every run of bars behind a ``<``."""
    return F.regexp_replace(text, r"<(\|+)", "<$1|")


def unescape(text: Column) -> Column:
    """One bar less for every run of two or more bars behind a ``<``."""
    return F.regexp_replace(text, r"<\|(\|+)", "<$1")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(BEGIN), role, F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` of a formatted text; null if it breaks the grammar."""
    parts = F.split(formatted, _literal(END), -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)
    inner = F.transform(turns, lambda t: F.substring(t, F.lit(len(BEGIN) + 1), F.length(t)))
    sound = ((F.element_at(parts, -1) == "") & F.forall(turns, lambda t: t.startswith(BEGIN) & t.contains("\n"))
             & F.forall(inner, lambda t: ~t.rlike(r"<\|(?!\||n\|>)")))

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substring(t, F.length(role) + 2, F.length(t))).alias("text"))

    return F.when(sound, F.transform(inner, turn))


def format_chats(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) to one row each: conv_id and ``pieces``, array<struct<text, loss>>.

    Turns stand in the order of their numbers, those without one first, equal numbers by role and text; repeated rows
    are turns of their own.  Null roles and texts count as empty, a null conversation id is a conversation of its own,
    other columns are not read.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    as_given = F.array(F.struct("role", "text"))
    plain = F.coalesce(parse(_written(F.col("role"), F.col("text"))) == as_given, F.lit(False))
    shown = rows.select("conv_id", "turn", "role", "text", plain.alias("plain")).select(
        "conv_id", F.struct(
            "turn", "role", "text",
            F.when(F.col("plain"), F.col("role")).otherwise(F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))).alias("shown_role"),
            F.when(F.col("plain"), F.col("text")).otherwise(escape(F.col("text"))).alias("shown_text")).alias("turn"))
    whole = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(BEGIN), t["shown_role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["shown_text"].alias("text"), (t["role"] == LEARNED).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    given = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = whole.select("conv_id", given.alias("given"), pieces.alias("pieces"))
    same = F.coalesce(parse(joined(F.col("pieces"))) == F.col("given"), F.lit(False))
    return checked.select("conv_id", F.when(same, F.col("pieces")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as it was"))).alias("pieces"))


def joined(pieces: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: Column) -> Column:
    """All text that the loss counts, unescaped, nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_back(chats: DataFrame) -> DataFrame:
    """Per formatted conversation, what its text says: number and digest of its turns, length and digest of the learned text."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.select("conv_id", joined(F.col("pieces")).alias("formatted"), learned_text(F.col("pieces")).alias("learned"))
            .select("conv_id", parse(F.col("formatted")).alias("turns"), "learned", F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
