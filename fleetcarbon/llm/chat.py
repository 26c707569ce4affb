"""Chat formatting with a finite-state machine over roles.

A template says in data how a turn is written, which roles may follow each
other, and whose texts are trained on.  Formatting turns each conversation
into text segments, each with a loss flag; joined, they are the training text.

Markers are written ``<|name|>``.  Inside texts and roles the sequence ``<|``
can't appear: a backslash is set between the two characters, and one more
where backslashes stand there already, so that the step can be undone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT = "{role}", "{text}"
START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """``turn``: the pieces of a turn in order, markers or ROLE or TEXT.
    ``follows``: for each state (START or a role), the roles that may come next.
    ``final``: the states a conversation may end in.  ``trained``: the roles
    whose texts bear loss."""

    turn: tuple[str, ...] = ("<|turn|>", ROLE, "<|text|>", TEXT, "<|end|>")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def last_state(roles: Column, template: ChatTemplate) -> Column:
    """The state after all ``roles``: the last role, or INVALID from the first
    role that may not follow on."""
    allowed = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles])
    return F.aggregate(roles, F.lit(START), lambda state, role: F.when(
        F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit(INVALID)))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: its key, ``valid``, ``segments`` (an array of
    text and loss) and ``formatted``, the segments' texts joined.

    Rows are taken by ``turn``, equal turns by role and text; a repeated row is
    a turn of its own.  A null role or text counts as empty.  Conversations
    whose roles break the template's order are formatted as well and have
    ``valid`` false.  Neighbouring segments with the same flag stay apart, so
    each trained text is one segment.
    """
    template = template or ChatTemplate()
    rows = turns.select(conversation, F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("_turn"))
    chats = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    def pieces(row: Column) -> Column:
        trained = row["role"].isin(*template.trained)
        written = {ROLE: escape(row["role"]), TEXT: escape(row["text"])}
        return F.array(*[F.struct(written.get(piece, F.lit(piece)).alias("text"),
                                  (trained if piece == TEXT else F.lit(False)).alias("loss")) for piece in template.turn])

    state = last_state(F.transform("_turns", lambda t: t["role"]), template)
    return (chats.withColumns({"valid": state.isin(*template.final), "segments": F.flatten(F.transform("_turns", pieces))})
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")).drop("_turns"))


def read_back(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role and text) that a formatted conversation was made of."""
    template = template or ChatTemplate()
    marker = r"<\|\w+\|>"
    if any(p not in (ROLE, TEXT) for p in template.turn[1::2]) or len(template.turn) != 5:
        raise ValueError("a turn can be read back if it is marker, role, marker, text, marker")
    # Splitting leaves an empty part before each turn's first marker.
    parts = F.split(formatted, marker)
    first, second = F.filter(parts, lambda _, i: i % 3 == 1), F.filter(parts, lambda _, i: i % 3 == 2)
    roles, texts = (first, second) if template.turn.index(ROLE) < template.turn.index(TEXT) else (second, first)
    return F.zip_with(roles, texts, lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))
