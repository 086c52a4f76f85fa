"""Chat records of any known layout as one marked-up text with a loss mask, in DataFrame operations only.

Each layout declares the nested field paths it is made of and how they map to turns.
A row's fingerprint for a layout is the hash of those of its paths that hold something
in the row.  The largest layout whose fingerprint is complete converts the row.  So one
table may mix prompts with completions, instructions with inputs and lists of messages,
and further filled columns do no harm.

The template marks every turn.  Control strings inside a text get a backslash
after their first character, one more if they have some already, so a text can
never end a turn or begin one and ``read_turns`` gives back exactly what went in.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LEARNED_ROLE = "assistant"

# Control strings of common chat templates: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL_TAIL = r"(\|[A-Za-z_0-9]+\|>|/?s>|/?INST\]|</?SYS>>)"
_CONTROL = r"([<\[])(\\*)" + _CONTROL_TAIL
_ESCAPED = r"([<\[])\\(\\*)" + _CONTROL_TAIL


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def turn(role: Column | str, text: Column) -> Column:
    """A canonical turn; a null role or text counts as empty."""
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


@dataclass(frozen=True)
class Layout:
    """Field paths a record is made of, and the array of turns they give."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]


def _messages(column: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(column, lambda m: turn(m[role], m[text]))


def _roles(column: Column) -> Column:
    return F.when(column == "human", "user").when(column == "gpt", "assistant").otherwise(column)


LAYOUTS = (
    Layout(("messages.content", "messages.role"), _messages("messages", "role", "content")),
    Layout(("turns.role", "turns.text"), _messages("turns", "role", "text")),
    Layout(
        ("conversations.from", "conversations.value"),
        lambda: F.transform("conversations", lambda m: turn(_roles(m["from"]), m["value"])),
    ),
    Layout(
        ("instruction", "output"),
        lambda: F.array(turn("user", F.col("instruction")), turn("assistant", F.col("output"))),
    ),
    Layout(
        ("input", "instruction", "output"),
        lambda: F.array(
            turn("user", F.concat_ws("\n\n", "instruction", "input")), turn("assistant", F.col("output"))
        ),
    ),
    Layout(
        ("completion", "prompt"), lambda: F.array(turn("user", F.col("prompt")), turn("assistant", F.col("completion")))
    ),
    Layout(
        ("prompt", "response"), lambda: F.array(turn("user", F.col("prompt")), turn("assistant", F.col("response")))
    ),
)


def field_paths(kind: T.DataType, before: str = "") -> list[str]:
    """Dotted paths of all leaves below a type; lists add no level of their own."""
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if not isinstance(kind, T.StructType):
        return [before]
    dot = f"{before}." if before else ""
    return [path for f in kind.fields for path in field_paths(f.dataType, dot + f.name)]


def fingerprint(records: DataFrame, known: set[str]) -> Column:
    """Hash of the known paths whose top-level column is not null in the row, in sorted order."""
    paths = sorted(known & set(field_paths(records.schema)))
    held = [F.when(F.col(f"`{p.split('.')[0]}`").isNotNull(), F.lit(p)) for p in paths]
    return F.xxhash64(F.concat_ws(",", *held)) if held else F.xxhash64(F.lit(""))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Each row's turns by the largest layout that is complete in it, the first of equally large ones; null if none is."""
    available = set(field_paths(records.schema))
    chosen = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in sorted(reversed(layouts), key=lambda x: len(x.paths)):  # the last that fits is used
        if set(layout.paths) <= available:
            complete = F.xxhash64(F.lit(",".join(sorted(layout.paths))))
            chosen = F.when(fingerprint(records, set(layout.paths)) == complete, layout.turns()).otherwise(chosen)
    return chosen


def turns_by_conversation(rows: DataFrame) -> DataFrame:
    """Records (conv_id, turns) from a table with one row per turn.

    Turns are ordered by ``turn``, null first; equal or missing numbers are
    ordered by role and text, and repeated rows stay.
    """
    one = F.struct("turn", turn(F.col("role"), F.col("text")).alias("said"))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("_all"))
    return listed.select("conv_id", F.transform("_all", lambda t: t["said"]).alias("turns"))


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``formatted`` and ``loss_mask`` to every record.

    The mask has one entry per turn: start and length, in code points, of what
    a model should learn there.  Starts count from the turn's own start marker;
    only assistant texts have a length above zero.  Rows of an unknown layout get
    nulls and are kept; a record without turns gives an empty text.
    """

    def marked(t: Column) -> Column:
        head = F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n"))
        body = escape(t["text"])
        length = F.when(t["role"] == LEARNED_ROLE, F.char_length(body)).otherwise(0)
        return F.struct(
            F.concat(head, body, F.lit(TURN_END + "\n")).alias("marked"),
            F.struct(F.char_length(head).alias("start"), length.alias("length")).alias("mask"),
        )

    rows = records.withColumn("_turns", F.transform(canonical_turns(records, layouts), marked))
    return (
        rows.withColumn("formatted", F.array_join(F.col("_turns.marked"), ""))
        .withColumn("loss_mask", F.col("_turns.mask"))
        .drop("_turns")
    )


def _segments(formatted: str) -> Column:
    """The formatted text cut before every turn, start markers included."""
    cut = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(cut, 2, F.greatest(F.size(cut) - 1, F.lit(0))), lambda s: F.concat(F.lit(TURN_START), s))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text, exactly as they went in."""

    def parsed(segment: Column) -> Column:
        role_end = F.instr(segment, "\n")
        role = F.substring(segment, len(TURN_START) + 1, role_end - len(TURN_START) - 1)
        text = F.substring(segment, role_end + 1, F.char_length(segment) - role_end - len(TURN_END) - 1)
        return turn(F.url_decode(role), unescape(text))

    return F.transform(_segments(formatted), parsed)


def learned_texts(formatted: str, mask: str) -> Column:
    """What lies under the loss mask, one text for each turn that has some."""
    under = F.zip_with(
        _segments(formatted), mask, lambda s, m: F.struct(F.substring(s, m["start"] + 1, m["length"]).alias("t"), m["length"].alias("n"))
    )
    return F.transform(F.filter(under, lambda u: u["n"] > 0), lambda u: unescape(u["t"]))
