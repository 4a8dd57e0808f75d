"""Formatting of chats for training.

Chat data comes in many layouts: prompt and response, instruction with input
and output, lists of messages, or one row per turn.  A record's layout is
recognised by a fingerprint, the hash of its nested field paths, and the
fingerprint selects a declarative mapping to canonical turns (role, text).
A record with further fields, or without optional ones, has another fingerprint;
it takes the first mapping whose necessary fields it has.

The formatted text marks every turn.  Control strings inside texts, those of
this template and of other common ones, get a backslash after their first
character; a control string that already has backslashes there gets one more,
so taking one away restores every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The first character of a control string, backslashes, and what makes it one: <|...|>, <s>, </s>, [INST], [/INST].
_ESCAPABLE = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: an example with all its fields, those it can't do without, and its mapping to canonical turns."""

    name: str
    example: str
    needs: tuple[str, ...]
    turns: Callable[[Column], Column]


def field(path: str) -> Callable[[Column], Column]:
    return lambda record: F.try_variant_get(record, path, "string")


def fixed_turns(*turns: tuple[str, Sequence[str]]) -> Callable[[Column], Column]:
    """Turns of known roles; a turn's text is its non-empty fields, an empty line between them."""
    text = lambda record, paths: F.array_join(F.filter(F.array(*[field(p)(record) for p in paths]), lambda x: x != ""), "\n\n")
    return lambda record: F.array(*[F.struct(F.lit(role).alias("role"), text(record, paths).alias("text"))
                                    for role, paths in turns])


def listed_turns(path: str, role: str, text: str) -> Callable[[Column], Column]:
    """Turns held in a list of messages."""
    return lambda record: F.transform(F.try_variant_get(record, path, f"array<struct<{role}:string,{text}:string>>"),
                                      lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


def single_turn(role: str, text: str) -> Callable[[Column], Column]:
    return lambda record: F.array(F.struct(field(role)(record).alias("role"), field(text)(record).alias("text")))


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', ("$.messages[0].role", "$.messages[0].content"),
           listed_turns("$.messages", "role", "content")),
    Layout("speakers", '{"conversations": [{"from": "", "value": ""}]}', ("$.conversations[0].from", "$.conversations[0].value"),
           listed_turns("$.conversations", "from", "value")),
    Layout("prompt", '{"prompt": "", "response": ""}', ("$.prompt", "$.response"),
           fixed_turns(("user", ["$.prompt"]), ("assistant", ["$.response"]))),
    Layout("completion", '{"prompt": "", "completion": ""}', ("$.prompt", "$.completion"),
           fixed_turns(("user", ["$.prompt"]), ("assistant", ["$.completion"]))),
    Layout("instruction", '{"instruction": "", "input": "", "output": ""}', ("$.instruction", "$.output"),
           fixed_turns(("user", ["$.instruction", "$.input"]), ("assistant", ["$.output"]))),
    Layout("turn rows", '{"role": "", "text": ""}', ("$.role", "$.text"), single_turn("$.role", "$.text")),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def layout_fingerprint(record: Column) -> Column:
    """Hash of a record's nested field paths; the types and values of its fields don't matter."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z0-9_]+(\([0-9, ]+\))?", ""))


def _has_fields(record: Column, layout: Layout) -> Column:
    return reduce(Column.__and__, [F.try_variant_get(record, path, "variant").isNotNull() for path in layout.needs])


def canonical_turns(records: DataFrame, id_col: str, record_col: str, order_col: str | None = None,
                    layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """(id_col, place, layout, role, text): the turns of variant records, one row each.

    ``place`` sorts a chat's turns: the record's ``order_col``, then the turn's
    position in the record.  Null roles and texts count as empty, and other
    names of the user and the assistant become ``user`` and ``assistant``.
    A record whose layout is unknown, a null record among them, gives one row with null layout,
    role and text, so that nothing is lost unseen.
    """
    print_of = layout_fingerprint(F.col("record"))
    known = ([(x, _has_fields(F.col("record"), x)) for x in reversed(layouts)]
             + [(x, F.col("print") == layout_fingerprint(F.parse_json(F.lit(x.example)))) for x in layouts])
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout, fits in known:
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, layout.turns(F.col("record")).cast(_TURNS)).otherwise(turns)
    rows = records.select(F.col(id_col).alias("id"), F.col(record_col).alias("record"),
                          (F.col(order_col) if order_col else F.lit(0)).cast("long").alias("record_place"))
    spread = (rows.withColumn("print", print_of).withColumn("layout", name)
              .select("id", "record_place", "layout", F.posexplode_outer(turns).alias("turn_place", "turn")))
    role = F.coalesce("turn.role", F.lit(""))
    renamed = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), role), role)
    mapped = F.col("layout").isNotNull() & F.col("turn").isNotNull()
    return spread.select(F.col("id").alias(id_col), F.struct("record_place", "turn_place").alias("place"), "layout",
                         F.when(mapped, renamed).alias("role"), F.when(mapped, F.coalesce("turn.text", F.lit(""))).alias("text"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), escape(role), F.lit(TEXT), escape(text), F.lit(END))


def format_chats(turns: DataFrame, id_col: str) -> DataFrame:
    """(id_col, formatted, n_unmapped): one training text per chat from canonical turns.

    Turns in the same place are ordered by role and text; repeated ones stay.
    Turns without a role, which unknown layouts leave, are not formatted but counted in ``n_unmapped``;
    a chat of such turns alone has an empty text.
    A chat is one text, so its turns meet in one task; the chats of an empty table are none.
    """
    mapped = F.col("role").isNotNull()
    return turns.groupBy(F.col(id_col).alias("id")).agg(
        F.array_sort(F.collect_list(F.when(mapped, F.struct("place", "role", "text")))).alias("turns"),
        F.count_if(~mapped).alias("n_unmapped")).select(
        F.col("id").alias(id_col),
        F.array_join(F.transform("turns", lambda t: format_turn(t["role"], t["text"])), "").alias("formatted"), "n_unmapped")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat, as they were before formatting."""
    quoted = lambda marker: marker.replace("|", r"\|")
    parts = F.filter(F.split(formatted, quoted(END), -1), lambda x: x != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring(F.split(part, quoted(TEXT), 2)[0], F.lit(len(START) + 1), F.length(part))).alias("role"),
        unescape(F.split(part, quoted(TEXT), 2)[1]).alias("text")))


def trained_text(turns: Column, role: str = "assistant") -> Column:
    """The texts that the loss is taken over: those of the assistant."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == role), lambda t: t["text"]), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations given as rows (conv_id, turn, role, text) and digests what the result holds.

    One row per conversation: its number of turns, digests of all turns and
    of the text under the loss mask, and the lengths of that text and of the
    formatted chat in code points.
    """
    records = conversations.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    chats = format_chats(canonical_turns(records, "conv_id", "record", "turn"), "conv_id")
    back = chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("trained", trained_text(F.col("turns")))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
