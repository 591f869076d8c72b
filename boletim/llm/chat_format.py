r"""Chat records of different layouts as one training format.

Data sets store chats as prompt and completion columns, as instructions, or as
arrays of messages under various names. Each row's fingerprint is a hash of the
nested field paths that it fills. The fingerprint selects a declarative mapping
(``LAYOUTS``) to canonical turns, an array of (role, text).

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles
and texts every ``<|`` gets a backslash after the ``<`` (and ``<\|`` one more),
so text can never act as a control string and is restored exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Messages:
    """Turns held in an array of structs."""

    array: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"

    def turns(self) -> Column:
        def turn(message: Column) -> Column:
            role = message[self.role].cast("string")
            for old, new in self.roles.items():
                role = F.when(message[self.role] == old, F.lit(new)).otherwise(role)
            return F.struct(_text(role).alias("role"), _text(message[self.text]).alias("text"))

        return F.transform(F.col(f"`{self.array}`"), turn)


@dataclass(frozen=True)
class Fields:
    """Turns held in columns of their own: (role, columns joined by a blank line)."""

    columns: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(c for _, names in self.columns for c in names)

    def turns(self) -> Column:
        return F.array(*[
            F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[F.col(f"`{c}`") for c in names]).alias("text"))
            for role, names in self.columns
        ])


def _answered(question: tuple[str, ...], answer: str) -> Fields:
    return Fields((("user", question), ("assistant", (answer,))))


LAYOUTS = (
    Messages("turns", "role", "text"),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    *(_answered((q,), a) for q, a in product(("prompt", "question", "instruction"), ("completion", "response", "answer", "output"))),
    _answered(("instruction", "input"), "output"),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(schema: T.StructType) -> dict[str, tuple[str, ...]]:
    """Nested field paths below each top-level column; ``[]`` marks an array."""

    def below(kind: T.DataType, at: str) -> list[str]:
        if isinstance(kind, T.ArrayType):
            return below(kind.elementType, f"{at}[]")
        if isinstance(kind, T.StructType):
            return [p for f in kind for p in below(f.dataType, f"{at}.{f.name}")]
        return [at]

    return {f.name: tuple(below(f.dataType, f.name)) for f in schema}


def row_fingerprint(schema: T.StructType, layouts=LAYOUTS) -> Column:
    """Hash of the sorted field paths that a row fills, among those any layout uses."""
    used = {p for layout in layouts for p in layout.paths}
    filled = {p: name for name, paths in field_paths(schema).items() for p in paths if p in used}
    parts = [F.when(F.col(f"`{filled[p]}`").isNotNull(), F.lit(p)) for p in sorted(filled)]
    return F.sha2(F.concat_ws("\n", *parts), 256) if parts else F.lit(fingerprint(()))


def canonical_turns(records: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """``records`` with ``turns``; null where the filled fields match no layout.

    Columns that no layout names are kept and ignored. Null roles and texts
    inside an array of messages count as empty.
    """
    present = {p for paths in field_paths(records.schema).values() for p in paths}
    mark, chosen = row_fingerprint(records.schema, layouts), F.lit(None).cast(TURNS)
    for layout in layouts:
        if present.issuperset(layout.paths):
            chosen = F.when(mark == fingerprint(layout.paths), layout.turns().cast(TURNS)).otherwise(chosen)
    return records.withColumn("turns", chosen)


def gather_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Records (key, turns) from a table with one row per turn.

    Turns are in order of ``turn``, ties in order of role and text; repeated
    rows stay repeated. Rows without a key form one record without a key.
    """
    line = F.struct(F.col(turn).alias("turn"), _text(F.col(role)).alias("role"), _text(F.col(text)).alias("text"))
    held = F.sort_array(F.collect_list(line))
    return rows.groupBy(key).agg(held.alias("held")).select(
        key, F.transform("held", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns")
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: Column) -> Column:
    """The training text of canonical turns."""
    def line(turn: Column) -> Column:
        return F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR), escape(turn["text"]), F.lit(END))

    return F.array_join(F.transform(turns, line), "")


def format_chats(records: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """``records`` with their canonical ``turns`` and the training text ``formatted``.

    Rows of an unknown layout have null in both; a chat without turns is "".
    """
    return canonical_turns(records, layouts).withColumn("formatted", format_turns(F.col("turns")))


def loss_segments(formatted: Column, trained_role: str = TRAINED_ROLE) -> Column:
    """The training text cut into (text, in_loss) segments that join to it again.

    A turn gives its header and its text; the loss covers the escaped texts of
    ``trained_role`` and nothing else.
    """
    closed = F.split(formatted, r"<\|im_end\|>", -1)
    turns = F.slice(closed, 1, F.greatest(F.size(closed) - 1, F.lit(0)))

    def cut(turn: Column) -> Column:
        parts = F.split(turn, r"<\|im_sep\|>", 2)
        header = F.concat(parts[0], F.lit(SEPARATOR))
        return F.array(
            F.struct(header.alias("text"), F.lit(False).alias("in_loss")),
            F.struct(parts[1].alias("text"), (parts[0] == START + trained_role).alias("in_loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")),
        )

    return F.flatten(F.transform(turns, cut))


def parse_turns(formatted: Column) -> Column:
    """The canonical turns that ``formatted`` was made from."""
    closed = F.split(formatted, r"<\|im_end\|>", -1)

    def turn(text: Column) -> Column:
        parts = F.split(text, r"<\|im_sep\|>", 2)
        return F.struct(
            unescape(F.substring(parts[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.slice(closed, 1, F.greatest(F.size(closed) - 1, F.lit(0))), turn)


def chat_digest(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and digests of what a reader gets back from the training texts,
    to compare two versions of a formatted set."""
    read = formatted.select(
        key, "formatted", parse_turns(F.col("formatted")).alias("turns"), loss_segments(F.col("formatted")).alias("segments")
    )
    trained = F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"]))
    loss = F.array_join(trained, "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
