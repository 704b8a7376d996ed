"""Chat records of different layouts, converted to turns and written in one chat template.

The fields of a record, down to those of its messages, are hashed to a fingerprint. A layout declares
the fields it needs and where its turns lie in them, so the fingerprint selects the layout, record by
record. Fields that no layout names do not matter.

The template writes each turn as ``<|role|>``, a line feed, the text, ``</s>`` and a line feed. Control
strings inside a role or text get a backslash after their first character, and one more if they have some
already, so the original comes back exactly. Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN = "struct<role:string,text:string>"
_ROLE_OPEN, _ROLE_CLOSE, _END = "<|", "|>\n", "</s>\n"

# What follows the first character of a control string: <s> </s> <| |> [INST] [/INST]
_CONTROLS = {"<": r"/?s>|\|", r"\|": ">", r"\[": r"/?INST\]"}
_TO_ESCAPE = "|".join(rf"(?<={first})\\*(?={rest})" for first, rest in _CONTROLS.items())
_ESCAPED = "|".join(rf"(?<={first})\\(?=\\*(?:{rest}))" for first, rest in _CONTROLS.items())


@dataclass(frozen=True)
class Messages:
    """A layout with a list of messages. ``roles`` renames roles; others keep their name."""

    name: str
    messages: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def field_sets(self) -> list[set[str]]:
        """The sets of fields by which records of this layout are known; a list can be without messages."""
        return [{self.messages, f"{self.messages}[0].{self.role}", f"{self.messages}[0].{self.text}"}, {self.messages}]

    def turns(self, record: Column) -> Column:
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"

        def turn(message: Column) -> Column:
            role = message[self.role]
            for old, new in self.roles:
                role = F.when(message[self.role] == old, F.lit(new)).otherwise(role)
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(F.try_variant_get(record, f"$.{self.messages}", kind), turn)


@dataclass(frozen=True)
class Fields:
    """A layout with one field per part of a turn. Parts of one role in a row are one turn, a blank line between them.

    A turn that has ``optional`` fields only is left out where they are absent or empty.
    """

    name: str
    parts: tuple[tuple[str, str], ...]  #: role and field, in order
    optional: tuple[str, ...] = ()

    def field_sets(self) -> list[set[str]]:
        """The sets of fields by which records of this layout are known."""
        needed = {field for _, field in self.parts} - set(self.optional)
        return [needed | set(some) for n in range(len(self.optional) + 1) for some in combinations(self.optional, n)]

    def turns(self, record: Column) -> Column:
        out = []
        for role, parts in groupby(self.parts, key=lambda part: part[0]):
            names = [field for _, field in parts]
            text = F.concat_ws("\n\n", *(F.nullif(F.try_variant_get(record, f"$.{name}", "string"), F.lit("")) for name in names))
            turn = F.struct(F.lit(role).alias("role"), text.alias("text"))
            out.append(F.when(text != "", turn) if set(names) <= set(self.optional) else turn)
        return F.array_compact(F.array(*out))


_SPEAKERS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))

LAYOUTS = (
    Messages("role and text", "messages", "role", "text"),
    Messages("role and content", "messages", "role", "content"),
    Messages("from and value", "conversations", "from", "value", _SPEAKERS),
    Fields("prompt", (("user", "prompt"), ("assistant", "completion"))),
    Fields("prompt and response", (("user", "prompt"), ("assistant", "response"))),
    Fields("instruction", (("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
    Fields("question", (("system", "system_prompt"), ("user", "question"), ("assistant", "response")), optional=("system_prompt",)),
)


def _digest(fields: Iterable[Column]) -> Column:
    return F.xxhash64(F.concat_ws("\n", *fields))


def fingerprint(record: Column, layouts: Iterable[Messages | Fields] = LAYOUTS) -> Column:
    """A hash of those fields of a VARIANT record that some layout names.

    A field counts if it is there, even if it is null. An empty list of messages has no fields inside.
    """
    known = sorted(set().union(*(fields for layout in layouts for fields in layout.field_sets())))
    return _digest(F.when(F.try_variant_get(record, f"$.{field}", "variant").isNotNull(), F.lit(field)) for field in known)


def canonical_turns(records: DataFrame, record: str = "record", layouts: Iterable[Messages | Fields] = LAYOUTS) -> DataFrame:
    """Replace a VARIANT column by ``layout``, the layout's name, and ``turns``, an array of ``role`` and ``text``.

    A null role or text is empty. A list without messages has no turns. Records of an unknown layout,
    null ones included, keep their row, with both columns null; so does ``turns`` where what should be a
    list of messages is something else. Repeated records are converted each time. Columns that have the
    new ones' names are replaced.
    """
    layouts = list(layouts)
    others = [c for c in records.columns if c not in (record, "layout", "turns")]
    marked = records.select(*(F.col(f"`{c}`") for c in others), F.col(record).alias("__record"), fingerprint(F.col(record), layouts).alias("__print"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(f"array<{_TURN}>")
    for layout in reversed(layouts):
        found = F.col("__print").isin(*(_digest(map(F.lit, sorted(fields))) for fields in layout.field_sets()))
        name = F.when(found, F.lit(layout.name)).otherwise(name)
        turns = F.when(found, layout.turns(F.col("__record"))).otherwise(turns)
    return marked.select(*(F.col(f"`{c}`") for c in others), name.alias("layout"), turns.alias("turns"))


def escaped(text: Column) -> Column:
    """The text with its control strings broken by backslashes."""
    return F.regexp_replace(text, _TO_ESCAPE, r"$0\\")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "")


def formatted(turns: Column, learned: str = "assistant") -> Column:
    """The turns in the template, as an array of segments with a ``text`` and whether it counts in the ``loss``.

    The segments' texts, one after another, are the formatted conversation. The texts of turns whose role is
    ``learned``, and nothing else, count in the loss. No turns give no segments; null gives null.
    """

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        no = F.lit(False)
        return F.array(
            segment(F.concat(F.lit(_ROLE_OPEN), escaped(turn["role"]), F.lit(_ROLE_CLOSE)), no),
            segment(escaped(turn["text"]), turn["role"] == learned),
            segment(F.lit(_END), no),
        )

    return F.flatten(F.transform(turns, segments))


def joined_text(segments: Column) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text that counts in the loss, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, read back from its text."""

    def turn(part: Column) -> Column:
        at = F.locate(_ROLE_CLOSE, part, len(_ROLE_OPEN) + 1)
        role = F.substring(part, F.lit(len(_ROLE_OPEN) + 1), at - len(_ROLE_OPEN) - 1)
        body = F.substring(part, at + len(_ROLE_CLOSE), F.length(part))
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    return F.transform(F.filter(F.split(text, _END), lambda part: part != ""), turn)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One VARIANT ``record`` with a list of messages per ``conv_id``, from a table with one message per row.

    Messages are in order of ``turn``, null first; equal ones are in order of role and text, and repeated rows
    are repeated messages. A conversation becomes one value, as training examples are, so it has to fit in a row.
    """
    messages = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    record = F.to_variant_object(F.struct(F.transform(messages, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages")))
    return rows.groupBy("conv_id").agg(record.alias("record"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations of one message per row (``conv_id``, ``turn``, ``role``, ``text``) in the chat template.

    Returns ``conv_id``, ``layout`` and ``segments``, as ``formatted`` makes them.
    """
    turns = canonical_turns(conversation_records(rows))
    return turns.select("conv_id", "layout", formatted(F.col("turns")).alias("segments"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns, lengths and checksums of formatted conversations, all read back from the segments."""
    text = conversations.select("conv_id", "layout", joined_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    read = text.withColumn("turns", read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        "layout",
    )
