"""Bringing chat records of different layouts into one training format, with DataFrame functions only.

Records arrive as VARIANT values. The nested field paths of a record are its
schema, and their hash picks the mapping that turns the record into turns:
a list of messages, or single fields that each hold one speaker's words.

The template marks every turn. Control strings inside a text get a backslash
after their first character, one more if some are there already, so the text
can be restored exactly. The output is a list of segments, each with a flag
that says whether the model is trained on it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"

# Control strings of common chat templates, without their first character.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class MessageList:
    """A record with one list of messages, each with a speaker and a text; ``speakers`` renames speakers."""

    path: str
    role: str
    text: str
    speakers: dict[str, str] = field(default_factory=dict)

    def schemas(self) -> list[str]:
        inner = ", ".join(sorted((self.role, self.text)))
        return [f"OBJECT<{self.path}: ARRAY<OBJECT<{inner}>>>", f"OBJECT<{self.path}: ARRAY<>>"]

    def turns(self, record: Column) -> Column:
        messages = F.variant_get(record, f"$.{self.path}", f"array<struct<`{self.role}` string, `{self.text}` string>>")
        names = F.create_map(*[F.lit(x) for pair in self.speakers.items() for x in pair]) if self.speakers else None

        def turn(message: Column) -> Column:
            role = message[self.role]
            return F.struct((F.coalesce(names[role], role) if self.speakers else role).alias("role"), message[self.text].alias("text"))

        return F.transform(messages, turn)


@dataclass(frozen=True)
class SpeakerFields:
    """A record with a field, or several to be joined, for each speaker; ``optional`` fields may be missing."""

    speakers: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def schemas(self) -> list[str]:
        needed = [name for _, names in self.speakers for name in names if name not in self.optional]
        chosen = [extra for n in range(len(self.optional) + 1) for extra in combinations(self.optional, n)]
        return [f"OBJECT<{', '.join(sorted([*needed, *extra]))}>" for extra in chosen]

    def turns(self, record: Column) -> Column:
        def said(names: tuple[str, ...]) -> Column:
            return F.concat_ws("\n\n", *[F.nullif(F.try_variant_get(record, f"$.{name}", "string"), F.lit("")) for name in names])

        spoken = F.array(*[F.struct(F.lit(role).alias("role"), said(names).alias("text")) for role, names in self.speakers])
        return F.filter(spoken, lambda turn: (turn["role"] != "system") | (turn["text"] != ""))


LAYOUTS = (
    MessageList("messages", "role", "content"),
    MessageList("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    SpeakerFields((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), ("system", "input")),
    SpeakerFields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    SpeakerFields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    SpeakerFields((("user", ("context", "question")), ("assistant", ("answer",))), ("context",)),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a VARIANT record; the types of plain values don't matter."""
    untyped = F.regexp_replace(F.schema_of_variant(record), r"(: )?\b(?!ARRAY<|OBJECT<)[A-Z]+(\(\d+,\d+\))?(?=[,>]|$)", "")
    return F.xxhash64(untyped)


def canonical_turns(record: Column, layouts: tuple[MessageList | SpeakerFields, ...] = LAYOUTS) -> Column:
    """Turns (role, text) of a VARIANT record; NULL where no layout has its fingerprint.

    A NULL role or text becomes empty. A list without messages has no turns.
    """
    known, chosen = fingerprint(record), None
    for layout in layouts:
        fits = known.isin(*[F.xxhash64(F.lit(schema)) for schema in layout.schemas()])
        chosen = F.when(fits, layout.turns(record)) if chosen is None else chosen.when(fits, layout.turns(record))
    return F.transform(chosen, lambda turn: F.struct(F.coalesce(turn["role"], F.lit("")).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def segments(turns: Column) -> Column:
    """The formatted conversation as segments (text, trained): only what an assistant says is trained on."""

    def parts(turn: Column) -> Column:
        pieces = (F.concat(F.lit(BEGIN), F.url_encode(turn["role"]), F.lit("\n")), F.lit(False)), (escape(turn["text"]), turn["role"] == "assistant"), (F.lit(END), F.lit(False))
        return F.array(*[F.struct(text.alias("text"), trained.alias("trained")) for text, trained in pieces])

    return F.flatten(F.transform(turns, parts))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """What the model is trained on, restored and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_back(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    marked = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = part.substr(F.length(role) + 2, F.length(part))
        return F.struct(F.url_decode(role.substr(F.lit(len(BEGIN) + 1), F.length(role))).alias("role"), unescape(said).alias("text"))

    return F.transform(marked, turn)


def records(rows: DataFrame) -> DataFrame:
    """(conv_id, record) with the rows of each conversation (conv_id, turn, role, text) as a list of messages.

    Messages follow ``turn``, NULL first; rows of the same turn follow their
    role and text, and repeated rows stay. A conversation is one training
    example and has to fit into one row.
    """
    told = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(told, lambda row: F.struct(row["role"].alias("role"), row["text"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def format_chats(chats: DataFrame, layouts: tuple[MessageList | SpeakerFields, ...] = LAYOUTS) -> DataFrame:
    """``chats`` with its VARIANT column ``record`` replaced by the formatted ``segments``.

    Records of an unknown layout keep their row and get NULL segments.
    """
    return chats.withColumn("segments", segments(canonical_turns(F.col("record"), layouts))).drop("record")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations of ``rows`` and describe what can be read back from the formatted text."""
    text = format_chats(records(rows)).select("conv_id", formatted(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
    told = text.withColumn("turns", read_back(F.col("formatted")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return told.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
