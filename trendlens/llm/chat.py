"""Chat records of any known layout as training text with a loss mask.

Records come as prompt/response pairs, instructions or message lists.  The
names of a record's nested fields, hashed, tell its layout; a declared
mapping then gives its turns as (role, text).  All steps are Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "</turn>\n"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Fields of a record and the SQL expression over them that gives its turns."""
    fields: str
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', '{role}', 'text', {text})"


_SPEAKER = "case x.`from` when 'human' then 'user' when 'gpt' then 'assistant' else x.`from` end"

LAYOUTS = [
    Layout("messages array<struct<content: string, role: string>>",
           "transform(r.messages, x -> named_struct('role', x.role, 'text', x.content))"),
    Layout("conversations array<struct<`from`: string, value: string>>",
           f"transform(r.conversations, x -> named_struct('role', {_SPEAKER}, 'text', x.value))"),
    Layout("prompt string, response string", f"array({_turn('user', 'r.prompt')}, {_turn('assistant', 'r.response')})"),
    Layout("prompt string, completion string", f"array({_turn('user', 'r.prompt')}, {_turn('assistant', 'r.completion')})"),
    Layout("question string, answer string", f"array({_turn('user', 'r.question')}, {_turn('assistant', 'r.answer')})"),
    Layout("instruction string, output string",
           f"array({_turn('user', 'r.instruction')}, {_turn('assistant', 'r.output')})"),
    Layout("instruction string, input string, output string",
           "array(" + _turn("user", r"concat_ws('\n\n', r.instruction, nullif(r.input, ''))") + f", {_turn('assistant', 'r.output')})"),
    Layout("system string, prompt string, response string",
           f"array({_turn('system', 'r.system')}, {_turn('user', 'r.prompt')}, {_turn('assistant', 'r.response')})"),
]


def shape(kind: T.DataType) -> str:
    """Names of all nested fields in name order, with their nesting but without value types."""
    if isinstance(kind, T.StructType):
        parts = [(f.name, shape(f.dataType)) for f in sorted(kind, key=lambda f: f.name)]
        return f"OBJECT<{', '.join(f'{name}: {below}' if below else name for name, below in parts)}>"
    return f"ARRAY<{shape(kind.elementType)}>" if isinstance(kind, T.ArrayType) else ""


def fingerprint(kind: T.DataType) -> str:
    return sha256(shape(kind).encode()).hexdigest()


def json_fingerprint(record: Column) -> Column:
    """The same fingerprint for JSON text, from the structure of each row's own value."""
    described = F.schema_of_variant(F.try_parse_json(record))
    return F.sha2(F.regexp_replace(described, r": (?!ARRAY|OBJECT)[A-Z]+(\(\d+,\d+\))?", ""), 256)


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """Adds ``turns`` (role, text), replacing an earlier column of that name.

    ``column`` is either a struct, whose layout its schema tells once, or JSON
    text, where each row may have another layout.  Unknown layouts and null
    records give null turns; null roles and texts become empty.
    """
    kind = records.schema[column].dataType
    over = "element_at(transform(array({0}), r -> {1}), 1)"
    turns = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        schema = T.StructType.fromDDL(layout.fields)
        if isinstance(kind, T.StructType):
            if fingerprint(schema) == fingerprint(kind):
                turns = F.expr(over.format(f"`{column}`", layout.turns))
        else:
            parsed = F.expr(over.format(f"from_json(`{column}`, '{layout.fields}')", layout.turns))
            turns = F.when(json_fingerprint(F.col(column)) == fingerprint(schema), parsed).otherwise(turns)
    clean = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"].cast("string"), F.lit("")).alias("role"),
                                                  F.coalesce(t["text"].cast("string"), F.lit("")).alias("text")))
    return records.withColumn("turns", clean)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per conv_id from rows (conv_id, turn, role, text), in turn order.

    Rows equal in turn follow role and text; repeated rows stay.  A conversation is
    one record, so the longest one must fit one row.
    """
    message = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.groupBy("conv_id").agg(F.struct(messages.alias("messages")).alias("record"))


def _escape(text: Column, more: str = "") -> Column:
    """A backslash goes before every backslash and # (and ``more``) and into end marks, so no text holds a mark."""
    return F.regexp_replace(text, r"([\\#" + more + r"]|(?<=<)/(?=turn>))", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(records: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Adds ``formatted``, where each turn reads ``### role: text</turn>`` and a line end, and ``loss_mask``.

    The mask has one entry per turn: code points before the trained text,
    those of the trained text (the escaped text of a ``trained`` role, else 0) and those after.
    """
    head = lambda t: F.concat(F.lit("### "), _escape(t["role"], ":"), F.lit(": "))
    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), _escape(t["text"]).alias("text"), t["role"].isin(*trained).alias("on")))
    number = lambda c: c.cast("long")
    mask = F.transform("_parts", lambda p: F.struct(
        number(F.length(p["head"])).alias("before"),
        number(F.when(p["on"], F.length(p["text"])).otherwise(0)).alias("trained"),
        number(len(END) + F.when(p["on"], 0).otherwise(F.length(p["text"]))).alias("after")))
    return (records.withColumn("_parts", parts)
            .withColumn("formatted", F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""))
            .withColumn("loss_mask", mask).drop("_parts"))


def _stored_turns(formatted: str) -> Column:
    parts = F.split(formatted, END)
    return F.slice(parts, 1, F.size(parts) - 1)


def read_turns(formatted: str = "formatted") -> Column:
    """The turns (role, text) that a formatted text holds, exactly as they went in."""
    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"(?s)^### ((?:[^\\:]++|\\.)*+): ", 1)
        return F.struct(_unescape(role).alias("role"), _unescape(F.substring(part, F.length(role) + 7, F.length(part))).alias("text"))
    return F.transform(_stored_turns(formatted), turn)


def trained_text(formatted: str = "formatted", mask: str = "loss_mask") -> Column:
    """All text under the mask in order, unescaped, with nothing between."""
    cut = F.zip_with(_stored_turns(formatted), mask, lambda part, m: _unescape(
        F.substring(part, (m["before"] + 1).cast("int"), m["trained"].cast("int"))))
    return F.array_join(cut, "")
