"""Chat training texts from records of different layouts.

A record's layout is told by a fingerprint: the hash of the nested field paths
that it fills.  Each known fingerprint selects a declared mapping to canonical
turns, which one template writes out.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"

# Speaker names of other layouts and the roles they stand for.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.alias("text"))


def _listed(column: str, role: str, text: str, renamed: bool = False) -> Column:
    known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    name = lambda m: F.coalesce(known[m[role]], m[role]) if renamed else m[role]
    return F.transform(column, lambda m: F.struct(name(m).cast("string").alias("role"), m[text].cast("string").alias("text")))


def _instructed(answer: str, *more: str) -> Column:
    return F.array(_turn("user", F.concat_ws("\n\n", "instruction", *more)), _turn("assistant", F.col(answer)))


# Field paths that a record of each layout fills, and its turns.
LAYOUTS = {
    ("messages.content", "messages.role"): lambda: _listed("messages", "role", "content"),
    ("conversations.from", "conversations.value"): lambda: _listed("conversations", "from", "value", renamed=True),
    ("completion", "prompt"): lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("completion"))),
    ("prompt", "response"): lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("response"))),
    ("instruction", "output"): lambda: _instructed("output"),
    ("input", "instruction", "output"): lambda: _instructed("output", "input"),
    ("instruction", "response"): lambda: _instructed("response"),
}
_KNOWN = {path for paths in LAYOUTS for path in paths}


def _paths(schema: T.StructType) -> dict[str, str]:
    """Known field paths of the schema and the top-level column each lies in."""
    found = {}
    for field in schema:
        kind = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else field.dataType
        inner = kind.fieldNames() if isinstance(kind, T.StructType) else []
        found |= {path: field.name for path in [field.name, *(f"{field.name}.{x}" for x in inner)] if path in _KNOWN}
    return found


def fingerprint(schema: T.StructType) -> Column:
    """Hash of the known field paths that a record fills, in order."""
    filled = [F.when(F.col(top).isNotNull(), F.lit(path)) for path, top in sorted(_paths(schema).items())]
    return F.xxhash64(F.concat_ws(",", *filled) if filled else F.lit(""))


def turns(schema: T.StructType) -> Column:
    """The record's turns as (role, text); null where no layout fits."""
    present, mark, found = _paths(schema), fingerprint(schema), None
    for paths, mapping in LAYOUTS.items():
        if present.keys() >= set(paths):
            fits = mark == F.xxhash64(F.lit(",".join(paths)))
            found = F.when(fits, mapping()) if found is None else found.when(fits, mapping())
    return found if found is not None else F.lit(None).cast("array<struct<role: string, text: string>>")


def escape(text: Column) -> Column:
    """Keep texts free of ``<|``: between the two characters goes one backslash more than there was."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(records: DataFrame) -> DataFrame:
    """``records`` with formatted and loss_spans.

    Each turn is a start mark, its role, a line break, its text, an end mark and
    a line break.  Control strings inside roles and texts are escaped
    reversibly; null ones count as empty.  loss_spans holds begin (from 0) and
    length, in characters of ``formatted``, of each assistant text.  Both are
    null for a record of no known layout.  Columns of these names are replaced.
    """
    role = lambda t: F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE))
    parts = F.transform("chat_turns", lambda t: F.struct(F.concat(F.lit(START), role(t), F.lit("\n")).alias("head"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin: int, length: int>>").alias("spans"))

    def add(found: Column, part: Column) -> Column:
        begin, length = found["at"] + F.length(part["head"]), F.length(part["text"])
        span = F.struct(begin.alias("begin"), length.alias("length"))
        spans = F.when(part["loss"], F.array_append(found["spans"], span)).otherwise(found["spans"])
        return F.struct((begin + length + len(END) + 1).alias("at"), spans.alias("spans"))

    kept = [c for c in records.columns if c not in ("formatted", "loss_spans")]
    return (
        records.withColumn("chat_turns", turns(records.schema))
        .withColumn("chat_parts", parts)
        .withColumn("formatted", F.array_join(F.transform("chat_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), ""))
        .withColumn("loss_spans", F.aggregate("chat_parts", zero, add)["spans"])
        .select(*kept, "formatted", "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, with their roles and texts as they were."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")
    inner = lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p))
    role = lambda p: F.substring_index(inner(p), "\n", 1)
    text = lambda p: F.substring(inner(p), F.length(role(p)) + 2, F.length(p))
    return F.transform(pieces, lambda p: F.struct(unescape(F.replace(role(p), F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text(p)).alias("text")))


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record (conv_id, messages) for each conversation given as a row per turn.

    Turns go by number, null first; rows that repeat a number are ordered by
    role and text, and all are kept.  Null roles and texts count as empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    message = lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))
    return rows.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list(turn)), message).alias("messages"))


def chat_digest(rows: DataFrame) -> DataFrame:
    """Format all conversations and describe each from its output.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of each
    turn), loss_chars and loss_sha256 (all text under the loss mask), formatted_chars.
    """
    found = format_chats(conversation_records(rows)).withColumn("read", read_turns(F.col("formatted")))
    loss = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["begin"] + 1, s["length"])))
    found = found.withColumn("loss", F.array_join(loss, ""))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
