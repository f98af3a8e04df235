"""Conversations of many layouts as one training text with a loss mask.

Chat data comes as prompts with answers, instructions with inputs, or lists of
messages under various field names. A layout is recognised by the fingerprint
of its nested field paths, and every known layout has one declarative mapping to
canonical turns. The training text marks turns with control strings and escapes
them inside texts, so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"

# Record schema of each layout, and its turns as SQL over the record `r`.
LAYOUTS = {
    "prompt STRING, completion STRING": "array(named_struct('role', 'user', 'text', r.prompt), named_struct('role', 'assistant', 'text', r.completion))",
    "prompt STRING, response STRING": "array(named_struct('role', 'user', 'text', r.prompt), named_struct('role', 'assistant', 'text', r.response))",
    "instruction STRING, output STRING": "array(named_struct('role', 'user', 'text', r.instruction), named_struct('role', 'assistant', 'text', r.output))",
    "instruction STRING, input STRING, output STRING": "array(named_struct('role', 'user', 'text', concat_ws('\\n', r.instruction, nullif(r.input, ''))), named_struct('role', 'assistant', 'text', r.output))",
    "messages ARRAY<STRUCT<role: STRING, content: STRING>>": "transform(r.messages, m -> named_struct('role', m.role, 'text', m.content))",
    "messages ARRAY<STRUCT<role: STRING, text: STRING>>": "transform(r.messages, m -> named_struct('role', m.role, 'text', m.text))",
    "conversations ARRAY<STRUCT<from: STRING, value: STRING>>": "transform(r.conversations, m -> named_struct('role', case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end, 'text', m.value))",
}

BLOCK_TURNS = 256
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
_HEADER = r"(?s)^### ((?:[^:\\]++|\\.)*+): "


def field_paths(kind: T.DataType) -> str:
    """The nested field names of a type, without its scalar types: ``OBJECT<messages: ARRAY<...>>``."""
    if isinstance(kind, T.StructType):
        return "OBJECT<" + ", ".join(f"{f.name}: {field_paths(f.dataType)}" for f in sorted(kind, key=lambda f: f.name)) + ">"
    return f"ARRAY<{field_paths(kind.elementType)}>" if isinstance(kind, T.ArrayType) else ""


def canonical_turns(records: DataFrame, record: str) -> DataFrame:
    """Adds ``layout`` (fingerprint of the record's field paths) and ``turns``, an array of role and text.

    ``record`` is a struct column, or a string column of JSON objects whose
    layout may change from row to row. The order of fields does not matter. A
    record of an unknown layout, a null or broken JSON has null ``turns`` and
    stays in the result with its fingerprint (null for no JSON).
    """
    kind = records.schema[record].dataType
    if isinstance(kind, T.StructType):
        paths: Column = F.lit(field_paths(kind))
    else:
        schema = F.schema_of_variant(F.try_parse_json(record))
        paths = F.regexp_replace(schema, r"(?<=[ <])(?:STRING|VOID|BOOLEAN|BIGINT|DOUBLE|DECIMAL\([^)]*\)|VARIANT)(?=[,>])", "")
    name = "`" + record.replace("`", "``") + "`"
    turns = F.lit(None).cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        known = field_paths(T.StructType.fromDDL(layout))
        source = name if isinstance(kind, T.StructType) else f"from_json({name}, '{layout}')"
        if not isinstance(kind, T.StructType) or known == field_paths(kind):
            mapped = F.expr(f"transform(array({source}), r -> {mapping})[0]").cast(TURNS)
            turns = F.when(F.xxhash64(paths) == F.xxhash64(F.lit(known)), mapped).otherwise(turns)
    return records.withColumn("layout", F.when(paths.isNotNull(), F.xxhash64(paths))).withColumn("turns", turns)


def _escaped(text: Column) -> Column:
    """The text with a backslash in every backslash, # and turn end, so that no control string is left in it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("#"), F.lit("\\#")), F.lit("</turn>"), F.lit("<\\/turn>"))


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _blocks(values: Column) -> Column:
    """The array cut into arrays of BLOCK_TURNS elements."""
    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(BLOCK_TURNS)))
    starts = starts.when(values.isNotNull(), F.array())
    return F.transform(starts, lambda at: F.slice(values, at, F.lit(BLOCK_TURNS)))


def _sums_before(values: Column, start: Column) -> Column:
    """``start`` plus the sum of all elements before each one, and the total at the end."""
    return F.aggregate(values, F.array(start), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))


def _running_sums(values: Column) -> Column:
    """The sum of all elements before each one.

    Appending copies an array, so sums run over blocks first and then within
    each block: the time stays close to proportional to the number of elements.
    """
    totals = F.transform(_blocks(values), lambda block: F.aggregate(block, F.lit(0), lambda a, n: a + n))
    parts = F.zip_with(
        _blocks(values), F.slice(_sums_before(totals, F.lit(0)), F.lit(1), F.size(totals)),
        lambda block, start: F.slice(_sums_before(block, start), F.lit(1), F.size(block)),
    )
    return F.flatten(parts)


def format_turns(conversations: DataFrame, turns: str = "turns") -> DataFrame:
    """Adds ``formatted`` (the training text) and ``loss_spans`` (start and length in code points of assistant texts).

    A null role or text counts as empty. Null ``turns`` give a null text and no
    spans; an empty list gives an empty text.
    """
    pieces = F.transform(
        F.col(turns),
        lambda t: F.struct(
            (t["role"] == "assistant").alias("learned"),
            F.concat(
                F.lit(TURN_START), F.replace(_escaped(F.coalesce(t["role"], F.lit(""))), F.lit(":"), F.lit("\\:")), F.lit(ROLE_END)
            ).alias("head"),
            _escaped(F.coalesce(t["text"], F.lit(""))).alias("body"),
        ),
    )
    made = conversations.withColumn("__pieces", pieces).withColumn(
        "formatted", F.array_join(F.transform("__pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
    )
    # Code points before each piece's body: heads, bodies and ends of all pieces before it.
    lengths = F.transform("__pieces", lambda p: F.length(p["head"]) + F.length(p["body"]) + len(TURN_END))
    offsets = _running_sums(lengths)
    spans = F.zip_with(
        "__pieces", F.col("__offsets"),
        lambda p, at: F.when(p["learned"], F.struct((at + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))),
    )
    made = made.withColumn("__offsets", offsets).withColumn("loss_spans", F.array_compact(spans))
    return made.drop("__pieces", "__offsets")


def read_turns(formatted: str | Column) -> Column:
    """The turns of a training text, exactly as they were formatted."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    parts = F.filter(F.split(formatted, TURN_END), lambda part: part != "")
    return F.transform(
        parts,
        lambda part: F.struct(
            _unescaped(F.regexp_extract(part, _HEADER, 1)).alias("role"),
            _unescaped(F.regexp_replace(part, _HEADER, "")).alias("text"),
        ),
    )


def learned_text(formatted: str, spans: str) -> Column:
    """All text under the loss mask, unescaped and joined without anything between.

    A span is found by counting characters from the start of a text, so blocks
    of spans are cut out first and each span within its block.
    """

    def block_text(block: Column) -> Column:
        start, last = block[0]["start"], F.element_at(block, -1)
        whole = F.substring(F.col(formatted), start + 1, last["start"] + last["length"] - start)
        # An array of one, so that the block's text is cut out once and not again for each span.
        return F.transform(F.array(whole), lambda text: F.array_join(
            F.transform(block, lambda s: _unescaped(F.substring(text, s["start"] - start + 1, s["length"]))), ""
        ))[0]

    return F.array_join(F.transform(_blocks(F.col(spans)), block_text), "")
