"""Conversations as training text with a loss mask, through a chat template.

Texts are escaped, so nothing that someone wrote can pass for the end of a turn, and the
formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kerbside.llm.templates import compile_template, escaper

# What marks a turn; neither string can occur in an escaped text.
CONTROLS = ["<|", "|>"]
TEMPLATE = (
    "{% for turn in turns %}<|{{ turn.role | escape }}|>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn that ``TEMPLATE`` printed."""
    plain = escaper(CONTROLS)[1]
    return [(plain(role), plain(text)) for role, text in _TURN.findall(formatted)]


def format_chats(
    conversations: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    template: str = TEMPLATE, controls: list[str] | None = None,
) -> DataFrame:
    """One row per conversation: ``id``, ``formatted`` and ``learn``, the spans to learn.

    A span is the first character and the one behind the last.  Turns come in order of
    ``turn``, nulls first, equal ones by role and text; repeated rows are repeated turns.  Null
    roles and texts are empty.  Rows with a null id form one conversation.  Other columns are
    ignored.  A conversation is one text, so its turns meet in one task.
    """
    controls = CONTROLS if controls is None else controls
    compile_template(template, controls)  # a bad template fails here, not in a task
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col(id).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        show = compile_template(template, controls)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                found = [show({"turns": turns}) for turns in part.column(1).to_pylist()]
                spans = [[{"start": x, "stop": y} for x, y in spans] for _, spans in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x for x, _ in found], pa.string()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))], [id, "formatted", "learn"])

    kind = conversations.schema[id].dataType.simpleString()
    return whole.mapInArrow(render, f"`{id}` {kind}, formatted string, learn array<struct<start: long, stop: long>>")


def read_chats(formatted: DataFrame) -> DataFrame:
    """What ``format_chats`` printed with ``TEMPLATE``, read back from its text.

    Adds ``turns``, with ``role`` and ``text``, and ``learned``, the text under the loss mask.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = escaper(CONTROLS)[1]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                texts, spans = part.column(1).to_pylist(), part.column(2).to_pylist()
                turns = [[{"role": role, "text": text} for role, text in read_turns(x)] for x in texts]
                learned = ["".join(plain(x[span["start"] : span["stop"]]) for span in each) for x, each in zip(texts, spans)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(turns, kind), pa.array(learned, pa.string())], [*part.schema.names, "turns", "learned"])

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in formatted.schema)
    return formatted.mapInArrow(read, f"{kinds}, turns array<struct<role: string, text: string>>, learned string")
