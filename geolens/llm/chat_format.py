"""Chat formatting: conversations rendered by a template, with the spans a model learns.

Rows of turns are sorted by conversation and turn and stream through the template, so
a very long conversation takes no more memory than a short one. Its text comes in
several rows (`part` 0, 1, ...), cut between turns.

Texts may hold the template's own control strings. A backslash is put into each `<|`,
which `unescape` takes out again, so that only the template can begin or end a turn.
Null roles and texts count as empty. Turns with the same number follow in order of
role and text, and repeated rows are all kept. A null conversation id is one
conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.llm.template import compile_template

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
    "<|im_end|>\n{% endfor %}"
)
#: Characters of text after which a conversation goes on in another row.
PART_CHARS = 1 << 20

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """The text with one more backslash in each `<|`, `<\\|`, `<\\\\|` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """`escape` for texts that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text), flags=re.S)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def format_conversations(df: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Rows of conv_id, part, formatted and loss_spans (start and end in formatted, in characters)."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape, "line": escape_line})
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        rows: list[dict] = []
        held = 0
        for conv, turns in groupby(_turns(batches), key=lambda r: r[0]):
            texts: list[str] = []
            spans: list[dict] = []
            size = part = 0
            for text, learned in write({"turns": ({"role": role, "text": text} for _, role, text in turns)}):
                if learned is None and size > part_chars:
                    rows.append({"conv_id": conv, "part": part, "formatted": "".join(texts), "loss_spans": spans})
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, texts, spans, held, size, part = [], [], [], 0, 0, part + 1
                if learned:
                    spans.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
            rows.append({"conv_id": conv, "part": part, "formatted": "".join(texts), "loss_spans": spans})
            held += size
            if held > part_chars:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turns = df.select(F.col("conv_id").cast("long"), "turn", *text)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(render, "conv_id long, part int, formatted string, loss_spans array<struct<start:long,end:long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says, read back from it, as lengths and SHA-256 digests.

    The rows must come straight from `format_conversations`, which keeps the parts of a
    conversation together and in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, parts in groupby(_turns(batches), key=lambda r: r[0]):
            said, learned = hashlib.sha256(), hashlib.sha256()
            turns = loss = chars = 0
            for _, _, text, spans in parts:
                chars += len(text)
                for role, words in _TURN.findall(text):
                    turns += 1
                    said.update(f"{unescape_line(role)}\n{unescape(words)}\n".encode())
                for span in spans:
                    words = unescape(text[span["start"] : span["end"]])
                    loss += len(words)
                    learned.update(words.encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "n_turns": turns, "turns_sha256": said.hexdigest(), "loss_chars": loss, "loss_sha256": learned.hexdigest(), "formatted_chars": chars}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
