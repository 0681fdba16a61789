"""Formatting conversations for training, and reading them back.

Turns are laid out by a template.  Its control strings start with ``<|``; where
a text has that itself, a backslash goes between the two characters, and one
more where backslashes stand there already, so every text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.templates import compile_template

CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
LINE_END = "<|line|>"
PART_CHARS = 1 << 20
FORMATTED = "conv_id long, part long, text string, generated array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """Escaped, and without line ends."""
    return escape(text).replace("\n", LINE_END)


def unescape_line(text: str) -> str:
    return unescape(text.replace(LINE_END, "\n"))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Conversations as training text: ``(conv_id, part, text, generated)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    rows are put in order of turn (NULL first), then role and text, and
    repeated rows are turns too.  NULL roles and texts count as empty.
    ``generated`` has the stretches of ``text``, in code points, that a model
    should learn to write.  Conversations are written as they are read, and one
    of more than ``PART_CHARS`` characters becomes several rows, so its length
    is not bound by memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "escape_line": escape_line})
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                            ("generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        rows, held = [], 0
        for conv_id, messages in groupby(rows_of(batches), key=lambda r: r["conv_id"]):
            part, pieces, spans, size = 0, [], [], 0
            for text, generated in render(messages=messages):
                pieces.append(text)
                if generated:
                    spans.append({"start": size, "end": size + len(text)})
                size += len(text)
                if size >= PART_CHARS:
                    yield pa.RecordBatch.from_pylist([*rows, {"conv_id": conv_id, "part": part, "text": "".join(pieces), "generated": spans}], schema)
                    rows, held, part, pieces, spans, size = [], 0, part + 1, [], [], 0
            if pieces or not part:
                rows.append({"conv_id": conv_id, "part": part, "text": "".join(pieces), "generated": spans})
                held += size
            if held >= PART_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text)
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, taken from their text alone.

    Needs the rows of a conversation together and in order, as
    ``format_conversations`` leaves them.  Returns ``(conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars)``: the digest of
    role, line end, text and line end of every turn, and the length and digest
    of all generated text, both as it was before escaping.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, parts in groupby(rows_of(batches), key=lambda r: r["conv_id"]):
            n_turns, loss_chars, chars, turns, loss, rest = 0, 0, 0, sha256(), sha256(), ""
            for part in parts:
                chars += len(part["text"])
                for span in part["generated"]:
                    text = unescape(part["text"][span["start"] : span["end"]])
                    loss_chars += len(text)
                    loss.update(text.encode())
                rest, end = rest + part["text"], 0
                for turn in TURN.finditer(rest):
                    n_turns, end = n_turns + 1, turn.end()
                    turns.update(f"{unescape_line(turn[1])}\n{unescape(turn[2])}\n".encode())
                rest = rest[end:]
            if rest:
                raise ValueError(f"conversation {conv_id} does not end with a whole turn")
            out.append({"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                        "loss_sha256": loss.hexdigest(), "formatted_chars": chars})
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out)

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
