"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context and only its own reply is trained on.  :func:`format_turns` gives a row per
turn and writes the example of an assistant turn out there; :func:`example_texts`
picks the examples.

The template marks a turn as ``<|turn|>role<|text|>text<|end|>`` and a line break.
Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no
text can hold a control string, and reading undoes both.

Defined results: turns come in order of ``turn`` (null first), then role and text;
null roles and texts are empty; turns without ``conv_id`` form one conversation;
repeated rows are repeated turns; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
_FORMATTED = re.compile(f"{re.escape(TURN)}(.*){re.escape(TEXT)}(.*){re.escape(END)}", re.DOTALL)

FORMATTED = (
    "conv_id long, position long, start long, formatted string, "
    "example long, loss_start long, loss_end long, example_text string"
)
TEXTS = ("formatted", "example_text")
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_examples long, examples_chars long"
)


def escaped(column: F.Column | str) -> F.Column:
    """The text with its backslashes and control strings escaped."""
    return F.replace(F.replace(column, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _streamed(make, schema: pa.Schema, batch_rows: int = 500, batch_chars: int = 1 << 24):
    """A mapInArrow function that feeds rows to ``make`` one by one and batches what it yields.

    A batch ends at a number of rows or characters, so that long texts do not pile up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, batch_rows) for row in batch.slice(at, batch_rows).to_pylist())
        held, chars = [], 0
        for made in make(rows):
            held.append(made)
            chars += sum(len(made.get(name) or "") for name in TEXTS)
            if len(held) == batch_rows or chars >= batch_chars:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, chars = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return run


def format_turns(turns: DataFrame) -> DataFrame:
    """The formatted conversations, a row per turn, with an example for every assistant turn.

    ``start`` is the turn's place in its formatted conversation.  An assistant turn
    carries an ``example``: its ``example_text`` is all turns before it and its own
    reply, its loss mask the range of that text from ``loss_start`` to ``loss_end``.
    Conversations are streamed in turn order, so a task holds one at a time; the
    examples of a conversation grow with the square of its turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marked = turns.select(
        "conv_id",
        "turn",
        (role == TRAINED_ROLE).alias("trained"),
        F.concat(F.lit(TURN), escaped(role), F.lit(TEXT)).alias("head"),
        escaped(text).alias("body"),
    )

    def place(rows: Iterator[dict]) -> Iterator[dict]:
        conversation: object = object()
        position = start = example = 0
        context: list[str] = []
        for row in rows:
            if row["conv_id"] != conversation:
                conversation, position, start, example, context = row["conv_id"], 0, 0, 0, []
            loss = start + len(row["head"])
            formatted = row["head"] + row["body"] + END
            yield {
                "conv_id": conversation, "position": position, "start": start, "formatted": formatted,
                "example": example if row["trained"] else None,
                "loss_start": loss if row["trained"] else None,
                "loss_end": loss + len(row["body"]) if row["trained"] else None,
                "example_text": "".join((*context, row["head"], row["body"])) if row["trained"] else None,
            }
            context.append(formatted)
            position, start, example = position + 1, start + len(formatted), example + row["trained"]

    schema = pa.schema([(n, pa.string() if n in TEXTS else pa.int64()) for n in (c.split()[0] for c in FORMATTED.split(", "))])
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "head", "body")
    return ordered.mapInArrow(_streamed(place, schema), FORMATTED)


def example_texts(formatted: DataFrame) -> DataFrame:
    """Every example: its context with the reply, and the loss mask as a range of that text."""
    return formatted.filter("example IS NOT NULL").select(
        "conv_id", "example", "loss_start", "loss_end", F.col("example_text").alias("text")
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: digests of their turns and of what their examples train on.

    ``formatted_chars`` is the length of the formatted conversation,
    ``examples_chars`` that of all its examples.
    """

    def read(rows: Iterator[dict]) -> Iterator[dict]:
        out = None
        for row in rows:
            if out is None or row["conv_id"] != out["conv_id"]:
                if out:
                    yield closed(out, turns, loss)
                turns, loss = hashlib.sha256(), hashlib.sha256()
                out = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "n_examples": 0, "examples_chars": 0}
            role, text = map(unescaped, _FORMATTED.fullmatch(row["formatted"]).groups())
            turns.update(f"{role}\n{text}\n".encode())
            out["n_turns"] += 1
            out["formatted_chars"] += len(row["formatted"])
            if row["example"] is not None:
                trained = unescaped(row["example_text"][row["loss_start"] : row["loss_end"]])
                loss.update(trained.encode())
                out["loss_chars"] += len(trained)
                out["n_examples"] += 1
                out["examples_chars"] += len(row["example_text"])
        if out:
            yield closed(out, turns, loss)

    def closed(out: dict, turns, loss) -> dict:
        return out | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in (c.split()[0] for c in DIGESTS.split(", "))])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_streamed(read, schema), DIGESTS)
