"""Formatting of conversations as training text, with a loss mask, and reading it back.

A message has a role and content parts of some type. A visitor turns each part into text: text
parts are escaped and marked as learnable where the assistant wrote them; images, audio and
documents become ordered placeholders, with a reference to the attachment and the number of tokens
that it expands to.

The template writes one turn as ``<|turn|>role<|says|>content<|end|>``. Inside roles and texts a
backslash is doubled and ``<|`` is written ``<\\|``, so no text can imitate the template, and
reading it back gives the very same texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PLACEHOLDER = re.compile(r"<\|(image|audio|document) (\d+)\|>")
# Tokens that an attachment takes for each unit of its size: image tiles, seconds, pages.
EXPANSION = {"image": 256, "audio": 25, "document": 512}
PARTS = "array<struct<type:string,text:string,reference:string,size:int>>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class Flattener:
    """Visits the parts of one message in order and writes its formatted text."""

    learn: bool
    attachments: int = 0
    text: str = ""
    mask: list[tuple[int, int]] = field(default_factory=list)
    references: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        visitor = getattr(self, f"visit_{part['type'] or 'text'}", None)
        if visitor is None:
            raise ValueError(f"unknown part type {part['type']!r}")
        visitor(part)

    def visit_text(self, part: dict) -> None:
        start = len(self.text)
        self.text += escape(part["text"] or "")
        if self.learn and len(self.text) > start:
            self.mask.append((start, len(self.text)))

    def _attach(self, part: dict) -> None:
        number, kind = self.attachments + len(self.references), part["type"]
        self.text += f"<|{kind} {number}|>"
        self.references.append({"number": number, "type": kind, "reference": part["reference"], "tokens": EXPANSION[kind] * max(1, part["size"] or 1)})

    visit_image = visit_audio = visit_document = _attach


def format_conversations(messages: DataFrame) -> DataFrame:
    """Formats messages (conv_id, turn, role, parts) turn by turn.

    Returns one row per turn: conv_id, position (from 0), text, mask (the stretches of ``text``, in
    code points, that count for the loss) and attachments (number in the conversation, type,
    reference, tokens). A conversation's text is that of its rows in order of position. Messages
    are ordered by turn, null turns first, and ties by role and parts; a null role is an empty
    one. A conversation of any length streams through its task in order; it is never held whole.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, attachments = None, 0, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["conv_id"] != current or not position:
                    current, position, attachments = row["conv_id"], 0, 0
                role = row["role"] or ""
                message = Flattener(role == "assistant", attachments)
                for part in row["parts"] or []:
                    message.visit(part)
                head = f"{TURN}{escape(role)}{SAYS}"
                mask = [{"start": a + len(head), "end": b + len(head)} for a, b in message.mask]
                rows.append({"conv_id": current, "position": position, "text": head + message.text + END, "mask": mask, "attachments": message.references})
                position, attachments = position + 1, attachments + len(message.references)
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("position", pa.int64()),
            ("text", pa.string()),
            ("mask", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("attachments", pa.list_(pa.struct([("number", pa.int32()), ("type", pa.string()), ("reference", pa.string()), ("tokens", pa.int32())]))),
        ]
    )
    ordered = (
        messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("double").alias("turn"), "role", F.col("parts").cast(PARTS).alias("parts"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "parts")
    )
    return ordered.mapInArrow(
        write,
        """conv_id long, position long, text string, mask array<struct<start:long,end:long>>,
        attachments array<struct<number:int,type:string,reference:string,tokens:int>>""",
    )


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) of each turn of a formatted text; placeholders are left out."""
    for turn in text.split(TURN)[1:]:
        role, content = turn.removesuffix(END).split(SAYS)
        yield unescape(role), unescape(PLACEHOLDER.sub("", content))


def summarize(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and returns one row for each: conv_id, n_turns,
    turns_sha256 (role and text, each followed by a line feed), loss_chars and loss_sha256 of the
    text under the loss mask, and formatted_chars."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, turns, learnt, counts = None, None, None, [0, 0, 0]
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if turns is None or row["conv_id"] != current:
                    if turns is not None:
                        done.append((current, counts[0], turns.hexdigest(), counts[1], learnt.hexdigest(), counts[2]))
                    current, turns, learnt, counts = row["conv_id"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, said in read_turns(row["text"]):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in row["mask"]:
                    said = unescape(row["text"][span["start"] : span["end"]])
                    learnt.update(said.encode())
                    counts[1] += len(said)
                counts[2] += len(row["text"])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
        if turns is not None:
            last = (current, counts[0], turns.hexdigest(), counts[1], learnt.hexdigest(), counts[2])
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in last], names)

    ordered = formatted.select("conv_id", "position", "text", "mask").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
