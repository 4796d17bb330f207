"""Rebuild conversations from an event log and render them as training text.

A chat service logs what happens: a whole message, a streamed delta, an edit, a
regeneration.  The log is partitioned by conversation and sorted by message and
sequence; each task folds the events of one message at a time into its final
text and renders it, so a conversation of any length needs the memory of one
message.

Template of a message::

    <turn role="assistant">
    text
    </turn>

A backslash before ``<turn `` or ``</turn>`` inside a text marks it as text; where
the text itself has backslashes there, one more is added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"(\\*)(<turn |</turn>)")
ESCAPED = re.compile(r"\\(\\*)(<turn |</turn>)")
HEADER = re.compile(r'<turn role="([^"]*)">\n')
END = "\n</turn>\n"

WHOLE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"

RENDERED_FIELDS = "message long, formatted string, loss_start long, loss_end long"
DIGEST_FIELDS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted message, and where its text starts and ends in it."""
    head = f'<turn role="{quote(role)}">\n'
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message."""
    head = HEADER.match(formatted)
    if not head or not formatted.endswith(END):
        raise ValueError("not a formatted message")
    return unquote(head[1]), unescape(formatted[head.end() : -len(END)])


def fold(events: Iterable[tuple]) -> Iterator[tuple[int | None, int | None, str, str]]:
    """The final messages (conversation, message, role, text) of (conversation, message, kind, role, text) events in order."""
    at, said_by, parts = None, "", []
    for conv, message, kind, role, text in events:
        if kind not in (None, WHOLE, DELTA, EDIT, REGENERATE):
            raise ValueError(f"unknown event kind {kind!r}")
        if at != (conv, message) or kind in (None, WHOLE):
            if at:
                yield *at, said_by, "".join(parts)
            at, said_by, parts = (conv, message), "", []
        if kind != DELTA:
            parts = []
        parts.append(text or "")
        said_by = role if role is not None else said_by
    if at:
        yield *at, said_by, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted message per row: ``conv_id``, ``message``, ``formatted`` and the span that takes part in the loss.

    ``events`` has ``conv_id``, ``message`` (which message of the conversation the
    event is about), ``seq`` (order of events), ``kind``, ``role`` and ``text``.
    A ``message`` event is a whole message, also if its number is repeated.  Other
    events change the message before them: ``delta`` appends to the text, ``edit``
    replaces it, and ``regenerate`` starts it anew.  A null kind is a whole message.

    Null texts and roles count as empty; a null ``conv_id`` is a conversation of
    its own; events that tie in order are taken by kind, role and text.  Joined
    in order, the rows of a conversation are its training text, and each task
    holds whole conversations in order.  The span is empty for other roles.
    """
    columns = ["conv_id", "message", "kind", "role", "text"]
    ordered = events.select(*columns, "seq").repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq", "kind", "role", "text")
    schema = pa.schema(
        [("conv_id", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def messages() -> Iterator[tuple]:
            for conv, message, role, text in fold(_rows(batches)):
                formatted, start, end = render(role, text)
                yield conv, message, formatted, start, end if role == trained_role else start

        return _batches(messages(), schema)

    typed = ordered.select(F.col("conv_id").cast("long"), F.col("message").cast("long"), "kind", "role", "text")
    return typed.mapInArrow(task, f"conv_id long, {RENDERED_FIELDS}")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations again and report what each holds.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans.
    Rows must lie as ``format_conversations`` returns them.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv, own in groupby(_rows(batches), key=lambda r: r[0]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n = loss_chars = chars = 0
                for _, text, start, end in own:
                    role, said = parse(text)
                    turns.update(f"{role}\n{said}\n".encode())
                    trained = unescape(text[start:end])
                    loss.update(trained.encode())
                    n, loss_chars, chars = n + 1, loss_chars + len(trained), chars + len(text)
                yield conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        return _batches(conversations(), schema)

    return formatted.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(task, f"conv_id long, {DIGEST_FIELDS}")


def whole_messages(conversations: DataFrame) -> DataFrame:
    """Rows of (``conv_id``, ``turn``, ``role``, ``text``) as events: each row a whole message, repeated turns too."""
    return conversations.select("conv_id", F.col("turn").alias("message"), F.col("turn").alias("seq"), F.lit(WHOLE).alias("kind"), "role", "text")


def event_digests(events: DataFrame) -> DataFrame:
    """Fold and format a log of events, read the conversations back, and report each one's turns, loss text and length."""
    return read_conversations(format_conversations(events))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """As :func:`event_digests`, for conversations held as whole messages."""
    return event_digests(whole_messages(conversations))
