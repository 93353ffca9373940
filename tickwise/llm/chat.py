r"""Rebuilds chats from their event logs and formats them for training.

A chat service logs events: a whole ``message``, a streamed ``delta`` of one,
an ``edit`` that replaces its text, or a ``regenerate`` that discards it
before new deltas follow. The log is partitioned by conversation and message
and sorted by sequence, so a conversation of any length is folded by many
tasks; the final messages are then put in order and rendered one by one.

A rendered turn reads ``### role: text</turn>`` and a line break. Control strings inside
a role or text get a backslash, as backslashes do, so every turn can be read
back exactly as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

FOLDED = "conv_id {id}, position bigint, message bigint, role string, text string"
RENDERED = "conv_id {id}, position bigint, rendered string, loss_start int, loss_end int"
DIGESTS = ("conv_id {id}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def render_turn(role: str, text: str) -> tuple[str, int]:
    """The rendered turn, and where its text starts."""
    head = f"### {_ROLE_CONTROL.sub(lambda m: chr(92) + m[0], role)}: "
    return f"{head}{_CONTROL.sub(lambda m: chr(92) + m[0], text)}</turn>\n", len(head)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a rendered conversation, or of a part of one."""
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if not turn:
            raise ValueError(f"not a rendered turn at {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of about 8 MB of text at most, but for a longer single row."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= 5000 or size > 1 << 23:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _fold(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows (conversation, message, sequence, kind, role, text) in order, to one row per message."""
    key, first, role, parts = None, None, "", []
    for conv, message, sequence, kind, who, text in rows:
        if (conv, message) != key:
            if key:
                yield key[0], first, key[1], role, "".join(parts)
            key, first, role, parts = (conv, message), sequence, "", []
        role = role or who or ""
        if kind != "delta":
            parts.clear()
        if text:
            parts.append(text)
    if key:
        yield key[0], first, key[1], role, "".join(parts)


def _render(rows: Iterator[tuple], learned: str) -> Iterator[tuple]:
    for conv, position, _, role, text in rows:
        rendered, start = render_turn(role, text)
        loss = (start, len(rendered) - len("</turn>\n")) if role == learned else (None, None)
        yield conv, position, rendered, *loss


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    key = start_of_rows = object()  # a conversation's id may be null
    for conv, _, rendered, start, end in rows:
        if conv != key:
            if key is not start_of_rows:
                yield key, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars
            key, n_turns, n_loss, n_chars, turns, loss = conv, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for role, text in read_turns(rendered):
            n_turns += 1
            turns.update(f"{role}\n{text}\n".encode())
        if start is not None:
            text = unescape(rendered[start:end])
            n_loss += len(text)
            loss.update(text.encode())
        n_chars += len(rendered)
    if key is not start_of_rows:
        yield key, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars


def _map(df: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str) -> DataFrame:
    schema = T.StructType.fromDDL(ddl.format(id=df.schema["conv_id"].dataType.simpleString()))
    arrow = df.sparkSession.createDataFrame([], schema).toArrow().schema
    return df.mapInArrow(lambda batches: _batches(step(_rows(batches)), arrow), schema)


def fold_events(events: DataFrame) -> DataFrame:
    """The final text of every message in a log.

    ``events`` has ``conv_id``, ``message`` (its number, unique in the
    conversation), ``sequence``, ``kind``, ``role`` and ``text``. A message's
    ``position`` is its first sequence number and its role the first one
    given. Null texts and roles count as empty; of events with one sequence
    number, edits and regenerations come first.
    """
    return _map(events.select("conv_id", "message", F.col("sequence").cast("long"), "kind", "role", "text")
                .repartition("conv_id", "message")
                .sortWithinPartitions("conv_id", "message", "sequence", F.col("kind") == "delta"), _fold, FOLDED)


def format_chats(events: DataFrame, learned: str = "assistant") -> DataFrame:
    """Every conversation in the training template, one row per turn, in order within a partition.

    Joined by ``position``, the ``rendered`` turns of a conversation are its
    text; ``loss_start`` and ``loss_end`` bound the part of a turn that the
    model is to learn, and are null for roles other than ``learned``. Turns at one
    position follow their message numbers.
    """
    return _map(fold_events(events).repartition("conv_id").sortWithinPartitions("conv_id", "position", "message"),
                lambda rows: _render(rows, learned), RENDERED)


def table_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (``conv_id``, ``turn``, ``role``, ``text``) as a log of whole messages.

    Repeated rows are turns of their own; turns with one number keep the
    table's order.
    """
    return conversations.select("conv_id", F.monotonically_increasing_id().alias("message"),
                                F.col("turn").alias("sequence"), F.lit("message").alias("kind"), "role", "text")


def chat_digests(events: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from their text.

    Per conversation: the number of turns, the digest of roles and texts, the
    length and digest of the text to learn, and the formatted length.
    """
    return _map(format_chats(events), _digest, DIGESTS)
