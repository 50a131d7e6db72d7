"""Reconstruct conversations from a chat service's event log and render them for training.

Each event belongs to message ``message_id`` at position ``turn`` of conversation ``conv_id``. A message's events
are applied in ``seq`` order, according to their ``kind``:

- ``message`` creates the message with ``text``;
- ``delta`` appends streamed ``text``;
- ``edit`` replaces code points ``start`` to ``end`` with ``text``, or the whole text if both are null;
- ``regenerate`` discards the current text and restarts with ``text``;
- ``delete`` removes the message until a ``message`` or ``regenerate`` event recreates it.

A typical conversation is shuffled once, then replayed and rendered in a single task. Very large conversations are
replayed per message across all tasks, then split into output rows by cumulative message length.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.llm.chat_template import ChatTemplate
from oddsmith.llm.corpus import slice_text_batches, sanitized_text
from oddsmith.operators.lookups import join_materialized
from oddsmith.operators.running import with_running_measures, running_max, total
from oddsmith.workspace import materialize

EVENT_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string, start int, end int"
MAX_ROW_CHARS = 1_000_000

# Fixed overhead, in code points, added to each event or message so that empty ones still count toward the size.
_OVERHEAD_CHARS = 16
_ROWS_PER_BATCH = 64
_MESSAGE_SCHEMA = "conv_id long, turn long, message_id string, role string, text string"
_FORMATTED_SCHEMA = "conv_id long, part long, n_turns int, text string, loss_spans array<struct<start: int, end: int>>"


class Event(NamedTuple):
    """An event log row. The field order defines the sort order."""

    conv_id: int | None
    turn: int
    message_id: str | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str
    start: int | None
    end: int | None


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    row_chars: int = MAX_ROW_CHARS,
) -> DataFrame:
    """Replay an event log matching ``EVENT_SCHEMA`` into final messages and render each conversation.

    Each output row has the formatted ``text`` of ``n_turns`` turns, and ``loss_spans``: the code point offsets (end
    exclusive) of each message from the template's trained role. A conversation produces one row, regardless of its
    turn numbers, unless its final messages exceed roughly ``row_chars`` code points. It is then split into rows of
    about that size, ordered by ``part``. Each row ends with a reply, unless a full row's length passes without one,
    and a reply is never separated from the preceding prompt. Only the first row includes the template's ``begin``,
    so concatenating the rows gives the full rendering. Conversations with no remaining messages are omitted, and an
    empty log returns no rows.

    Null texts and roles are treated as empty, and null turns sort last. Messages with the same turn are ordered by
    ``message_id``; a null ``message_id`` or ``conv_id`` is treated as a regular id. Duplicate events are applied
    once, and events of an unknown kind are ignored. Ties on ``seq`` are broken by the remaining event columns, and
    a null ``seq`` sorts first. Extra columns are ignored.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    columns = {
        field.name: col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(EVENT_SCHEMA)
    } | {
        "turn": turn,
        "role": make_valid_utf8(col("role").cast("string")),
        "text": sanitized_text(),
    }

    def replay_and_render(rows: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            if messages := list(resolve_messages(map(Event._make, group))):
                yield _render_conversation(conv_id, 0, messages, template)

    log = events.select(*(columns[name].alias(name) for name in Event._fields))
    keyed = log.withColumn("key", concat_ws("", "conv_id"))
    sizes = keyed.groupBy("key").agg(
        F.sum(octet_length("text") + _OVERHEAD_CHARS).alias("size")
    )
    large_keys = materialize(sizes.where(col("size") > row_chars).select("key"))
    if large_keys.isEmpty():
        return _map_sorted_groups(
            log, ["conv_id"], replay_and_render, _FORMATTED_SCHEMA
        )
    small_df, large_df = (
        join_materialized(keyed, large_keys, ["key"], log.columns, how).drop("key")
        for how in ("anti", "semi")
    )
    return _map_sorted_groups(
        small_df, ["conv_id"], replay_and_render, _FORMATTED_SCHEMA
    ).union(_format_large_conversations(large_df, template, row_chars))


def resolve_messages(events: Iterable[Event]) -> Iterator[tuple[str, str]]:
    """Replay a conversation's sorted events and yield each remaining message's latest non-empty role and text."""
    for _, history in groupby(events, attrgetter("turn", "message_id")):
        role, chunks, is_deleted = "", [], False
        for event, _ in groupby(history):
            match event.kind:
                case "message" | "regenerate":
                    chunks, is_deleted = [event.text], False
                case "delta":
                    chunks.append(event.text)
                case "edit":
                    current_text = "".join(chunks)
                    start = max(event.start or 0, 0)
                    end = (
                        len(current_text)
                        if event.end is None
                        else max(event.end, start)
                    )
                    chunks = [current_text[:start], event.text, current_text[end:]]
                case "delete":
                    is_deleted = True
                case _:
                    continue
            role = event.role or role
        if chunks and not is_deleted:
            yield role, "".join(chunks)


def _format_large_conversations(
    log: DataFrame, template: ChatTemplate, row_chars: int
) -> DataFrame:
    """Format conversations too large for one task, assigning each message to the part where its exchange starts."""

    def replay(rows: Iterator[tuple]) -> Iterator[dict]:
        for (conv_id, turn, message_id), group in groupby(rows, itemgetter(0, 1, 2)):
            for role, text in resolve_messages(map(Event._make, group)):
                yield {
                    "conv_id": conv_id,
                    "turn": turn,
                    "message_id": message_id,
                    "role": role,
                    "text": text,
                }

    def render(rows: Iterator[tuple]) -> Iterator[dict]:
        for (conv_id, part), group in groupby(rows, itemgetter(0, 1)):
            yield _render_conversation(
                conv_id, part, [row[-2:] for row in group], template
            )

    order_cols = ["turn", "message_id"]
    size_expr = f"length(text) + {_OVERHEAD_CHARS}"
    messages = materialize(
        _map_sorted_groups(log, ["conv_id", *order_cols], replay, _MESSAGE_SCHEMA)
    )
    with_offsets = with_running_measures(
        messages, ["conv_id"], order_cols, {"through": total(size_expr)}
    ).withColumns(
        {
            "offset": expr(f"through - ({size_expr})"),
            "is_reply": col("role") == template.trained_role,
        }
    )
    prior_measures = {
        "exchange": running_max("if(is_reply, through, 0)", before=True),
        "previous": running_max("offset", before=True),
    }
    anchor_offset = "if(is_reply, previous, offset)"
    part_expr = f"if({anchor_offset} - exchange >= {row_chars}, {anchor_offset}, coalesce(exchange, 0)) div {row_chars} as part"
    with_exchanges = with_running_measures(
        materialize(with_offsets.drop("position")),
        ["conv_id"],
        order_cols,
        prior_measures,
    )
    with_parts = with_exchanges.selectExpr(
        "conv_id", part_expr, *order_cols, "role", "text"
    )
    return _map_sorted_groups(
        with_parts, ["conv_id", "part"], render, _FORMATTED_SCHEMA
    )


def _map_sorted_groups(
    df: DataFrame,
    key_cols: list[str],
    func: Callable[[Iterator[tuple]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Repartition by ``key_cols``, sort each partition by all columns, and stream its rows through ``func``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in slice_text_batches(batches)
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for output_rows in batched(func(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*df.columns)
        .mapInArrow(map_partition, schema)
    )


def _render_conversation(
    conv_id: int | None,
    part: int,
    messages: list[tuple[str, str]],
    template: ChatTemplate,
) -> dict:
    segments = ["" if part else template.begin]
    spans = []
    length = len(segments[0])
    for role, text in messages:
        prefix, body, suffix = template.render_turn(role, text)
        if role == template.trained_role:
            spans.append(
                {"start": length + len(prefix), "end": length + len(prefix) + len(body)}
            )
        segments.append(prefix + body + suffix)
        length += len(segments[-1])
    return {
        "conv_id": conv_id,
        "part": part,
        "n_turns": len(messages),
        "text": "".join(segments),
        "loss_spans": spans,
    }
