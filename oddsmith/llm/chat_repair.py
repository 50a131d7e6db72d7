"""Detect structural errors in logged conversations and repair them with minimum-cost edits.

A typical conversation is shuffled once and repaired as a single row; only a small integer code per turn is sent to
Python. Longer conversations are split into chunks, each summarized independently as the costs and ranks between
every pair of states. Summaries are merged recursively until few remain, and the chosen boundary states are then
propagated back down. No task holds more than one chunk's worth of a conversation, and the edits are the same as
without chunking.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
)

from oddsmith.llm import turn_edits
from oddsmith.llm.turn_edits import EditCosts
from oddsmith.operators.lookups import join_materialized, join_lookup
from oddsmith.operators.running import with_running_measures
from oddsmith.workspace import materialize

TURNS_PER_CHUNK = 1024
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_WHITESPACE = " \t\n\x0b\f\r"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Only the first matching fault is counted per turn: ``blank`` if it contains only ASCII whitespace, ``duplicate``
    if the same role and text appeared earlier, and ``truncated`` if it does not end in '.', '!' or '?'. ``gaps``
    counts skipped turn numbers, and ``illegal`` counts role transitions other than system-user, user-assistant and
    assistant-user.

    Each turn is kept (K), deleted (D) or relabelled as user or assistant (R), and empty turns may be inserted (I).
    Blank and duplicate turns are always deleted. ``audit`` is the minimum-``cost`` edit sequence that produces a
    valid role order, with ties broken alphabetically. ``turns`` holds the result: each ``role`` and ``text`` with
    its original ``turn`` number, which is null for inserted turns.

    A conversation of up to ``piece_turns`` rows produces one row with ``is_whole`` set. A longer one produces a row
    per chunk of that size, indexed by ``piece``. Summing the counts and concatenating the audits and turns in
    ``piece`` order gives the same result as repairing it in one chunk.

    Null turns sort first, and ties are broken by role, then text, so a repeated row counts as a duplicate. A null
    role or text becomes a single space, and null ids form one conversation. Texts are read in full and never
    modified. ``gaps`` is null on 64-bit overflow. Extra columns are ignored, and empty input returns no rows.
    """
    if piece_turns < 2:
        raise ValueError(f"piece_turns must be 2 or more, not {piece_turns}")
    filled_cols = (
        f"coalesce(string({name}), ' ') as {name}" for name in ("role", "text")
    )
    rows = turns.selectExpr(
        "coalesce('#' || conv_id, '') as key",
        "conv_id",
        "bigint(turn) as turn",
        *filled_cols,
    )
    long_counts = materialize(
        rows.groupBy("key").count().filter(col("count") > piece_turns)
    )
    max_turns = long_counts.agg(F.max("count")).first()[0]
    if max_turns is None:
        return _repair_chunks(_collect_short_conversations(rows), costs)
    short_df, long_df = (
        join_materialized(rows, long_counts, ["key"], _SORT_COLUMNS, how)
        for how in ("left_anti", "inner")
    )
    chunks = _chunk_long_conversations(
        long_df, math.ceil(max_turns / piece_turns), piece_turns, costs
    )
    return _repair_chunks(_collect_short_conversations(short_df), costs).union(
        _repair_chunks(chunks, costs)
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode materialized repairs into ``conv_id``, ``turn``, ``role`` and ``text`` rows, renumbered from 0."""
    rows = (
        repairs.select("conv_id", "piece", posexplode("turns"))
        .select("*", "col.role", "col.text")
        .drop("col")
    )
    numbered = with_running_measures(rows, ["conv_id"], ["piece", "pos"], {})
    return numbered.selectExpr("conv_id", "position - 1 as turn", "role", "text")


def _collect_short_conversations(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    )
    flagged = rows.repartition("key").withColumn("is_repeat", is_duplicate)
    return _collect_turns(flagged, "key", "conv_id").selectExpr(
        *("conv_id", "0L as piece", "true as is_whole", "true as is_last", "turns"),
        *(
            "bigint(null) as entry",
            "bigint(null) as exit",
            "bigint(null) as last_turn",
            "string(null) as last_role",
        ),
    )


def _chunk_long_conversations(
    rows: DataFrame, max_chunks: int, chunk_size: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into chunks, each with its boundary states and the previous chunk's last turn."""
    content_hash = expr("unhex(sha2(concat_ws(':', length(role), role, text), 256))")
    numbered = materialize(
        with_running_measures(rows, ["key"], _SORT_COLUMNS, {}).withColumn(
            "said", content_hash
        )
    )
    occurrences = numbered.groupBy("key", "said").agg(
        F.min("position").alias("first"), count("*").alias("times")
    )
    flagged = join_lookup(
        numbered, occurrences.filter("times > 1"), ["key", "said"], ["position"]
    ).selectExpr(
        "*",
        "(position > first) is true as is_repeat",
        f"(position - 1) div {chunk_size} as piece",
        f"(position - 1) div {chunk_size} = (count - 1) div {chunk_size} as is_last",
    )
    chunks = materialize(_collect_turns(flagged, "key", "conv_id", "piece", "is_last"))
    layers = chunks.select(
        "key", "piece", turn_edits.kinds_to_layer(costs, _turn_kinds()).alias("layer")
    )
    last_turn_cols = (
        f"element_at(turns, -1).{name} as last_{name}" for name in ("turn", "role")
    )
    previous_turns = chunks.selectExpr("key", "piece + 1 as piece", *last_turn_cols)
    context = _chunk_boundary_states(layers, max_chunks, chunk_size).join(
        previous_turns, ["key", "piece"], "left"
    )
    return join_lookup(chunks, context, ["key", "piece"]).withColumn(
        "is_whole", lit(False)
    )


def _chunk_boundary_states(
    layers: DataFrame, max_chunks: int, fan_in: int
) -> DataFrame:
    """Compute each chunk's ``entry`` and ``exit`` states on its conversation's optimal path from the chunk layers."""
    sorted_layers = sort_array(collect_list(struct("piece", "layer")))["layer"].alias(
        "layers"
    )
    groups = (
        layers.groupBy("key", expr(f"piece div {fan_in} as run"))
        .agg(sorted_layers)
        .withColumnRenamed("run", "piece")
    )
    if max_chunks > fan_in:
        groups = materialize(groups)
        summaries = groups.select(
            "key", "piece", turn_edits.compose_layers(col("layers")).alias("layer")
        )
        groups = groups.join(
            _chunk_boundary_states(summaries, math.ceil(max_chunks / fan_in), fan_in),
            ["key", "piece"],
        )
    else:
        groups = groups.selectExpr("*", "bigint(null) as entry", "bigint(null) as exit")
    with_states = groups.withColumn(
        "states",
        turn_edits.layer_boundary_states(*map(col, ("layers", "entry", "exit"))),
    )
    exploded = with_states.select("key", "piece", posexplode("states"))
    return exploded.selectExpr(
        "key", f"piece * {fan_in} + pos as piece", "col.entry", "col.exit"
    )


def _collect_turns(flagged: DataFrame, *key_cols: str) -> DataFrame:
    """Collect a sorted ``turns`` array per key, labelling each turn with its ``fault``."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    turn = struct(*_SORT_COLUMNS, "is_repeat", fault.alias("fault"))
    return flagged.groupBy(*key_cols).agg(sort_array(collect_list(turn)).alias("turns"))


def _turn_kinds() -> Column:
    kinds = transform(
        "turns", lambda turn: turn_edits.encode_turn_kind(turn["role"], turn["fault"])
    )
    return when(col("is_last"), array_append(kinds, turn_edits.END_KIND)).otherwise(
        kinds
    )


def _repair_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    prev_role, prev_turn = (
        f"if(n = 0, last_{name}, turns[n - 1].{name})" for name in ("role", "turn")
    )
    gap_size = f"if(it.turn > {prev_turn}, try_subtract(it.turn - 1, {prev_turn}), 0L)"
    is_illegal = (
        f"concat(left({prev_role}, 1), left(it.role, 1)) not in ('su', 'ua', 'au')"
    )
    source_turn = "get(turns, it.source)"
    repaired_turn = f"struct({source_turn}.turn as turn, coalesce(it.role, {source_turn}.role) as role, coalesce({source_turn}.text, '') as text)"
    return chunks.withColumn(
        "edits", turn_edits.best_edits(costs, _turn_kinds(), col("entry"), col("exit"))
    ).selectExpr(
        *("conv_id", "piece", "is_whole"),
        f"aggregate(transform(turns, (it, n) -> {gap_size}), 0L, (total, gap) -> try_add(total, gap)) as gaps",
        *(
            f"bigint(size(filter(turns.fault, it -> it = '{fault}'))) as {fault}"
            for fault in FAULTS
        ),
        f"bigint(size(filter(turns, (it, n) -> {is_illegal}))) as illegal",
        *(
            "edits.cost",
            "edits.audit",
            f"transform(edits.made, it -> {repaired_turn}) as turns",
        ),
    )
