"""Point-in-time (as-of) joins that prevent look-ahead bias in backtests and alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from oddsmith.operators.running import with_running_measures, running_max
from oddsmith.workspace import materialize


def asof_join(
    events: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    event_time: Column,
    state_order: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Join each event to the latest state for its key as of the event time; state columns are null if there is none.

    ``state_order`` is the state's time column followed by tie-breakers. With ``strict``, states at exactly the
    event time are excluded. Events and states are unioned into one timeline and the latest state is
    forward-filled, so the cost is linear even for a key with many of both.
    """
    event_columns = [name for name in events.columns if name not in key]
    state_columns = [
        *state_order,
        *(name for name in states.columns if name not in (*key, *state_order)),
    ]

    def to_timeline(
        df: DataFrame, time: Column, sorts_first: bool, payload: Column
    ) -> DataFrame:
        return df.select(
            *key, time.alias("_time"), lit(not sorts_first).alias("_turn"), payload
        )

    timeline = to_timeline(
        events, event_time, strict, struct(*event_columns).alias("_event")
    ).unionByName(
        to_timeline(
            states,
            col(state_order[0]),
            not strict,
            struct(*state_columns).alias("_state"),
        ),
        allowMissingColumns=True,
    )
    # The hash acts as a salt, so that many events with the same key and time can be split across partitions.
    salted = materialize(timeline.withColumn("_hash", xxhash64("_event")))
    forward_filled = with_running_measures(
        salted, key, ["_time", "_turn", "_hash"], {"_known": running_max("_state")}
    )
    return forward_filled.filter("_event is not null").select(
        *key, "_event.*", "_known.*"
    )
