import itertools
import random

import pytest
from pyspark.sql.functions import col

from oddsmith.operators.asof import asof_join
from oddsmith.operators.running import (
    with_running_measures,
    running_max,
    run_length,
    total,
)
from tests.support import assert_same_rows, get_query_plan, rows_of

RUNNING_AGGREGATES = {
    "sum_through": total("value"),
    "sum_before": total("value", before=True),
    "max_through": running_max("value"),
    "max_before": running_max("value", before=True),
    "run_through": run_length("value > 0"),
    "run_before": run_length("value > 0", before=True),
}


@pytest.fixture(params=["whole", "pieces"])
def cut(request, cut_groups_above):
    if request.param == "pieces":
        cut_groups_above(12)
    return request.param == "pieces"


def make_sample_series():
    rng = random.Random(3)
    return {
        "mixed": [rng.choice([None, -1, 2, 3, 5]) for _ in range(150)],
        "one long run": [-1] + [1] * 90,
        "unbroken": [1] * 60,
        "late start": [None] * 50 + [4] + [None] * 30,
        None: [rng.choice([-2, 7]) for _ in range(40)],
        "short": [1, None, 2],
        "single": [-3],
    }


def generate_expected_rows(groups):
    for name, values in groups.items():
        for step, value in enumerate(values):
            row = {"name": name, "step": step, "value": value, "position": step + 1}
            for frame, frame_values in (
                ("through", values[: step + 1]),
                ("before", values[:step]),
            ):
                non_null_values = [x for x in frame_values if x is not None]
                row[f"sum_{frame}"] = sum(non_null_values) if non_null_values else None
                row[f"max_{frame}"] = max(non_null_values, default=None)
                row[f"run_{frame}"] = len(
                    list(
                        itertools.takewhile(
                            lambda x: x and x > 0, reversed(frame_values)
                        )
                    )
                )
            yield row


@pytest.mark.parametrize("repeats", [0, 200])
def test_running_aggregates_match_reference_implementation(spark, cut, repeats):
    rows = [
        (name, step, value)
        for name, values in make_sample_series().items()
        for step, value in enumerate(values)
    ]
    rows += [rows[7]] * repeats + rows[:repeats] + rows[-1:] * bool(repeats)
    random.Random(0).shuffle(rows)
    input_df = spark.createDataFrame(rows, "name string, step int, value int")
    result_df = with_running_measures(
        input_df, ["name"], ["step"], RUNNING_AGGREGATES, drop_repeats=bool(repeats)
    )
    assert ("_piece" in get_query_plan(result_df)) == cut
    assert_same_rows(
        rows_of(result_df), list(generate_expected_rows(make_sample_series()))
    )


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_selects_latest_state_as_of_event_time(spark, cut, strict):
    rng = random.Random(5)
    keys = [1] * 8 + [2, 3]
    states = [
        (rng.choice(keys), rng.randrange(5, 30), version, f"s{version}")
        for version in range(80)
    ]
    events = [
        (rng.choice([*keys, 4]), rng.choice([9, rng.randrange(35)]), event_id)
        for event_id in range(150)
    ]

    result_df = asof_join(
        spark.createDataFrame(events, "key int, at int, event int"),
        spark.createDataFrame(states, "key int, since int, version int, note string"),
        ["key"],
        col("at"),
        ["since", "version"],
        strict,
    )

    expected = []
    for key, event_time, event_id in events:
        eligible_states = [
            state[1:]
            for state in states
            if state[0] == key and state[1] + strict <= event_time
        ]
        latest_state = dict(
            zip(
                ("since", "version", "note"),
                max(eligible_states, default=(None, None, None)),
            )
        )
        expected.append(
            {"key": key, "at": event_time, "event": event_id, **latest_state}
        )
    assert_same_rows(rows_of(result_df), expected)
