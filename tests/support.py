"""Test helpers for building small input tables and comparing results with independently computed rows."""

import contextlib
import csv
import datetime
import io
import json
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.schemas import STATISTICS, TABLE_SCHEMAS


def run_cases_concurrently(request, run_case):
    """Run ``run_case(name)`` for each selected test case that uses the calling module-scoped fixture.

    Returns the futures keyed by name. Jobs on tiny tables are dominated by single-threaded query planning,
    so running them concurrently saves most of that time.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    names = [
        case.callspec.params["name"]
        for case in cases
        if request.fixturename in case.fixturenames
    ]
    with ThreadPoolExecutor(7) as pool:
        return {name: pool.submit(run_case, name) for name in names}


def rows_of(df):
    return df.toArrow().to_pylist()


def load(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def append_to_tables(data_dir, **tables):
    """Append one Parquet file to each named table, creating the table if needed. Requires an active SparkSession."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        )
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(table, table_dir / "_landing")
        (table_dir / "_landing").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return pa.table(connection.sql(sql)).to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts are equal as multisets, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert sorted(actual_row) == sorted(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(got, wanted) {mismatches} in {expected_row}"


def _row_sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value:.6f}" for value in values if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=1e-12, atol=tolerance
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def make_date(day_offset):
    return datetime.date(2025, 10, 1) + datetime.timedelta(days=day_offset)


def moment(hours):
    return datetime.datetime(2025, 10, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def make_game_row(game_id, team_id, **overrides):
    """Build one team's game log row: a home win on day ``game_id % 1000``, with ``overrides`` applied."""
    return {
        "season_id": 22025,
        "team_id": team_id,
        "team_abbreviation": f"T{team_id}",
        "team_name": f"Team {team_id}",
        "game_id": game_id,
        "game_date": make_date(game_id % 1000),
        "matchup": "AAA vs. BBB",
        "wl": "W",
        **dict.fromkeys(STATISTICS, 1.0),
        **overrides,
    }


def update(update_id, hours, row):
    return {"update_id": update_id, "fetched_at": moment(hours), **row}


def make_bookmaker(key, *prices, market="h2h"):
    return {
        "key": key,
        "markets": [
            {"key": market, "outcomes": [{"name": n, "price": p} for n, p in prices]}
        ],
    }


def make_fixture(fixture_id, home_team, away_team, bookmakers):
    return {
        "fixture_id": fixture_id,
        "commence_time": moment(1000 + fixture_id),
        "home_team": home_team,
        "away_team": away_team,
        "bookmakers": bookmakers,
    }


def make_poll(poll_id, hours, payload, status_code=200):
    """Build a provider response row. ``payload`` is a list of game fixtures or the raw response body."""
    body = json.dumps(payload, default=str) if isinstance(payload, list) else payload
    return {
        "poll_id": poll_id,
        "fetched_at": moment(hours),
        "status_code": status_code,
        "body": body,
    }


def read_report(report_dir):
    """Read a directory of CSV files with headers into a list of dicts with string values."""
    rows = []
    for path in sorted(Path(report_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def collect_columns(df, *sort_cols):
    """Collect a DataFrame into a dict of NumPy arrays, with rows sorted by ``sort_cols``."""
    table = df.toArrow().sort_by([(name, "ascending") for name in sort_cols])
    return {name: np.array(table[name].to_pylist()) for name in table.column_names}


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
