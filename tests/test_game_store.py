import contextlib
import datetime
import random

import pyarrow.parquet as pq
import pytest

from oddsmith.operators import form_state
from oddsmith.operators.cleaning import clean_games
from oddsmith.plans import history, history_sql
from oddsmith.schemas import TABLE_SCHEMAS
from oddsmith.streaming import final_tables_sql, form
from oddsmith.workspace import run_concurrently, materialize, create_small_df
from tests.support import (
    assert_same_rows,
    make_date,
    append_to_tables,
    load,
    rows_of,
    run_sql,
    make_game_row,
    update,
)


@contextlib.contextmanager
def unreadable_rows(files):
    """Temporarily corrupt all pages of the given Parquet files, leaving footers and Bloom filters intact."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        row_group = pq.read_metadata(file).row_group(0)
        size = sum(
            row_group.column(i).total_compressed_size
            for i in range(row_group.num_columns)
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_bytes(content[:4] + b"\xff" * size + content[4 + size :])
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_daily_upsert_reads_and_writes_only_affected_season_partitions(
    spark, medium_dir, tmp_path
):
    log = load(medium_dir, "game_log")
    updates = load(medium_dir, "game_updates")
    fetch_date = next(
        row["fetched_at"].date() for row in updates if row["season_id"] % 10_000 < 2020
    )
    daily_updates = [row for row in updates if row["fetched_at"].date() == fetch_date]
    affected_partitions = {
        f"_part={row['season_id'] % 10_000}" for row in daily_updates
    }
    data_dir = append_to_tables(tmp_path, game_log=log, game_updates=[])
    history.game_log_upsert(spark, data_dir, data_dir)

    append_to_tables(data_dir, game_updates=daily_updates)
    data_files = tmp_path.glob("game_log_table/*/rows/_part=*/*.parquet")
    with unreadable_rows(
        file for file in data_files if file.parent.name not in affected_partitions
    ):
        merged_df = history.game_log_upsert(spark, data_dir, data_dir)

    assert_same_rows(rows_of(merged_df), run_sql(data_dir, history_sql.GAME_LOG_UPSERT))
    assert {
        path.name for path in tmp_path.glob("game_log_table/*-changes/rows/_part=*")
    } == affected_partitions
    assert 1 < len(affected_partitions) < 10


def test_new_games_skip_history_scan_and_corrections_match_batch_results(
    spark, tmp_path
):
    log = [
        make_game_row(game, team, wl="WL"[team == 2 and game % 3 == 0])
        for game in range(50)
        for team in (1, 2, 3)
    ]
    data_dir = append_to_tables(
        tmp_path,
        game_log=[*log, make_game_row(60, 4, team_abbreviation="T3")],
        game_updates=[],
    )
    jobs = {
        form.stream_team_form: "STREAM_TEAM_FORM",
        form.stream_current_form: "STREAM_CURRENT_FORM",
    }

    def run_batch(batch_id, rows):
        append_to_tables(
            data_dir,
            game_updates=[
                update(100 * batch_id + i, batch_id, row) for i, row in enumerate(rows)
            ],
        )
        return run_concurrently(
            spark, [lambda job=job: job(spark, data_dir, data_dir) for job in jobs]
        )

    def assert_matches_sql(results):
        results = [*results, form.stream_latest_form(spark, data_dir, data_dir)]
        for result, query_name in zip(
            results, [*jobs.values(), "STREAM_LATEST_FORM"], strict=True
        ):
            assert_same_rows(
                rows_of(result),
                run_sql(data_dir, getattr(final_tables_sql, query_name)),
            )

    run_batch(0, [])
    existing_files = [
        *tmp_path.glob("*_form/games/*/rows/*/*.parquet"),
        *tmp_path.glob("current_form/0*/rows/*/*.parquet"),
    ]
    with unreadable_rows(existing_files):
        results = run_batch(
            1,
            [
                make_game_row(50, 1, pts=1e15),
                make_game_row(51, 1),
                make_game_row(50, 2, wl=None),
                make_game_row(70, 5, matchup="A @ B"),
            ],
        )
    assert_matches_sql(results)
    assert_matches_sql(
        run_batch(
            2,
            [
                make_game_row(50, 1),
                make_game_row(50, 2),
                make_game_row(3, 3, wl="L"),
                make_game_row(60, 4, season_id=42025),
                make_game_row(71, 5, wl="L"),
            ],
        )
    )


def test_retractions_match_full_recompute(spark, monkeypatch):
    monkeypatch.setattr(form_state, "RECENT_GAMES", 4)
    rng = random.Random(5)

    def make_random_game(game_id, team):
        result = "W" if rng.random() < (0.5, 0.9, 0.05)[team % 3] else "L"
        date = make_date(game_id + rng.randrange(2))
        return make_game_row(
            game_id, team, wl=result, pts=float(rng.randrange(99)), game_date=date
        )

    def build_clean_df(rows):
        return clean_games(
            create_small_df(
                spark, [row.values() for row in rows], TABLE_SCHEMAS["game_log"]
            )
        )

    initial = [
        make_random_game(i, team) for team in range(600) for i in range(team % 13)
    ]
    retracted = [row for row in initial if rng.random() < 0.1]
    added = [
        make_random_game(row["game_id"], row["team_id"])
        for row in retracted
        if rng.random() < 0.7
    ]
    added += [
        make_random_game(20 + i, team) for team in range(600) for i in range(team % 7)
    ]
    retained = [row for row in initial if row not in retracted]

    state_df = materialize(form_state.build_team_state(build_clean_df(initial)))
    updated_df = materialize(
        form_state.update_team_state(
            state_df, build_clean_df(added), build_clean_df(retracted)
        )
    )
    expected = {
        row["team_id"]: row
        for row in rows_of(
            form_state.build_team_state(build_clean_df(retained + added))
        )
    }
    assert sorted(row.team_id for row in updated_df.collect()) == sorted(expected)
    rows_with_streak = rows_of(
        updated_df.filter("streak is not null").drop("is_continued")
    )
    for row in rows_with_streak:
        expected_row = expected[row["team_id"]]
        assert row == expected_row | {
            "recent": expected_row["recent"][: len(row["recent"])]
        }
    assert len(rows_with_streak) > 0.8 * len(expected)
    assert expected.keys() - {row["team_id"] for row in rows_with_streak} <= {
        row["team_id"] for row in retracted
    }
