from oddsmith.operators.cleaning import clean_games
from oddsmith.operators.form import TEAM_SEASON, pregame_form
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    append_to_tables,
    get_query_plan,
    rows_of,
    make_game_row,
)


def test_writes_features_partitioned_by_season_with_single_shuffle(spark, tmp_path):
    log = [
        make_game_row(game, team, season_id=22023 + game % 3, pts=1.0 * game)
        for game in range(12)
        for team in (1, 2)
    ]
    games_df = clean_games(
        read_table(spark, append_to_tables(tmp_path, game_log=log), "game_log")
    )
    features_df = pregame_form(games_df, by_season=True)
    table = KeyedTable(spark, str(tmp_path / "features"), TEAM_SEASON, "season")
    table.overwrite(features_df, gathered=True)
    assert get_query_plan(features_df).count(
        "Exchange"
    ) == 1 and table.partitions() == [2023, 2024, 2025]
    assert_same_rows(rows_of(table.read()), rows_of(pregame_form(games_df)))
