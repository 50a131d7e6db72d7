import datetime
import math

import pytest

from oddsmith.plans import history, history_sql
from oddsmith.schemas import GAME_LOG_COLUMNS
from oddsmith.sources.extracts import REQUIRED_COLUMNS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    append_to_tables,
    load,
    moment,
    read_report,
    rows_of,
    run_sql,
    make_game_row,
    update,
)

CSV_HEADER = (
    "GAME_ID,SEASON_ID,TEAM_ID,TEAM_ABBREVIATION,GAME_DATE,MATCHUP,EXTRA,MIN,TEAM_NAME"
)

# Synthetic extract with intentionally malformed lines.
MALFORMED_CSV = "\r\n".join(
    [
        CSV_HEADER,
        '001,22025,1,AAA,2025-11-01,AAA @ BBB,x,240,"Ays, the ""Aces"""',
        "",
        "002,22025,1,AAA,2025-02-30,AAA @ BBB,x,1e3, padded ",
        '003,22025,1,AAA,2025-11-03,AAA @ BBB,x,-.5,"never closed',
        "004,22025,1,AAA",
        CSV_HEADER,
        '005,99999999999,1,AAA,2025-11-05,AAA @ BBB,x,NaN,""',
        "+6,22025,1,AAA,2025-11-6,AAA @ BBB,x, 7,",
        "007,22025,1,,2025-11-07,AAA @ BBB,x,+7.,six-foot \N{BASKETBALL AND HOOP}",
        '"008",21994,1,AAA,1994-09-30,AAA @ BBB,",",240:00,early',
        "009,22025,1,AAA,2025-11-09,AAA @ BBB,x,240,one,too many",
    ]
)


def make_extract_row(extract_id, body, hours=0, team_id=1):
    return {
        "extract_id": extract_id,
        "team_id": team_id,
        "fetched_at": moment(hours),
        "body": body,
    }


def make_single_game_csv(*minutes):
    return "\n".join(
        [
            CSV_HEADER,
            *(f"1,22025,1,AAA,2025-11-01,AAA @ BBB,x,{value},Ays" for value in minutes),
        ]
    )


def test_union_matches_reference_csv_parser_on_edge_cases(spark, medium_dir, tmp_path):
    edge_cases = [
        MALFORMED_CSV,
        None,
        "",
        CSV_HEADER,
        "upstream timed out\nretry later",
        make_single_game_csv(1) + "\r",
        make_single_game_csv("9" * 400),
    ]
    extracts = [
        *load(medium_dir, "game_extracts"),
        *(make_extract_row(i, body) for i, body in enumerate(edge_cases)),
    ]
    result = history.union_game_logs(
        spark, append_to_tables(tmp_path, game_extracts=extracts), str(tmp_path)
    )

    assert_same_rows(rows_of(result), list(brute_force.extract_lines(extracts)))
    report = read_report(tmp_path / "malformed_lines")
    reported_errors = {
        (row["line_no"], row["reason"]) for row in report if row["extract_id"] == "0"
    }
    assert reported_errors == {
        ("5", "unclosed_quote"),
        ("6", "field_count"),
        ("12", "field_count"),
    }


def test_long_quoted_fields_are_not_truncated(spark, tmp_path):
    name = 'a "b", ' * 30_000
    body = 'TEAM_NAME,PTS\n"' + name.replace('"', '""') + '",3'
    (row,) = rows_of(
        history.union_game_logs(
            spark, append_to_tables(tmp_path, game_extracts=[make_extract_row(1, body)])
        )
    )
    assert (row["team_name"], row["pts"]) == (name, 3)


def test_ingest_keeps_latest_valid_record_per_game_and_team(spark, medium_dir):
    known_team_ids = {team["team_id"] for team in load(medium_dir, "team_catalog")}
    extracts = [
        row
        for row in load(medium_dir, "game_extracts")
        if row["team_id"] in known_team_ids
    ]
    expected = {
        (line["game_id"], line["team_id"]): {
            name: line[name] for name in GAME_LOG_COLUMNS
        }
        for line in brute_force.extract_lines(
            sorted(extracts, key=lambda row: (row["fetched_at"], row["extract_id"]))
        )
        if all(line[name] is not None for name in REQUIRED_COLUMNS)
        and line["game_date"] >= datetime.date(1994, 10, 1)
    }
    assert_same_rows(
        rows_of(history.game_history_ingest(spark, medium_dir)), list(expected.values())
    )


def test_ingest_quarantines_invalid_lines_with_reason(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path,
        game_extracts=[make_extract_row(1, MALFORMED_CSV)],
        team_catalog=[{"team_id": 1}],
    )
    (row,) = rows_of(history.game_history_ingest(spark, data_dir, str(tmp_path)))
    assert (row["game_id"], row["team_name"], row["mins"], row["pts"]) == (
        1,
        'Ays, the "Aces"',
        240,
        None,
    )
    assert {
        int(line["line_no"]): line["reason"]
        for line in read_report(tmp_path / "quarantine")
    } == {
        4: "bad_game_date",
        5: "unclosed_quote",
        6: "field_count",
        7: "bad_season_id",
        8: "bad_season_id",
        9: "bad_game_id",
        10: "bad_team_abbreviation",
        12: "field_count",
    }


def test_ingest_reuses_output_only_with_success_marker(spark, tmp_path):
    def ingest_and_get_minutes(reuse):
        return (
            history.game_history_ingest(
                spark, str(tmp_path), str(tmp_path), reuse=reuse
            )
            .first()
            .mins
        )

    initial_extracts = [
        make_extract_row(3, make_single_game_csv(1)),
        make_extract_row(2, make_single_game_csv(2, 3), 1),
        make_extract_row(1, make_single_game_csv(4), 1),
    ]
    append_to_tables(
        tmp_path,
        game_extracts=[
            *initial_extracts,
            make_extract_row(4, make_single_game_csv(5), 2, team_id=9),
        ],
        team_catalog=[{"team_id": 1}],
    )
    assert ingest_and_get_minutes(reuse=True) == 3
    append_to_tables(
        tmp_path, game_extracts=[make_extract_row(5, make_single_game_csv(6), 3)]
    )
    assert ingest_and_get_minutes(reuse=True) == 3
    (tmp_path / "game_log" / "_SUCCESS").unlink()
    assert ingest_and_get_minutes(reuse=True) == 6


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        'x"y',
        "line\nbreak",
        "cr\rcr",
        "both\r\nends\r\n",
        "\r",
        "  padded\t",
        " ",
        "back\\slash\\",
        '\\"',
        "NaN",
        "null",
        "TEAM_NAME",
        "#note",
        "\ufeffmark",
        "nul\0nul",
        "å \N{BASKETBALL AND HOOP}",
        "long" * 50_000,
        "",
        None,
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    log = [
        make_game_row(2**63 - 1 - n, -n, team_name=text, wl=text, pts=numbers[n % 8])
        for n, text in enumerate(texts)
    ]
    data_dir = append_to_tables(tmp_path, game_log=log * 2)
    history.game_log_csv(spark, data_dir, str(tmp_path))
    result = history.game_log_csv(spark, data_dir, str(tmp_path))
    assert_same_rows(
        rows_of(result), run_sql(data_dir, history_sql.GAME_LOG_CSV), tolerance=0
    )


@pytest.mark.parametrize("batches", [[[0], [1], [2], [3]], [[3, 2], [1, 0, 2]]])
def test_upsert_is_independent_of_arrival_order(spark, tmp_path, batches):
    updates = [
        update(9, 1, make_game_row(1, 1, pts=10.0)),
        update(5, 2, make_game_row(1, 1, pts=20.0)),
        update(6, 2, make_game_row(1, 1, pts=None, season_id=42024)),
        update(7, 0, make_game_row(3, 1)),
    ]
    append_to_tables(
        tmp_path,
        game_log=[make_game_row(1, 1), make_game_row(2, 1), make_game_row(2, 1)],
    )
    for batch in batches:
        data_dir = append_to_tables(tmp_path, game_updates=[updates[i] for i in batch])
        result = history.game_log_upsert(spark, data_dir, str(tmp_path))
    rows = sorted(result.select("game_id", "season_id", "pts", "update_id").collect())
    assert rows == [(1, 42024, None, 6), (2, 22025, 1, None), (3, 22025, 1, 7)]


def test_audit_reports_each_data_quality_issue(spark, tmp_path):
    away_fields = {"matchup": "BBB @ AAA", "wl": "L"}
    log = [
        *(make_game_row(game, 1) for game in range(7)),
        make_game_row(0, 2, **away_fields),
        *[make_game_row(1, 2, **away_fields)] * 2,
        make_game_row(3, 2, wl="L"),
        make_game_row(4, 2, **away_fields | {"wl": None}),
        make_game_row(5, 2, **away_fields, tov=math.inf),
        make_game_row(6, 3, **away_fields),
    ]
    result = history.game_log_audit(
        spark,
        append_to_tables(
            tmp_path, game_log=log, team_catalog=[{"team_id": 1}, {"team_id": 2}]
        ),
    )
    issues = [
        "repeated_row",
        "side_count",
        "venue",
        "result",
        "missing_statistic",
        "unknown_team",
    ]
    assert sorted(result.select("game_id", "issue").collect()) == list(
        enumerate(issues, 1)
    )
