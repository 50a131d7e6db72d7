import functools

import pytest
from pyspark.sql.functions import col

from oddsmith.functions.odds import parse_odds, payout_or_zero
from oddsmith.plans import names_sql, odds
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_bookmaker,
    make_fixture,
    append_to_tables,
    load,
    moment,
    get_query_plan,
    make_poll,
    rows_of,
    run_sql,
)


def generate_expected_side_odds(data_dir, games, *extra_columns):
    resolver = brute_force.ReferenceNameResolver(
        load(data_dir, "name_aliases"), run_sql(data_dir, names_sql.TEAM_LOOKUP)
    )
    resolve = functools.cache(resolver.resolve)
    for game in brute_force.reference_priced_games(games):
        team_codes = {
            f"{side}_team": resolve(game[f"{side}_team"])[0]
            for side in ("home", "away")
        }
        for side in ("home", "away"):
            price = game[f"{side}_odds"]
            profit = 0.0 if price is None else brute_force.payout(price)
            side_values = {
                "side": side,
                "team": team_codes[f"{side}_team"],
                "odds": price,
                "profit": profit,
            }
            yield {
                name: game[name] for name in (*extra_columns, "fixture_id", "bookmaker")
            } | team_codes | side_values


def test_odds_text_is_parsed_strictly(spark):
    expected = {
        "+150": (150, 1.5),
        "150": (150, 1.5),
        "\t-250 \n": (-250, 0.4),
        "\N{MINUS SIGN}250": (-250, 0.4),
        "-0100": (-100, 1),
        "-0": (0, None),
        **dict.fromkeys(
            ["EVEN", "150.5", "+1,200", "1234567890", "+", "", None], (None, 0)
        ),
        **dict.fromkeys(["\N{EN DASH}110", "\N{NO-BREAK SPACE}110"], (None, 0)),
    }
    parsed_df = spark.createDataFrame(
        [(text,) for text in expected], "text string"
    ).withColumn("odds", parse_odds("text"))
    rows = parsed_df.select("*", payout_or_zero(col("odds"))).collect()
    assert {text: (price, payout) for text, price, payout in rows} == expected


def test_h2h_prices_selects_one_bookmaker_without_fallback_for_missing_prices(
    spark, tmp_path
):
    other = make_bookmaker("other", ("H", 110), ("A", -120))
    preferred = make_bookmaker("quillbet", ("H", 200), ("A", -220))
    feed = [
        make_fixture(
            1, "H", "A", [other, preferred, make_bookmaker("quillbet", ("H", 999))]
        ),
        make_fixture(2, "H", "A", [None, make_bookmaker(None, ("H", 105)), other]),
        make_fixture(
            3,
            "H",
            "A",
            [
                make_bookmaker(
                    "other", ("H", 100), ("H", None), ("A", 1), ("A", 0), ("Draw", 900)
                )
            ],
        ),
        make_fixture(4, None, "a", [make_bookmaker("other", (None, 100), ("A", 100))]),
        make_fixture(
            5,
            "H",
            "A",
            [{"key": "other", "markets": [None, {"key": "h2h", "outcomes": None}]}],
        ),
        make_fixture(
            6,
            "H",
            "A",
            [other, make_bookmaker("quillbet", ("H", 100), market="totals")],
        ),
        make_fixture(7, "H", "A", [{"key": "first", "markets": None}, other]),
        make_fixture(8, "H", "A", []),
        make_fixture(9, "H", "A", None),
    ]
    data_dir = append_to_tables(tmp_path, odds_feed=feed)

    def collect_prices(**options):
        return {
            row[0]: row[3:]
            for row in odds.h2h_prices(spark, data_dir, **options).collect()
        }

    assert collect_prices() == {
        1: ("quillbet", 200, -220),
        2: (None, 105, None),
        3: ("other", None, 0),
        4: ("other", None, None),
        5: ("other", None, None),
    }
    assert collect_prices(preferred="other")[6] == ("other", 110, -120)


def test_best_prices_breaks_ties_by_first_bookmaker_without_shuffle(spark, tmp_path):
    bookmakers = [
        None,
        make_bookmaker("a", ("H", -100), ("A", 0)),
        make_bookmaker("b", ("H", 100)),
        make_bookmaker("quillbet", ("H", -(2**31))),
    ]
    result_df = odds.best_prices(
        spark,
        append_to_tables(tmp_path, odds_feed=[make_fixture(1, "H", "A", bookmakers)]),
    )
    assert result_df.collect() == [
        (1, "home", 3, "a", -100, 1, -(2**31), pytest.approx(100))
    ]
    assert "Exchange" not in get_query_plan(result_df)


def test_closing_line_uses_latest_valid_quote_per_side(spark, tmp_path):
    quote_specs = [
        ("home", "+100", 1),
        ("home", "+110", 2),
        ("home", "+120", 2),
        ("home", "0", 3),
    ]
    quote_specs += [("away", "-130", 1), ("Away", "5", 9)]
    quotes = [
        {"quote_id": i, "game_id": 1, "team_id": i, "bookmaker": "b"}
        | {"side": side, "odds_text": text, "quoted_at": moment(hours)}
        for i, (side, text, hours) in enumerate(quote_specs)
    ]
    unpaired_quote = quotes[0] | {"quote_id": 9, "bookmaker": "c"}
    (closing_line,) = rows_of(
        odds.fixture_pairs(
            spark,
            append_to_tables(tmp_path, odds_quotes=[*quotes, *quotes, unpaired_quote]),
        )
    )
    assert list(closing_line.values()) == [1, "b", 2, 4, 120, -130, moment(2), 4]


def test_feed_scan_flattens_every_offered_price(spark, messy_dir):
    expected = [
        {name: value for name, value in game.items() if name != "bookmakers"}
        | {
            "book_pos": i,
            "market_pos": j,
            "outcome_pos": k,
            "bookmaker": bookmaker["key"],
            "market": market["key"],
        }
        | {"outcome_name": outcome["name"], "price": outcome["price"]}
        for game in brute_force.polled_games(load(messy_dir, "odds_polls"))
        for i, bookmaker in enumerate(game["bookmakers"] or [])
        for j, market in enumerate(bookmaker["markets"] or [])
        for k, outcome in enumerate(market["outcomes"] or [])
    ]
    assert_same_rows(rows_of(odds.odds_feed_scan(spark, messy_dir)), expected)


def test_feed_scan_rejects_entire_poll_when_failed_or_malformed(spark, tmp_path):
    valid_body = make_poll(
        0, 0, [None, make_fixture(1, "H", "A", [None, make_bookmaker("b", ("H", 150))])]
    )["body"]
    # Synthetic response bodies, deliberately corrupted for this test.
    malformed_bodies = [
        valid_body[:-1],
        valid_body + "]",
        valid_body + " trailing",
        f"{valid_body}, {valid_body}",
        f'{valid_body}], "more": [1',
        valid_body[7:-1],
        valid_body.replace('"', "'"),
        "null",
        "",
        None,
        *(
            valid_body.replace("150", price)
            for price in ('"150"', "150.5", "3000000000", "true", "NaN")
        ),
        valid_body.replace('"fixture_id": 1', '"fixture_id": "1"'),
        valid_body.replace("[null, {", '[{"bookmakers": {}}, {', 1),
        valid_body.replace("[null, {", "[7, {", 1),
    ]
    polls = [
        make_poll(0, 0, valid_body),
        make_poll(0, 0, valid_body),
        make_poll(1, 0, "[]"),
        make_poll(2, 0, valid_body, 503),
        make_poll(3, 0, valid_body, None),
    ]
    polls += [make_poll(10 + i, 0, body) for i, body in enumerate(malformed_bodies)]

    result_df = odds.odds_feed_scan(
        spark, append_to_tables(tmp_path, odds_polls=polls), str(tmp_path)
    )

    assert result_df.select("poll_id", "game_pos", "book_pos", "price").collect() == [
        (0, 1, 1, 150)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_polls")).orderBy(
        "poll_id"
    )
    assert rejected_df.select("status_code", "reason", "body").collect() == [
        (503, "failed", valid_body),
        (None, "failed", valid_body),
        *((200, "unreadable", body) for body in malformed_bodies),
    ]


def test_ingest_resolves_names_and_is_idempotent(spark, medium_dir, tmp_path):
    games = brute_force.polled_games(load(medium_dir, "odds_polls"))
    expected = list(
        generate_expected_side_odds(
            medium_dir, games, "poll_id", "game_pos", "fetched_at"
        )
    )
    for _ in range(2):
        assert_same_rows(
            rows_of(odds.odds_ingest(spark, medium_dir, str(tmp_path))), expected
        )
    assert (tmp_path / "unmapped_names" / "_SUCCESS").exists()


def test_odds_sides_includes_team_codes_and_payouts(spark, messy_dir):
    expected = list(
        generate_expected_side_odds(messy_dir, load(messy_dir, "odds_feed"))
    )
    assert_same_rows(rows_of(odds.odds_sides(spark, messy_dir)), expected)
