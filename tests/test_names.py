import random

import pytest
from hypothesis import given, strategies

from oddsmith.functions import similarity
from oddsmith.functions.text import name_key
from oddsmith.operators import match_memory, similarity_join
from oddsmith.plans import names, names_sql
from oddsmith.workspace import create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_fixture,
    append_to_tables,
    load,
    get_query_plan,
    read_report,
    rows_of,
    run_sql,
)

TEAM_CATALOG = [
    {
        "team_id": 1,
        "abbreviation": "HAR",
        "full_name": "Harwick Herons",
        "nickname": "Herons",
        "city": "Harwick",
    },
    {
        "team_id": 2,
        "abbreviation": "OLD",
        "full_name": "Oldmoor Otters",
        "nickname": "Otters",
        "city": None,
    },
    {
        "team_id": 3,
        "abbreviation": "NEW",
        "full_name": None,
        "nickname": "Otters",
        "city": "Newmoor",
    },
    {
        "team_id": 4,
        "abbreviation": "",
        "full_name": "Codeless Cranes",
        "nickname": "Cranes",
        "city": "",
    },
]
ALIASES = [
    {"alias_id": 1, "alias_name": "HW Herons", "code": None},
    {"alias_id": 2, "alias_name": "hw herons", "code": "FIRST"},
    {"alias_id": 3, "alias_name": "HW Herons", "code": "LAST"},
]


def build_reference_name_resolver(data_dir):
    return brute_force.ReferenceNameResolver(
        load(data_dir, "name_aliases"), run_sql(data_dir, names_sql.TEAM_LOOKUP)
    )


def load_feed_team_names(data_dir):
    return {
        game[side]
        for game in load(data_dir, "odds_feed")
        for side in ("home_team", "away_team")
    } - {None}


def test_normalize_name_keeps_alphanumerics_and_inner_whitespace(spark):
    expected = {
        "St. Zel's  23ers": "st zels  23ers",
        "\u00a0 VØLAS\u00a0River\t\n": "vølas\u00a0river",
        "- padded after stripping -": "padded after stripping",
        "snake_case ½ 中": "snakecase ½ 中",
        "???": "",
    }
    df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert dict(df.select("name", name_key("name")).collect()) == expected


def test_resolution_tiers_apply_in_priority_order(spark, tmp_path):
    expected = {
        "HW Herons": ("LAST", "alias"),
        "H.W. HERONS ": ("FIRST", "alias_key"),
        "otters": ("NEW", "catalog"),
        "Newmoor Otters": ("NEW", "catalog"),
        "HAR": ("HAR", "catalog"),
        "Harwik Herons": ("HAR", "fuzzy"),
        "hw heron": ("LAST", "fuzzy"),
        "OLDMOOR OTERS": ("OLDMOOR OTERS", "none"),
        "Codeless Cranes": ("Codeless Cranes", "none"),
        "": ("", "none"),
    }
    feed = [make_fixture(i, name, None, []) for i, name in enumerate(expected)]
    data_dir = append_to_tables(
        tmp_path, odds_feed=feed, name_aliases=ALIASES, team_catalog=TEAM_CATALOG
    )

    def resolve_names(**options):
        rows = names.resolve_names_fuzzy(spark, data_dir, **options).collect()
        return {row.raw_name: (row.code, row.tier) for row in rows}

    assert resolve_names() == expected
    assert resolve_names(normalise=True) == expected | {
        "OLDMOOR OTERS": ("OLD", "fuzzy")
    }


def test_fuzzy_resolution_matches_brute_force(spark, medium_dir):
    resolver = build_reference_name_resolver(medium_dir)
    columns = ("raw_name", "code", "tier", "score")
    expected = [
        dict(zip(columns, (name, *resolver.resolve(name))))
        for name in load_feed_team_names(medium_dir)
    ]
    assert_same_rows(rows_of(names.resolve_names_fuzzy(spark, medium_dir)), expected)


def test_alias_suggestions_match_brute_force(spark, medium_dir):
    resolver = build_reference_name_resolver(medium_dir)
    codes = resolver.listed | resolver.first
    expected = [
        {
            "raw_name": name,
            "rank": rank,
            "name_key": key,
            "code": codes[key],
            "score": score,
        }
        | {"distance": brute_force.edits(brute_force.normalise_name(name), key)}
        for name in load_feed_team_names(medium_dir)
        if brute_force.normalise_name(name) not in codes
        for rank, (score, key) in enumerate(
            brute_force.best_keys(
                brute_force.normalise_name(name), codes, brute_force.edit_score, 3
            ),
            1,
        )
    ]
    assert_same_rows(rows_of(names.alias_suggestions(spark, medium_dir)), expected)


def test_unmapped_names_are_counted_and_written(spark, medium_dir, tmp_path):
    resolver = build_reference_name_resolver(medium_dir)
    feed = load(medium_dir, "odds_feed")
    expected = [
        {
            "raw_name": name,
            "home_count": sum(game["home_team"] == name for game in feed),
            "away_count": sum(game["away_team"] == name for game in feed),
            "first_commence_time": min(
                game["commence_time"] for game in feed if name in game.values()
            ),
        }
        for name in load_feed_team_names(medium_dir)
        if resolver.resolve(name)[1] == "none"
    ]
    assert_same_rows(
        rows_of(names.unmapped_names(spark, medium_dir, str(tmp_path))), expected
    )
    assert {row["raw_name"] for row in read_report(tmp_path / "unmapped_names")} == {
        row["raw_name"] for row in expected
    }


@pytest.mark.parametrize("large", [False, True], ids=["direct", "floors_and_salts"])
@pytest.mark.parametrize(
    ("measure", "score", "cutoff", "count"),
    [
        (similarity.GESTALT, brute_force.gestalt, 0.6, 1),
        (similarity.EDIT, brute_force.edit_score, 0.5, 3),
    ],
    ids=["gestalt", "edit"],
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, large, measure, score, cutoff, count
):
    if large:
        monkeypatch.setattr(similarity_join, "FLOOR_ABOVE_PAIRS", 0)
        monkeypatch.setattr(similarity_join, "ROWS_PER_SALT", 70)
    rng = random.Random(7)
    # Random strings: a small alphabet gives many near ties, and a large one overflows the bitmap.
    alphabets = [
        "abc ",
        "abcdé\N{BASKETBALL AND HOOP}A",
        "".join(map(chr, range(0x4E00, 0x4F00))),
    ]

    def make_random_string():
        return "".join(
            rng.choices(
                rng.choice(alphabets), k=rng.choice([0, 1, 2, 3, 5, 7, 10, 14, 40])
            )
        )

    keys = sorted({make_random_string() for _ in range(200)})
    texts = {make_random_string() for _ in range(80)} | {
        key[rng.randrange(4) :] + make_random_string()[:3] for key in keys[::2]
    }
    result = similarity_join.best_matches(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame([(key,) for key in keys], "key string"),
        measure,
        cutoff,
        count,
    )
    expected = [
        {"text": text, "key": key, "score": match_score, "rank": rank}
        for text in texts
        for rank, (match_score, key) in enumerate(
            brute_force.best_keys(text, keys, score, count, cutoff), 1
        )
    ]
    assert "Cartesian" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)
    assert_same_rows(rows_of(result), expected)


def test_cached_matches_are_exact_and_computed_incrementally(
    spark, tmp_path, monkeypatch
):
    comparison_counts = []

    def best_matches_spy(texts_df, keys_df, *args, **kwargs):
        comparison_counts[-1] += texts_df.count() * keys_df.count()
        return similarity_join.best_matches(texts_df, keys_df, *args, **kwargs)

    monkeypatch.setattr(match_memory, "best_matches", best_matches_spy)
    runs = [
        (["herons", "oters", "cranes"], ["heron", "otters", "otter", "owls"]),
        (["herons", "oters", "cranes"], ["heron", "otters", "otter", "owls"]),
        (["herons", "oters", "cranes", "owl"], ["heron", "otter", "owls", "crane"]),
    ]
    for texts, keys in runs:
        comparison_counts.append(0)
        input_dfs = (
            create_small_df(spark, zip(values), f"{name} string")
            for name, values in (("text", texts), ("key", keys))
        )
        actual = match_memory.cached_best_matches(
            *input_dfs, similarity.GESTALT, 0.6, str(tmp_path)
        ).collect()
        expected = {
            text: brute_force.best_keys(text, keys, brute_force.gestalt, 1)
            for text in texts
        }
        assert {row.text: [(row.score, row.key)] for row in actual} == {
            text: matches for text, matches in expected.items() if matches
        }
    assert comparison_counts == [3 * 4, 0, 2 * 4 + 2 * 1]


@given(
    strategies.text("abc", min_size=1),
    strategies.text("abc", min_size=1),
    strategies.floats(0, 1),
)
def test_gestalt_early_exit_only_skips_scores_below_threshold(text, key, threshold):
    expected = brute_force.gestalt(text, key)
    actual = similarity.gestalt(text, key, threshold)
    assert actual == expected or (actual is None and expected < threshold)


def test_alias_scan_matches_strict_json_parser(spark, medium_dir, tmp_path):
    # Synthetic files covering malformed JSON and edge cases.
    bodies = [
        '{"a": "x", "a": 1, "b": 2, "b": "y", "B ": "\\u00e5\\n", "": "", "c": null, "d": ["x"], "e": "17"}',
        '{"a": "x", "nested": {"twice": 1, "twice": 2}, "b": "{\\"k\\": \\"v\\"}", "c": true}',
        '{"a": "x",}',
        '{"a": "x"} {"b": "y"}',
        '{"a": "x"}, {"b": "y"}',
        '{"a": "x"}]}',
        "{'a': 'x'}",
        '{"a": "x"}], "more": [1',
        '[{"a": "x"}]',
        '{"a": "x"',
        '"text"',
        "null",
        " ",
        "",
        None,
        "{}",
    ]
    files = [
        *load(medium_dir, "alias_files"),
        *({"file_id": n, "body": body} for n, body in enumerate(bodies)),
    ]
    result = names.alias_map_scan(spark, append_to_tables(tmp_path, alias_files=files))
    assert_same_rows(rows_of(result), brute_force.alias_entries(files))


def test_alias_upsert_prefers_latest_file_and_is_idempotent(spark, tmp_path):
    bodies = [
        '{"HW Herons": "A", "Fresh": "A", "hw herons": "FIRST"}',
        '{"HW Herons": "B"}',
        '{"Fresh": "cut',
    ]
    files = [{"file_id": file_id, "body": body} for file_id, body in enumerate(bodies)]
    data_dir = append_to_tables(tmp_path, name_aliases=ALIASES, alias_files=files)
    for _ in range(2):
        assert sorted(
            names.alias_map_upsert(spark, data_dir, str(tmp_path)).collect()
        ) == [
            ("Fresh", "A", None, "inserted"),
            ("HW Herons", "B", "LAST", "updated"),
            ("hw herons", "FIRST", "FIRST", "unchanged"),
        ]


def test_candidate_pairs_exclude_dissimilar_anagrams(spark):
    rng = random.Random(3)
    anagrams = [("".join(rng.sample("abcdefghijklmnopqrst", 20)),) for _ in range(30)]
    texts_df = spark.createDataFrame(anagrams, "text string").selectExpr(
        "text", "0.8D as floor"
    )
    keys_df = texts_df.selectExpr("overlay(text placing 'zz' from 9) as key")
    assert (
        similarity_join._exhaustive_candidate_pairs(
            texts_df, keys_df, similarity.EDIT, 0.8, 1, 1, 2
        ).count()
        == 30
    )


def test_join_applies_bitmap_filter_before_levenshtein(spark, capsys):
    texts_df, keys_df = (
        spark.createDataFrame([("hawks",)], f"{name} string")
        for name in ("text", "key")
    )
    similarity_join.best_matches(texts_df, keys_df, similarity.EDIT, 0.6, 3).explain()
    (join_line,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "ShuffledHashJoin" in line
    )
    assert join_line.rindex("bit_count") < join_line.index("levenshtein")
