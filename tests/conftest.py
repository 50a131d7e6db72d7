import os
import random

import numpy as np
import pytest

from oddsmith.operators import running
from oddsmith.plans.features_sql import OPPONENT_PAIRS
from oddsmith.schemas import STATISTICS, TABLE_SCHEMAS
from oddsmith.session import build_session
from tests import brute_force
from tests.support import append_to_tables, load, run_sql

NULLABLE_COLUMNS = {
    *STATISTICS,
    "team_name",
    "wl",
    "body",
    "abbreviation",
    "full_name",
    "nickname",
    "city",
    "code",
    "home_team",
    "away_team",
    "bookmakers",
    "status_code",
    "side",
    "odds_text",
    "split",
    "label",
    "p_a",
    "p_d",
    "features",
}
TABLES_ALLOWING_DUPLICATES = {"game_log", "game_updates", "odds_polls", "odds_quotes"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cut_groups_above(monkeypatch):
    """Return a function that sets the row count above which running aggregates treat a group as oversized."""

    def set_limit(max_rows):
        monkeypatch.setattr(running, "MIN_PIECE_ROWS", max_rows)
        monkeypatch.setattr(running, "MAX_PIECE_ROWS", max_rows)

    return set_limit


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def record_auc(medium_dir):
    """Return the held-out AUC of a baseline that favours the team with the higher win percentage."""
    pairs = run_sql(
        medium_dir, f"FROM ({OPPONENT_PAIRS}) WHERE md5('420:' || game_id) < '3333'"
    )
    return brute_force.auc(
        *np.array(
            [(row["win_pct"] - row["opp_win_pct"], row["win"]) for row in pairs]
        ).T
    )


@pytest.fixture(scope="session")
def messy_dir(spark, small_dir, tmp_path_factory):
    """Write shuffled copies of the small tables with injected nulls and duplicates, and return their directory."""
    output_dir = tmp_path_factory.mktemp("messy")
    rng = random.Random(1)
    for name in TABLE_SCHEMAS:
        rows = load(small_dir, name)
        for row in rows:
            # Seed from the row contents so that duplicate rows stay identical after null injection.
            row_rng = random.Random(repr(row))
            row.update(
                {
                    column: None
                    for column in row
                    if column in NULLABLE_COLUMNS and row_rng.random() < 0.06
                }
            )
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        for batch in (rows[::2], rows[1::2]):
            append_to_tables(output_dir, **{name: batch})
    return str(output_dir)
