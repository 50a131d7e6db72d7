"""Test that jobs return the same results from landing files as from tables with the same payloads."""

import collections
import datetime
import hashlib
import os
import random

import pytest

from oddsmith.plans import names, odds
from oddsmith.sources import files
from tests.support import assert_same_rows, append_to_tables, load, make_poll, rows_of


def write_landing_files(folder, rows, suffix):
    folder.mkdir(parents=True, exist_ok=True)
    for row in rows:
        fields = row | (
            {"fetched_at": f"{row['fetched_at']:%Y%m%dT%H%M%S.%f}Z"}
            if "fetched_at" in row
            else {}
        )
        stem = ",".join(
            f"{key}={'' if value is None else value}"
            for key, value in fields.items()
            if key != "body"
        )
        (folder / f"{stem}.{suffix}").write_bytes((row["body"] or "").encode())
    return str(folder)


def stop(*_):
    raise InterruptedError("stopped by the test")


@pytest.fixture(scope="module")
def bodies(small_dir):
    """Return the deduplicated polls and the alias files, including synthetic edge cases."""
    edge_case_polls = [
        make_poll(n, 0, body)
        for n, body in enumerate([" [ ]\n", '[null, {"bookmakers": [null]}]', " "])
    ]
    edge_case_aliases = [
        "{}",
        "null",
        '{"a": "B", "a": 1, "é": 2, "é": "C", "d": null}\r\n',
        '{"a": "B",}',
        '{"a": "B"} x',
    ]
    polls = [
        *load(small_dir, "odds_polls"),
        *edge_case_polls,
        make_poll(3, 0, "[]", None),
    ]
    alias_files = [
        *load(small_dir, "alias_files"),
        *({"file_id": -n, "body": body} for n, body in enumerate(edge_case_aliases, 1)),
    ]
    return {
        "odds_polls": list({row["poll_id"]: row for row in polls}.values()),
        "alias_files": alias_files,
    }


def test_json_folder_scan_matches_table_scan(spark, bodies, tmp_path):
    data_dir = append_to_tables(tmp_path, **bodies)
    polls_dir, aliases_dir = (
        write_landing_files(tmp_path / name, rows, "json")
        for name, rows in bodies.items()
    )
    options_by_job = {
        odds.odds_feed_scan: {"polls_dir": polls_dir},
        names.alias_map_scan: {"aliases_dir": aliases_dir},
    }
    for job, options in options_by_job.items():
        assert_same_rows(
            rows_of(job(spark, "no tables", **options)), rows_of(job(spark, data_dir))
        )
