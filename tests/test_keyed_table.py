import random

import pytest

from oddsmith.operators import lookups
from oddsmith.sources import keyed_table
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.workspace import create_small_df

SCHEMA = "value string, key int"


def test_upserts_and_deletes_match_reference_dict_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 3)
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), ["key"]),
        {},
        random.Random(2),
    )
    for step in range(8):
        upserts = {
            key: [f"{step}.{n}" for n in range(rng.randint(1, 2))]
            for key in rng.sample(range(6), 2)
        }
        deleted_keys = rng.sample(range(6), 2)
        table.upsert(
            create_small_df(
                spark,
                [(value, key) for key, values in upserts.items() for value in values],
                SCHEMA,
            ),
            clear=create_small_df(spark, [(key,) for key in deleted_keys], "key int"),
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | upserts
        assert sorted(table.read().collect()) == sorted(
            (value, key) for key, values in expected.items() for value in values
        )
    assert len(list(tmp_path.glob("*-snapshot"))) == 3


def test_upsert_does_not_read_or_write_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), ["key"], "key div 10", hot_keys=True)
    table.overwrite(
        create_small_df(spark, [("old", key) for key in (1, 11, 11, 12, 21)], SCHEMA)
    )
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.glob("*/rows/_part=[02]/*.parquet")
    }
    for file in unaffected_files:
        # Corrupt these files so that any attempt to read them fails.
        file.write_bytes(b"unreadable")

    for value in ("newer", "newest"):
        table.upsert(create_small_df(spark, [(value, 11)], SCHEMA))
    lookup_keys_df = create_small_df(spark, [[11], [12], [99]], "key int")
    assert sorted(table.read(only=lookup_keys_df).collect()) == [
        ("newest", 11),
        ("old", 12),
    ]

    assert {path.name for path in tmp_path.glob("0000000[234]-*/rows/_part=*")} == {
        "_part=1"
    }
    assert len(unaffected_files) >= 2 and (tmp_path / "00000004-snapshot").exists()
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert sorted(row.key for row in table.read().collect()) == [1, 11, 12, 21]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id in (0, 1, 1):
        table.append(create_small_df(spark, [("added", batch_id)], SCHEMA), batch_id)
    assert sorted(table.read().collect()) == [("added", 0), ("added", 1)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.overwrite(create_small_df(spark, [("old", 1), ("old", 2)], SCHEMA))
    original_df = table.read()
    table.upsert(create_small_df(spark, [("half", 1), ("half", 2)], SCHEMA))
    (tmp_path / "00000002-changes" / "_SUCCESS").unlink()
    assert sorted(table.read().collect()) == [("old", 1), ("old", 2)]

    table.upsert(create_small_df(spark, [("new", 1)], SCHEMA))
    assert sorted(table.read().collect()) == [("new", 1), ("old", 2)]
    assert sorted(original_df.collect()) == [("old", 1), ("old", 2)]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "absent"), ["key"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
