import base64
import collections
import datetime
import gzip
import hashlib
import random
import shutil
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from oddsmith.llm import capture_index, warc
from oddsmith.operators import lookups
from oddsmith.workspace import create_small_df
from tests.llm.support import sort_null_safe, random_text
from tests.support import moment, rows_of

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp, digest string, payload string"
CAPTURES_SCHEMA = "url string, captured_at timestamp, record_id string, line string, run string, visit string"

# Synthetic page content that mimics the boundary between two WARC records.
FORGED_WARC_HEADER = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n"
)


def write_archives(spark, out_dir, pages, **options):
    pages_df = create_small_df(
        spark, [(*page, moment(1.5), "x", "x") for page in pages], PAGES_SCHEMA
    )
    warc.write_archives(pages_df, str(out_dir), "fetched", **options)
    return warc.list_archives(spark, str(out_dir))


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_archives_round_trip_pages_and_deduplicate_payloads(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    url = "http://example.com/"
    long_text = random_text(1, 50_000)
    refers_to = {
        (1, url, FORGED_WARC_HEADER): 9,
        (None, url, FORGED_WARC_HEADER): 9,
        (9, url, FORGED_WARC_HEADER): None,
        (-3, url, None): 4,
        (4, None, ""): None,
        (5, "http://example.com/a b\r\nWARC-Type: é", long_text): None,
        (5, url, "same id"): None,
    }
    pages = [*refers_to, (9, url, FORGED_WARC_HEADER), (1, url, FORGED_WARC_HEADER)]
    archives = write_archives(spark, tmp_path / "a b", pages, archive_bytes=600)
    files = list(tmp_path.glob("a b/archives/*.warc.gz"))
    shutil.copy(files[0], files[0].with_name("left-by-a-lost-executor.warc.gz"))

    records = rows_of(warc.read_archives(archives, with_payload=True))

    expected = []
    for page in pages:
        payload = (page[2] or "").encode()
        original_id = refers_to[page]
        stored = (
            ("revisit", original_id, None)
            if original_id
            else ("response", None, payload)
        )
        expected.append(
            (
                page[0],
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *stored,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sort_null_safe(
        [record[name] for name in columns] for record in records
    ) == sort_null_safe(expected)
    assert {record["url"] for record in records} == {
        url,
        warc.PLACEHOLDER_URL,
        f"{url}a%20b%0D%0AWARC-Type:%20%C3%A9",
    }
    assert {record["captured_at"] for record in records} == {moment(1.5)} and len(
        files
    ) > 3
    record_id_by_page = {record["page_id"]: record["record_id"] for record in records}
    for record in records:
        stored = Path(record["archive"].removeprefix("file:")).read_bytes()[
            record["offset"] :
        ][: record["length"]]
        header, block = gzip.decompress(stored).decode().split("\r\n\r\n", 1)
        assert header.startswith("WARC/1.1\r\n") and header.endswith(
            f"Content-Length: {len(block.encode()) - 4}"
        )
        assert (
            not record["refers_to"]
            or f"WARC-Refers-To: {record_id_by_page[record['refers_to']]}" in header
        )


def test_small_payloads_skip_deduplication_and_truncated_archive_raises(
    spark, tmp_path
):
    pages = [
        (n, "http://example.com/", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    archives = write_archives(spark, tmp_path, pages, min_revisit_bytes=3)
    refers_to = dict(
        warc.read_archives(archives).select("page_id", "refers_to").collect()
    )
    assert refers_to == {0: None, 1: None, 2: 3, 3: None}

    file = next(tmp_path.glob("archives/*"))
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(archives).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        capture_index.build_capture_index(
            warc.read_archives(write_archives(spark, tmp_path, []))
        ).collect()
        == []
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW2.Example.com.:443/A/b?y=1&x#top": "com,example)/a/b?x&y=1",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "example.org?": "org,example)/",
        "http://example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = create_small_df(spark, [[url] for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", capture_index.url_key(col("url"))).collect())
        == expected_keys
    )


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.lists(strategies.integers(0, 9)).map(sorted), max_size=9
    )
)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.merge_runs(runs)) == sorted(
        item for run in runs for item in run
    )


def test_captures_are_sorted_and_numbered_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(capture_index, "RANGE_ROWS", 50)
    rng = random.Random(1)
    pre_epoch = datetime.datetime(1960, 1, 1, tzinfo=datetime.UTC)
    paths = ["hot"] * 9 + ["a", "a/", "a!", "hotter", "é"]
    timestamps = [None, pre_epoch, *map(moment, range(20))]
    samples = [
        (rng.choice(paths), rng.choice(timestamps), str(rng.randrange(3)))
        for _ in range(400)
    ]
    captures_df = create_small_df(
        spark,
        [(f"http://b.a/{path}", *rest, "x", "y", "z") for path, *rest in samples],
        CAPTURES_SCHEMA,
    )

    index_df = capture_index.build_capture_index(captures_df.repartition(5))

    rows = rows_of(index_df.withColumn("task", spark_partition_id()))
    visits = collections.Counter()
    expected = []
    for position, (path, *rest) in enumerate(
        sorted(samples, key=lambda x: (x[0], timestamps.index(x[1]), x[2]))
    ):
        visits[path] += 1
        expected.append(
            (
                f"a,b)/{path}",
                position,
                visits[path],
                f"http://b.a/{path}",
                *rest,
                "x",
                "y",
            )
        )
    assert (
        max(collections.Counter(row.pop("task") for row in rows).values())
        < 100
        < visits["hot"]
    )
    assert [tuple(row.values()) for row in rows] == expected
