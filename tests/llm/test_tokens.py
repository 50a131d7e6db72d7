import json
import os
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from oddsmith.llm.token_store import read_token_store, write_token_store
from oddsmith.llm.tokens import DEFAULT_TOKENIZER, Encoder, token_byte_lengths
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_null_safe, random_text
from tests.support import get_query_plan

TEXT_FRAGMENTS = [
    *" \n\t\r \u0085 　\x1f\x00aZé中9.'",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "\N{GRINNING FACE}",
]
TEXT_FRAGMENTS += [*",;:!?@[`{", "'re", "'r", "..."]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def both(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return Encoder(
        tokenizer_json, token_byte_lengths(json.loads(tokenizer_json))
    ), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both, batch):
    encoder, tokenizer = both
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in batch
    ]
    assert (
        encoder.encode(pa.array(["sliced off", *batch])[1:], end_id=2).to_pylist()
        == expected
    )


@pytest.mark.parametrize("added", [[], ["<tool:call>", "e.g."]])
def test_splits_on_punctuation_except_in_added_tokens(added):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    tokenizer.add_tokens(added)
    encoder = Encoder(
        tokenizer.to_str(), token_byte_lengths(json.loads(tokenizer.to_str()))
    )
    batch = [
        "Yes, yes. Yes?!\" it's: so;so",
        "",
        ", a",
        "See e.g. <tool:call>, or x",
        ".5 a...b",
    ]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in batch
    ]
    assert encoder.encode(pa.array(batch), end_id=2).to_pylist() == expected


def test_token_store_round_trips_in_document_order(spark, tmp_path, encode, request):
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = EDGE_CASE_ROWS + [(n, random_text(n, n % 17)) for n in range(300, 20, -1)]
    write_token_store(documents(spark, rows), str(tmp_path), end_id=2)

    stored = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert sort_null_safe(
        (row.doc_id, row.token_ids) for row in stored
    ) == sort_null_safe((doc_id, [*encode(text), 2]) for doc_id, text in rows)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(len(row.token_ids) for row in stored)
    )
    files = sorted(tmp_path.glob("tokens/*.orc"))
    orc_token_ids = [
        ids for file in files for ids in orc.read_table(file)["token_ids"].to_pylist()
    ]
    assert len(files) == 3 and orc_token_ids == [row.token_ids for row in stored]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, rows), str(tmp_path), end_id=2)


def test_orc_stripes_indexes_and_bloom_filters_prune_scans(spark, tmp_path):
    docs = spark.range(0, 12_000, 2).selectExpr(
        "id as doc_id", "sha2(string(id), 512) as text"
    )
    write_token_store(
        docs, str(tmp_path), end_id=2, stripe_bytes=64 * 1024, index_stride=1000
    )

    apache = spark._jvm.org.apache
    file = max(tmp_path.glob("tokens/*.orc"), key=os.path.getsize)
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 1
    assert all(
        feature in footer for feature in ("ROW_INDEX", "BLOOM_FILTER_UTF8", "DIRECT_V2")
    )

    def measure_lookup(doc_id):
        lookup_df = read_token_store(spark, str(tmp_path), [doc_id])
        assert f"EqualTo(doc_id,{doc_id})" in get_query_plan(lookup_df)
        scan_df = spark.read.orc(str(tmp_path / "tokens")).filter(f"doc_id = {doc_id}")
        assert len(scan_df.collect()) == len(matches := lookup_df.collect())
        metrics = (
            scan_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
        )
        return len(matches), metrics.apply("numOutputRows").value()

    (hits, rows_read), miss_counts = measure_lookup(5000), measure_lookup(5001)
    assert hits == 1 and rows_read <= 1000 and miss_counts == (0, 0)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), end_id=2)
    assert read_token_store(spark, str(tmp_path)).collect() == []
