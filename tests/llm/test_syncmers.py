import pytest
import xxhash
from pyspark.sql.functions import col

from oddsmith.llm import syncmers
from oddsmith.workspace import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_null_safe, random_text
from tests.support import get_query_plan


def chained_hash(words):
    digest = 42
    for word in words:
        digest = xxhash.xxh64_intdigest(
            xxhash.xxh64_intdigest(word.encode(), 42).to_bytes(8, "little"), digest
        )
    return digest - 2**64 * (digest >= 2**63)


def reference_anchors(text, k, s):
    words = (text or "").split()
    smers = [chained_hash(words[i : i + s]) for i in range(len(words))]
    positions = [
        i
        for i in range(len(words) - k + 1)
        if min(smers[i : i + k - s + 1]) in (smers[i], smers[i + k - s])
    ]
    return positions or [0], [chained_hash(words[i : i + k]) for i in positions] or [
        chained_hash(words)
    ]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (3, 1), (9, 3)])
def test_anchors_match_reference(spark, k, s):
    rows = (
        [row for row in EDGE_CASE_ROWS if row[0] != 5]
        + [(20, "la " * 12)]
        + [(-n, random_text(n, n)) for n in range(1, 15)]
    )
    result = syncmers.fingerprint_documents(documents(spark, rows).repartition(2), k, s)
    actual = sort_null_safe(result.select("doc_id", "fingerprint.*").collect())
    assert actual == sort_null_safe(
        (doc_id, *reference_anchors(text, k, s)) for doc_id, text in rows
    )
    assert all(
        curr - prev <= k - s
        for _, positions, _ in actual
        for prev, curr in zip(positions, positions[1:])
    )
    assert "Python" not in get_query_plan(result) and "Arrow" not in get_query_plan(
        result
    )


@pytest.mark.parametrize(("k", "s", "n_words"), [(5, 2, 6), (9, 3, 11)])
def test_text_without_syncmers_falls_back_to_full_text_hash(spark, k, s, n_words):
    candidates = [
        f"{random_text(seed, n_words - 1)} end{n}"
        for seed in range(10)
        for n in range(10)
    ]
    fallback_texts = [
        text
        for text in candidates
        if reference_anchors(text, k, s)[1] == [chained_hash(text.split())]
    ]
    result = syncmers.fingerprint_documents(
        documents(spark, list(enumerate(fallback_texts))), k, s
    )
    assert result.select("fingerprint").distinct().count() == len(fallback_texts) > 10


def test_locates_shared_passages_regardless_of_context(spark):
    first = random_text(1, 40)
    second = random_text(2, 30)
    pairs = [
        (
            f"{random_text(3, 10)} {first} {random_text(4, 20)} {second}",
            f"{second} {random_text(5, 25)} {first} {random_text(6, 7)}",
        ),
        (first, first),
        (first, second),
        (None, ""),
        ("中文字符也有自己的锚点", "看中文字符也有自己的锚点"),
    ]
    left = syncmers.fingerprint(col("a"))
    right = syncmers.fingerprint(col("b"))
    columns = syncmers.likeness(left, right).alias(
        "likeness"
    ), syncmers.shared_passages(left, right).alias("passages")
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    reordered, identical, unrelated, empty, cjk = pairs_df.select(*columns).collect()

    assert (
        identical.likeness,
        unrelated.likeness,
        unrelated.passages,
        empty.likeness,
    ) == (1, 0, [], 1)
    assert 0.3 < reordered.likeness < 0.7 and cjk.likeness > 0.5
    assert [
        passage.right_word - passage.left_word for passage in reordered.passages
    ] == [45, -70]
    for passage, (start, end) in zip(reordered.passages, [(10, 50), (70, 100)]):
        assert (
            0 <= passage.left_word - start <= 2
            and 0 <= end - passage.left_word - passage.n_words <= 2
        )


def test_empty_input_returns_no_fingerprints(spark):
    assert syncmers.fingerprint_documents(documents(spark, [])).collect() == []
