"""Jobs that run the text operators on a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``), ``conversations`` (``conv_id``,
``turn``, ``role``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

import hashlib
import zlib
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lower, lpad

from oddsmith.llm import (
    alignment,
    decontamination,
    licenses,
    packing,
    quality,
    simhash,
    token_store,
    toxicity,
    warc,
)
from oddsmith.llm.capture_index import build_capture_index
from oddsmith.llm.chat_repair import repair_conversations
from oddsmith.llm.corpus import small_batches
from oddsmith.llm.token_links import pair_counts, score_links
from oddsmith.llm.toxicity_model import ToxicityModel
from oddsmith.llm.vector_search import VectorIndex
from oddsmith.sources.files import find_unused_path
from oddsmith.workspace import resolve_output_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input Parquet table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of document ids whose toxicity labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return toxicity.fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_sample(
    spark: SparkSession, docs: DataFrame, data_dir: str, size: int | None = None
) -> quality.Resampling:
    """Run importance resampling with the documents labelled as high quality as the target."""
    high_quality_df = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    return quality.resample(docs, quality.fit_log_ratios(docs, high_quality_df), size)


def quality_resampling(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Return each document's importance weight for the high-quality target, and whether it was sampled."""
    return quality_sample(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir, size
    ).weights


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every passage that a document shares with a benchmark item, allowing for word substitutions."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark_df).drop("text_hash")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every licence text or notice in the documents, with its coverage and span."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores_df = toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(read_corpus_table(spark, data_dir, "documents"))


def archived_captures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_column: str | None = None,
) -> DataFrame:
    """Write the pages to WARC files and return their capture index, ordered by URL and time.

    ``time_column`` names the column with each page's fetch timestamp, if the table has one.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/warc"
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path, time_column)
    index_df = build_capture_index(warc.read_archives(warc.list_archives(spark, path)))
    leading_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_df.select(
        *leading_columns, "url_key", "captured_at", "visit", "position"
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the token ids to ORC, read them back, and return each document's offset, length and CRC-32."""
    path = f"{resolve_output_folder(spark, out_dir)}/token_store"
    token_store.write_token_store(
        read_corpus_table(spark, data_dir, "documents"), path, end_id
    )

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        return pa.array(
            [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(id_lists.offsets.to_numpy())
            ],
            pa.int64(),
        )

    tokens_df = token_store.read_token_store(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align two tokenizers on every document and score its token links by their corpus-wide frequency.

    Writes ``aligned_tokens``, ``link_scores`` (the returned scores) and ``token_pairs``, whose top rows map one
    vocabulary to the other. Reruns write to numbered directories. ``groups_sha256`` identifies a document's
    alignment, and is empty if the document has no tokens.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    tokenizers = alignment.TokenizerPair.read(a_path, b_path)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        path = find_unused_path(spark, f"{output_dir}/{name}")
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    docs = read_corpus_table(spark, data_dir, "documents")
    digest_fn = _groups_digest(
        max(len(tokenizers.a_spellings), len(tokenizers.b_spellings))
    )
    with small_batches(spark):
        aligned_df = write_and_reload(
            alignment.align_tokens(docs, tokenizers), "aligned_tokens"
        )
        counts_df = write_and_reload(pair_counts(aligned_df), "token_pairs")
        scores_df = write_and_reload(
            score_links(aligned_df, counts_df, groups_sha256=digest_fn), "link_scores"
        )
    return scores_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's violations, the minimum-cost edits for a valid role order, and the repaired turns."""
    return repair_conversations(read_corpus_table(spark, data_dir, "conversations"))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    every: int = 20,
    factor: float | None = None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product of each embedding whose id is divisible by ``every``.

    An embedding is not its own neighbour. A ``factor`` of 1 runs an exact search; the default is the largest
    factor that still gives a recall of 0.95.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % every == 0), k, factor
    )


def _groups_digest(vocab_size: int) -> Callable[[pa.Array], pa.Array]:
    """Build a function that returns the SHA-256 of each alignment's groups, serialized as ``a1,a2|b1;a3|b2,b3``."""
    lookup_cache = []

    def compute_digests(packed: pa.Array) -> pa.Array:
        if not lookup_cache:
            ids, flags = np.divmod(np.arange(4 * vocab_size), 4)
            separators = pa.array(list(",|,;")).take(flags)
            lookup_cache.append(
                pc.binary_join_element_wise(
                    pa.array(ids).cast(pa.string()), separators, ""
                ).cast(pa.binary())
            )
        codes, lengths = alignment.unpack_codes(packed)
        _, offsets, data = lookup_cache[0].take(codes).buffers()
        lines = (
            data[start:end]
            for start, end in pairwise(
                np.frombuffer(offsets, np.int32)[np.cumsum([0, *lengths])]
            )
        )
        return pa.array(
            [hashlib.sha256(line[:-1]).hexdigest() if line else "" for line in lines],
            pa.string(),
        )

    return compute_digests
