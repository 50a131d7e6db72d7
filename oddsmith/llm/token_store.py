"""Store a tokenised corpus as ORC files sorted by ``doc_id``.

``tokens/`` has one file per id range and one row per document. Integers are run-length encoded, stripes can be
read by separate tasks, and row indexes and Bloom filters on ``doc_id`` let a lookup skip nearly all data. Each row
stores its offset within its shard, and ``shards/``, which is written last, stores each shard's start offset. The
text is therefore shuffled and tokenised only once, and no task depends on another task's totals.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from oddsmith.llm.corpus import slice_text_batches, select_texts
from oddsmith.llm.tokens import ENCODE_BYTES, Encoder, broadcast_tokenizer
from oddsmith.operators.lookups import broadcast_if_small
from oddsmith.workspace import get_parallelism

_TOKENS_SCHEMA = "doc_id long, offset long, n_tokens long, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, shard_tokens long, shard_start long"


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    stripe_bytes: int = 16 * 1024**2,
    index_stride: int = 1000,
    docs_per_file: int = 10_000,
) -> None:
    """Tokenise each text in full, append ``end_id``, and write to ``path``, which must not already contain a store.

    An empty text is stored as just ``end_id``. Null ids sort first. Rows with the same id are all stored, ordered
    by text hash. One file is written per ``docs_per_file`` rows, with a minimum of one per
    core. Empty input gives an empty store.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_text_batches(batches, ENCODE_BYTES):
            token_ids = Encoder.on_worker(tokenizer).encode(batch["text"], end_id)
            offsets = token_ids.offsets.to_numpy().astype(np.int64) + tokens_written
            tokens_written = offsets[-1]
            spans = {"offset": offsets[:-1], "n_tokens": np.diff(offsets)}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **spans, "token_ids": token_ids}
            )

    n_files = max(docs.count() // docs_per_file, get_parallelism(docs.sparkSession))
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(n_files, "doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    orc_options = {
        "compression": "zstd",
        # File version 0.12 uses RLE v2, which has delta and patched-base encodings.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.size.check.ratio": 1,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    token_rows = sorted_docs.mapInArrow(tokenise, _TOKENS_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    token_rows.write.options(**orc_options).orc(f"{path}/tokens")

    shards = (
        _read_token_rows(docs.sparkSession, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("shard_tokens"),
        )
    )
    # There is only one row per file, so the unpartitioned window is small.
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for all documents, or only for ``doc_ids``.

    ``start`` is the number of tokens in all preceding documents. Filters on ``doc_id`` are pushed down to ORC.
    """
    token_rows = _read_token_rows(spark, path)
    if doc_ids is not None:
        token_rows = token_rows.filter(col("doc_id").isin(list(doc_ids)))
    shard_starts = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "shard_start")
    )
    return token_rows.join(shard_starts, "shard").selectExpr(
        "doc_id", "shard_start + offset as start", "n_tokens", "token_ids"
    )


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_TOKENS_SCHEMA}, shard int").orc(f"{path}/tokens")
