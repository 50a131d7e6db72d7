"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage reads the full output of the previous stage, which is materialised as Parquet in between. This limits
recomputation after an executor failure and makes every intermediate result available for inspection.

All stages process untruncated texts, treat null text as empty and a null id like any other, and return an empty table
for empty input. All but the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.llm import decontamination, jobs, packing, simhash, toxicity
from oddsmith.llm.corpus import prefer_small_batches
from oddsmith.sources import files
from oddsmith.workspace import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Empty texts and non-toxic duplicates are kept."""
    prefer_small_batches(spark)
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, sf_dir))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-sample documents similar to those labelled good. Drops texts with no words; keeps duplicates."""
    prefer_small_batches(spark)
    return jobs.quality_sample(spark, docs, sf_dir).documents


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping a single row with the smallest id from each near-duplicate cluster."""
    prefer_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Empty texts are kept; duplicates are treated alike."""
    prefer_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document and pack the tokens into sequences. An empty document contributes only the EOS token."""
    prefer_small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to a folder named after its stage.

    Existing outputs in ``out_dir`` are never overwritten; new ones get a numeric suffix. ``finished_stages.json``
    records the output paths of the latest run. With ``resume``, the stages that run completed are reused.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    output_folder = resolve_output_folder(spark, out_dir)
    manifest_path = f"{output_folder}/finished_stages.json"
    stage_paths = (
        files.read_json(spark, manifest_path)
        if resume and files.glob_names(spark, manifest_path)
        else {}
    )
    files.write_json(spark, manifest_path, stage_paths)
    for name, stage in STAGES:
        if name not in stage_paths:
            stage_paths[name] = files.find_unused_path(spark, f"{output_folder}/{name}")
            stage(spark, docs, sf_dir).write.parquet(stage_paths[name])
            files.write_json(spark, manifest_path, stage_paths)
        docs = spark.read.parquet(stage_paths[name])
    return docs
