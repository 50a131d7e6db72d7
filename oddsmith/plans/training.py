"""Jobs that build and profile the training sets."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from oddsmith.functions.numbers import feature_array
from oddsmith.functions.vectors import map_vectors
from oddsmith.operators import kernels
from oddsmith.operators.cleaning import CURRENT_SEASON
from oddsmith.operators.scaling import (
    Scaler,
    degree_two_names,
    degree_two_terms,
    scaling_profile,
)
from oddsmith.operators.splitting import SEED, TEST_SHARE, Split, split_exact_size
from oddsmith.operators.training_sets import (
    SCORED_KEY,
    TrainingSet,
    build_matchup_examples,
)
from oddsmith.plans.features import latest_form, pregame_features
from oddsmith.schemas import FORM_FEATURES, MATCHUP_KEY, MODEL_FEATURES
from oddsmith.sources.files import write_json
from oddsmith.sources.tables import read_table
from oddsmith.workspace import (
    materialize,
    materialize_and_release,
    resolve_output_folder,
    create_small_df,
)


def training_set(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> TrainingSet:
    """Build standardized matchup examples from the full game log. By default about 20% of games are held out."""
    examples = build_matchup_examples(read_table(spark, data_dir, "game_log"))
    return TrainingSet.standardise(materialize_and_release(split.apply(examples)))


def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Build the training data for the win models: each matchup's label and 49 standardized features.

    The scaler is fitted on the train split only. Writes ``training_set``, partitioned by split, and saves
    the feature names, means and scales to ``scaler.json``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    dataset = training_set(spark, data_dir, split)
    write_json(spark, f"{out_dir}/scaler.json", asdict(dataset.scaler))
    return _write_train_test_sets(
        dataset.rows.select(*SCORED_KEY, "features"), f"{out_dir}/training_set"
    )


def spread_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Build the training data for a spread model: the 49 scaled features and their 1,225 degree-2 terms.

    The label is the team's point margin. Writes ``spread_training_set``, partitioned by split, and saves the term
    names and scaler to ``spread_terms.json``. Every term is stored, at about 6 kB per row when split by game.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    dataset = training_set(spark, data_dir, split)
    if split.unit == "game":
        dataset = dataset.with_shared_moments()
    serving_metadata = {
        **asdict(dataset.scaler),
        "terms": degree_two_names(MODEL_FEATURES),
    }
    write_json(spark, f"{out_dir}/spread_terms.json", serving_metadata)
    terms = map_vectors(degree_two_terms, "features", "array<double>").alias("terms")
    return _write_train_test_sets(
        dataset.rows.select(*MATCHUP_KEY, "split", "spread", terms),
        f"{out_dir}/spread_training_set",
    )


def train_test_split(
    spark: SparkSession, data_dir: str, test_size: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out an exact number of matchup rows. ``test_size`` is a fraction if below 1, otherwise a row count.

    The split is deterministic for a given ``seed`` on any cluster.
    """
    examples = materialize(
        build_matchup_examples(read_table(spark, data_dir, "game_log")).select(
            *MATCHUP_KEY, "label"
        )
    )
    return split_exact_size(examples, MATCHUP_KEY, test_size, seed)


def feature_scaler(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Return each feature's train mean and scale, plus its test mean and standard deviation after scaling.

    A test mean far from 0 or a standard deviation far from 1 indicates distribution shift between the splits.
    """
    profile = scaling_profile(
        split.apply(build_matchup_examples(read_table(spark, data_dir, "game_log")))
    )
    feature_name_expr = (
        f"array({', '.join(map(repr, MODEL_FEATURES))})[feature_pos] as feature"
    )
    return profile.selectExpr(
        "feature_pos", feature_name_expr, "mean", "scale", "test_mean", "test_std"
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pre-game feature's min, max, p05, p50 and p95 by season, to check for drift before pooling.

    Quantiles are approximated with mergeable sketches, with a rank error of about 0.1% of a season's rows.
    """
    summary_exprs = (
        f"named_struct('feature', '{name}', 'low', double(min({name})), 'high', double(max({name})),"
        f" 'cuts', percentile_approx(double({name}), array(0.05, 0.5, 0.95), 1000))"
        for name in FORM_FEATURES
    )
    return (
        pregame_features(spark, data_dir)
        .groupBy("season")
        .agg(
            F.count("*").alias("n_rows"),
            expr(f"array({', '.join(summary_exprs)}) as summaries"),
        )
        .selectExpr("season", "n_rows", "inline(summaries)")
        .selectExpr(
            "season",
            "feature",
            "n_rows",
            "low as min_value",
            "high as max_value",
            "cuts[0] as p05",
            "cuts[1] as p50",
            "cuts[2] as p95",
        )
    )


def rbf_kernel_join(
    spark: SparkSession, data_dir: str, width: float = len(MODEL_FEATURES)
) -> DataFrame:
    """Compute the RBF kernel similarity (0 to 1) between each scaled matchup and each user-supplied anchor.

    The kernel is ``exp(-squared distance / width)``. Anchors that aren't vectors of 49 finite values are skipped.
    """
    anchors = kernels.filter_valid_vectors(
        read_table(spark, data_dir, "kernel_anchors"), len(MODEL_FEATURES)
    )
    return kernels.kernel_matrix(
        training_set(spark, data_dir).rows, MATCHUP_KEY, anchors, width
    )


def similar_teams(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, count: int = 5
) -> DataFrame:
    """Return each team's ``count`` nearest neighbors by current form, with their RBF kernel similarity."""
    form = latest_form(spark, data_dir, season)
    teams = materialize(
        form.selectExpr(
            "team_abbreviation",
            "'train' as split",
            f"{feature_array(FORM_FEATURES)} as features",
        )
    )
    scaler = Scaler.fit(teams, FORM_FEATURES)
    if scaler is None:
        return create_small_df(
            spark,
            [],
            "team_abbreviation string, rank int, other_abbreviation string, kernel double",
        )
    return kernels.top_k_similar(
        scaler.apply(teams),
        "team_abbreviation",
        "other_abbreviation",
        count,
        len(FORM_FEATURES),
    )


def _write_train_test_sets(rows: DataFrame, path: str) -> DataFrame:
    """Write the train and test partitions separately to avoid the sort that ``partitionBy`` requires."""
    for split in ("train", "test"):
        # Standardized values rarely repeat, so dictionary encoding would only slow down the write.
        writer = (
            rows.filter(col("split") == split)
            .drop("split")
            .write.option("parquet.enable.dictionary", False)
        )
        writer.mode("overwrite").parquet(f"{path}/split={split}", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
