"""k-nearest-neighbours model that predicts a matchup from the results of similar past matchups."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oddsmith.operators.neighbour_reach import Reach
from oddsmith.operators.neighbours import (
    TARGET_RECALL,
    NeighbourIndex,
    with_ordered_ids,
)
from oddsmith.schemas import MATCHUP_KEY
from oddsmith.sources.files import read_json, write_json

N_NEIGHBOURS = 150


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN index of the training rows. The lowest bit of each id encodes the label, avoiding a join per neighbour."""

    index: NeighbourIndex

    is_row_wise = False

    @classmethod
    def fit(
        cls, train_df: DataFrame, k: int = N_NEIGHBOURS, recall: float = TARGET_RECALL
    ) -> "NeighbourModel":
        """Index the training rows for the target ``recall``. Ties are broken by the lowest game and team ids."""
        points = with_ordered_ids(
            train_df.select(*MATCHUP_KEY, "label", "features"), MATCHUP_KEY
        )
        return cls(
            NeighbourIndex.build(
                points.withColumn("id", expr("2 * id + label")), k, recall
            )
        )

    def predict(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each row's ``key`` and the win rate of its approximate neighbours as ``probability``."""
        return self.index.vote(df, key).toDF(*key, "probability")

    def predict_with_radius(
        self, df: DataFrame, key: Sequence[str], exact: bool = False
    ) -> DataFrame:
        """Return each row's ``key``, neighbour win rate (``probability``) and maximum neighbour distance (``radius``)."""
        summary_exprs = (
            "aggregate(ids, 0L, (wins, id) -> wins + (id & 1)) / size(ids) as probability",
            "element_at(distances, -1) as radius",
        )
        return self.index.search(df, key, exact, summary_exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.index.cells.write.parquet(f"{path}/cells", compression="zstd")
        centroids = self.index.regions.tolist()
        reach = self.index.reach and asdict(self.index.reach)
        write_json(
            spark,
            f"{path}/regions.json",
            {"k": self.index.k, "centres": centroids, "reach": reach},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourModel":
        """Load a model written by :meth:`save`."""
        cells = spark.read.parquet(f"{path}/cells")
        metadata = read_json(spark, f"{path}/regions.json")
        reach = metadata.get("reach") and Reach(**metadata["reach"])
        return cls(
            NeighbourIndex(np.array(metadata["centres"]), cells, metadata["k"], reach)
        )
