from oddsmith.models.knn import NeighbourModel
from oddsmith.operators.neighbours import NeighbourIndex


def test_saved_index_is_compressed_with_zstd_and_round_trips(spark, tmp_path):
    points_df = spark.range(50).selectExpr("id", "array(sin(id), cos(id)) as features")
    model = NeighbourModel(NeighbourIndex.build(points_df, k=3, recall=1))
    model.save(spark, str(tmp_path))
    assert {path.suffixes[-2] for path in (tmp_path / "cells").glob("*.parquet")} == {
        ".zstd"
    }
    assert (
        NeighbourModel.load(spark, str(tmp_path)).index.cells.collect()
        == model.index.cells.collect()
    )
