import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstrata.plans import other_inputs
from clickstrata.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_equal_start_centroids_send_ties_low(spark, tables):
    from clickstrata.plans.clustering import cluster_points

    lines = read_table(spark, tables, "feature_lines")
    seeds = read_table(spark, tables, "start_centroids")
    rows = seeds.filter(F.col("set_name") == "set_b").orderBy("cluster_id").collect()
    equal = [
        (a["cluster_id"], b["cluster_id"])
        for a in rows for b in rows
        if a["cluster_id"] < b["cluster_id"] and a["centroid"] == b["centroid"]
    ]
    assert equal
    points, _, width = other_inputs.feature_points(lines)
    start = np.array([r["centroid"] for r in rows])
    one_pass = cluster_points(points, width, key="host", init={None: start}, max_iter=1)
    for low, high in equal:
        np.testing.assert_array_equal(one_pass.model.centroids[None][high - 1], start[high - 1])
    result = {r["cluster_id"]: r for r in other_inputs.kmeans_from_seeds(lines, seeds, "set_b").collect()}
    assert len(result) == len(rows)
    assert sum(r["points"] for r in result.values()) == points.count()


def test_start_centroids_of_another_width_fail(spark, tables):
    lines = read_table(spark, tables, "feature_lines")
    seeds = read_table(spark, tables, "start_centroids")
    with pytest.raises(other_inputs.WidthMismatch):
        other_inputs.kmeans_from_seeds(lines, seeds, "set_wide")
