import numpy as np
import pytest

from fitmill.plans import passengers, passengers_sql
from tests.helpers import frame, reference_silhouettes, squared_distances, read_output

POINT = list(passengers.FEATURES)


@pytest.fixture(scope="module")
def points(duck):
    return frame(duck.sql(f"{passengers_sql.POINTS} ORDER BY passenger_id"))[POINT]


def within_cluster_sum_of_squares(points, clusters) -> float:
    return (
        ((points - points.groupby(np.asarray(clusters)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def test_segmentation_assigns_clusters_and_writes_reports(
    spark, tables, output_dir, points
):
    result = frame(
        passengers.passenger_segmentation(spark, tables, output_dir).orderBy(
            "passenger_id"
        )
    )
    centers = np.stack(read_output(output_dir, "centers").sort_values("cluster").center)
    assert result[POINT].equals(points) and len(centers) == 8
    assert (squared_distances(points, centers).argmin(axis=1) == result.cluster).all()
    assert within_cluster_sum_of_squares(
        points, result.cluster
    ) <= 0.12 * within_cluster_sum_of_squares(points, np.zeros(len(points)))

    silhouette = reference_silhouettes(points, result.cluster).mean()
    assert read_output(output_dir, "silhouette").silhouette[0] == pytest.approx(
        silhouette
    )
    np.testing.assert_allclose(
        read_output(output_dir, "overall_means").iloc[0], [len(points), *points.mean()]
    )
    profiles = read_output(output_dir, "profiles").set_index("cluster").sort_index()
    assert profiles.pop("n_rows").equals(result.groupby("cluster").size())
    np.testing.assert_allclose(profiles, points.groupby(result.cluster).mean())
    assert (
        sorted(read_output(output_dir, "members").passenger_id)
        == result.passenger_id[result.cluster == 1].tolist()
    )


def test_segment_centers_report_cluster_sizes_and_costs(spark, tables, points):
    result = frame(
        passengers.passenger_segment_centers(spark, tables).orderBy("cluster")
    )
    distances = squared_distances(points, np.stack(result.center))
    assignments = distances.argmin(axis=1)
    assert (
        result.cluster.tolist() == list(range(8))
        and result.n_rows.tolist() == np.bincount(assignments).tolist()
    )
    np.testing.assert_allclose(
        result.cost, np.bincount(assignments, distances.min(axis=1))
    )
    assert within_cluster_sum_of_squares(points, assignments) > 0.95 * result.cost.sum()


def test_segment_count_sweep_reports_cost_and_silhouette(spark, tables, points):
    result = frame(passengers.passenger_segment_count_sweep(spark, tables).orderBy("k"))
    assert result.k.tolist() == result.centers.map(len).tolist() == list(range(2, 11))
    for row in result.itertuples():
        distances = squared_distances(points, np.stack(row.centers))
        assignments = distances.argmin(axis=1)
        assert row.cost == pytest.approx(distances.min(axis=1).sum())
        assert row.silhouette == pytest.approx(
            reference_silhouettes(points, assignments).mean()
        )
        assert within_cluster_sum_of_squares(points, assignments) > 0.95 * row.cost
    assert result.cost.iloc[-1] < result.cost.iloc[0] / 2
