"""Run each workflow on synthetic tables with custom schemas."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from fitmill.workflows.specifications import run_specification, specified_job
from tests.helpers import assert_ranked, assert_share, frame, read_output

FLATS = {"key": "flat", "measures": ["area", "floor"]}


@pytest.fixture(scope="module")
def flats(tmp_path_factory):
    rng = np.random.default_rng(0)
    path = tmp_path_factory.mktemp("flats") / "flats.csv"
    area = 40 + 50 * (np.arange(600) % 3) + rng.normal(0, 3, 600)
    district = rng.choice(["north", "south"], 600)
    floor = rng.integers(5, size=600)
    df = pd.DataFrame(
        {"Flat": range(600), "area": area, "floor": floor, "district": district}
    )
    df = df.assign(
        rent=10 * area + 200 * (district == "north"),
        sold=np.where(area > 60, "yes", "no"),
    )
    df.assign(area=df.area.astype(str).mask(df.Flat < 10, "?")).to_csv(
        path, sep=";", index=False
    )
    return {"input": {"path": str(path), "separator": ";"}, **FLATS}


def test_classification_from_json_spec(spark, flats, tmp_path, output_dir):
    specification = {
        **flats,
        "workflow": "classify",
        "label": "sold",
        "train_share": 0.6,
        "forest": {"num_trees": 5},
    }
    (tmp_path / "job.json").write_text(json.dumps(specification))
    result = frame(specified_job(spark, str(tmp_path / "job.json"), output_dir))
    assert_share(result.split == "train", 0.6)
    assert result.prediction.eq(result.sold).mean() > 0.98
    assert read_output(output_dir, "row_counts").values[0, :2].tolist() == [600, 590]
    assert (
        json.loads(Path(output_dir, "specification.json").read_text()) == specification
    )


def test_tuned_regression(spark, flats, output_dir):
    grid = [{"strength": 50}, {"strength": 0}]
    specification = {
        **flats,
        "workflow": "regress",
        "label": "rent",
        "categories": ["district"],
        "grid": grid,
    }
    run_specification(spark, specification, output_dir)
    coefficients = (
        read_output(output_dir, "coefficients").set_index("feature").coefficient
    )
    assert read_output(output_dir, "best_setting").strength.tolist() == [0]
    assert [
        coefficients["area"],
        coefficients["district=north"] - coefficients["district=south"],
    ] == pytest.approx([10, 200])


def test_regression_on_principal_components(spark, flats, output_dir):
    run_specification(
        spark,
        {**flats, "workflow": "compare_components", "label": "rent", "k": 1},
        output_dir,
    )
    assert read_output(output_dir, "errors").r2.tolist() == pytest.approx(
        [0.944] * 4, abs=0.02
    )


def test_segmentation(spark, flats, output_dir):
    result = frame(
        run_specification(spark, {**flats, "workflow": "segment", "k": 3}, output_dir)
    )
    assert (
        len(set(zip(result.cluster, result.flat.astype(int) % 3)))
        == result.cluster.nunique()
        == 3
    )
    assert read_output(output_dir, "silhouette").silhouette[0] > 0.9


def test_recommendation_from_headerless_file(spark, tmp_path, output_dir):
    lines = [
        f"x|{reader}|{book}|{1 + book / 5}"
        for reader in range(40)
        for book in range(20)
    ] + ["x|a|1|2", "x|1|1|?"]
    (tmp_path / "marks").write_text("\n".join(lines))
    source = {"path": str(tmp_path / "marks"), "separator": "|", "header": False}
    source["fields"] = ["note", "reader", "book", "mark"]
    base_spec = {
        "workflow": "recommend",
        "input": source,
        "user": "reader",
        "item": "book",
        "value": "mark",
    }
    settings = {
        "k": 2,
        "train_share": 0.9,
        "factorisation": {"rank": 1, "regularisation": 0, "iterations": 6},
    }
    result = frame(run_specification(spark, base_spec | settings, output_dir))
    assert_ranked(result, "reader", "book", pd.Series(2, range(40)))
    assert (
        result.book.eq(20 - result["rank"]).all()
        and read_output(output_dir, "test_errors").rmse[0] < 0.01
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"workflow": "guess"},
        {"label": "price"},
        {"label": "area"},
        {"measures": "area"},
        {"train_share": 1.5},
        {"penalty": {"l1_ratio": 2}},
        {"penalty": {"strength": "high"}},
        {"forest": {}},
        {"input": {"format": "csv"}},
    ],
    ids=str,
)
def test_rejects_invalid_spec_before_writing_output(spark, flats, output_dir, mistake):
    with pytest.raises(ValueError):
        run_specification(
            spark,
            {**flats, "workflow": "regress", "label": "rent"} | mistake,
            output_dir,
        )
    assert not Path(output_dir).exists()
