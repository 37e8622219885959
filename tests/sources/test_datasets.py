import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fitmill.frames import create_small_df
from fitmill.sources import catalog
from fitmill.sources.outputs import Outputs
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "dataset, form, unwritable, substitute, keeps_empty_text",
    [
        (catalog.AUTOS, None, "", "", True),
        (catalog.CENSUS, None, "", "", True),
        (catalog.PASSENGERS, None, "", "", True),
        (catalog.PASSENGERS, "csv", "\r\n", "?", True),
        (catalog.MOVIES, None, "", "", True),
        (catalog.REC_REQUESTS, "csv", "\r\n", "?", True),
        (catalog.RIDE_DAYS, "numbered.csv", "\r\n", "?", True),
        (catalog.RATINGS, "csv", "\r\n", "?", True),
        (catalog.RATINGS, "dat", ":\r\n", "?", False),
        (catalog.WINE_LINES, "numbered.csv", "\r\n", "?", True),
        (catalog.WINE_SPARSE_LINES, "numbered.libsvm", "\r\n", "?", True),
        (catalog.PLAYS, "tsv", "\t\r\n", " ", False),
        (catalog.ARTISTS, "tsv", "\t\r\n", " ", False),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_export_round_trip_changes_only_unsupported_values(
    spark, tables, output_dir, dataset, form, unwritable, substitute, keeps_empty_text
):
    def to_expected_value(value):
        if not isinstance(value, str):
            return value
        return (
            value.translate(dict.fromkeys(map(ord, unwritable), substitute))
            if value or keeps_empty_text
            else None
        )

    # Drop all-null rows for TSV, where they are written as blank lines.
    source_df = (
        dataset.read(spark, tables).dropna(how="all")
        if form == "tsv"
        else dataset.read(spark, tables)
    )
    dataset.export(source_df.repartition(3), output_dir, form)
    loaded_df = dataset.read(spark, output_dir)
    assert loaded_df.dtypes == source_df.dtypes
    assert_same_rows(
        loaded_df.collect(),
        [tuple(map(to_expected_value, row)) for row in source_df.collect()],
    )


@pytest.mark.parametrize(
    "dataset, form, more_characters",
    [
        (catalog.MOVIES, "multiline.csv", ":\t\r\n"),
        (catalog.CENSUS, "numbered.multiline.csv", ":\t\r\n"),
        (catalog.RATINGS, "csv", ":\t"),
        (catalog.RATINGS, "dat", "\t"),
        (catalog.ARTISTS, "tsv", ":"),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_export_round_trip_preserves_special_characters(
    spark, output_dir, dataset, form, more_characters
):
    # The strings are synthetic fuzz data and intentionally meaningless.
    rng, characters = random.Random(0), '"",, \\\'#a\0\U0001f600' + more_characters

    def generate_value(dtype, row_index):
        return (
            "".join(rng.choices(characters, k=rng.choice([1, 2, 3, 5, 130])))
            if dtype == "string"
            else row_index
        )

    rows = [
        tuple(generate_value(dtype, row_index) for dtype in dataset.columns.values())
        for row_index in range(5000)
    ]
    dataset.export(
        create_small_df(spark, rows, dataset.schema.toDDL()), output_dir, form
    )
    assert sorted(dataset.read(spark, output_dir).collect()) == rows


def test_plain_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "200")
    configure("spark.sql.files.openCostInBytes", "0")
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 301)]
    input_dir = tmp_path / "wine_lines.csv"
    input_dir.mkdir()
    for name, file_lines in {
        "a": lines[:3],
        "b": lines[3:250],
        "c": lines[250:],
    }.items():
        (input_dir / name).write_text("\n".join(file_lines) + "\n")
    assert sorted(catalog.WINE_LINES.read(spark, str(tmp_path)).collect()) == list(
        enumerate(lines, start=1)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_headerless_csv_maps_columns_by_position_and_adds_line_numbers(
    spark, tmp_path, line_end
):
    # These census records are synthetic.
    records = [
        f"{age}, Company, 1, School, 9, Single, Office, Head, A, F, 0, 0, 40, Here, low"
        for age in (30, 41)
    ]
    (tmp_path / "census.csv").write_bytes((line_end.join(records) + line_end).encode())
    census_df = catalog.CENSUS.read(spark, str(tmp_path)).select(
        "line_no", "age", "label"
    )
    assert sorted(census_df.collect()) == [(1, "30", " low"), (2, "41", " low")]


def test_movies_export_quotes_and_escapes_csv_fields(spark, output_dir):
    movies = [(1, 'A "B", C', None), (2, " #\\ ", "x\ny")]
    movies_df = create_small_df(
        spark, movies, "movie_id bigint, title string, genres string"
    )
    catalog.MOVIES.export(movies_df.coalesce(1), output_dir)
    (csv_path,) = Path(output_dir, "movies.multiline.csv").glob("*.csv")
    assert (
        csv_path.read_text()
        == 'movieId,title,genres\n1,"A ""B"", C",\n2, #\\ ,"x\ny"\n'
    )


def test_malformed_id_becomes_null_without_affecting_other_fields(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("x::2::3.5::9\n1::2\n")
    assert_same_rows(
        catalog.RATINGS.read(spark, str(tmp_path)).collect(),
        [(None, 2, "3.5", 9), (1, 2, None, None)],
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    lines = [
        "Fare,PassengerId,Survived,Pclass,Deck,Sex,Age,Embarked",
        '7.5,4,0,3,"A, aft",m,22,V',
    ]
    (tmp_path / "passengers.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert catalog.PASSENGERS.read(spark, str(tmp_path)).collect() == [
        (4, "0", "3", None, "m", "22", "7.5", None, "V")
    ]


def test_rejects_header_missing_required_column(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movieId,genres\n1,Drama\n")
    with pytest.raises(ValueError, match="lacks title"):
        catalog.MOVIES.read(spark, str(tmp_path))


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    input_dir = tmp_path / "movies.csv"
    input_dir.mkdir()
    (input_dir / "a").write_text("movieId,title,genres\n1,A,Drama\n")
    (input_dir / "b").write_text("movieId,genres,title\n2,Drama,B\n")
    with pytest.raises(Exception, match="header does not conform"):
        catalog.MOVIES.read(spark, str(tmp_path)).collect()


def test_missing_dataset_error_lists_supported_formats(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError,
        match="autos.parquet, autos.numbered.csv, .*multiline.csv, autos.csv",
    ):
        catalog.AUTOS.read(spark, str(tmp_path))


def test_outputs_are_never_overwritten(spark, output_dir):
    original_df = Outputs(spark, output_dir).write("table", spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        Outputs(spark, output_dir).write("table", spark.range(5))
    assert original_df.count() == 3
