import pytest

from fitmill import cli
from tests.helpers import read_output


def parse(command_line: str):
    return cli.build_parser().parse_args(command_line.split())


def test_every_job_is_listed_and_has_help(capsys):
    help_text = cli.build_parser().format_help()
    for name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parse(f"{name} --help")
        assert name in help_text and "--input" in capsys.readouterr().out


def test_keyword_parameters_become_typed_flags():
    args = parse(
        "movie_recs_for_listed_users --input a --output b --user-ids 1 2 --model-path c"
    )
    assert (args.user_ids, args.model_path, args.k) == ([1, 2], "c", 5)
    with pytest.raises(SystemExit, match="2"):
        parse("stream_census_scoring --input a --output b")


def test_result_is_written_to_output_dir(spark, tables, output_dir):
    cli.run(spark, parse(f"top_plays --input {tables} --output {output_dir} --k 7"))
    assert sorted(read_output(output_dir, "result")["rank"]) == list(range(1, 8))


def test_reports_are_printed(spark, tables, output_dir, capsys):
    cli.run(spark, parse(f"autos_clean_table --input {tables} --output {output_dir}"))
    assert "n_dropped" in capsys.readouterr().out
