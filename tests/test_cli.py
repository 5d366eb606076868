"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.catalog import named_queries
from tests import samples


@pytest.fixture
def sales_dir(tmp_path):
    records = [
        samples.SALES_HEADER,
        samples.sales_record(sales=30),
        samples.sales_record(sales=12),
    ]
    return samples.write_csv_files(tmp_path / "sales", {"a.csv": records}, "latin1")


def test_loaded_lines_can_be_queried_with_sql(spark, sales_dir, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "out put"), "--database", "command_line"]
    main(["load-lines", "--input", sales_dir, "--table", "lines", *output_args])
    main(["sql", *output_args, "SELECT sum(sales) AS total FROM lines"])
    assert "|42.0000|" in capsys.readouterr().out


def test_stop_after_omits_incomplete_outputs(spark, sales_dir, tmp_path, capsys):
    files = {"a.csv": [samples.LISTING_HEADER, samples.listing_record()]}
    input_args = [
        "--listings",
        samples.write_csv_files(tmp_path / "in", files),
        "--sales",
        sales_dir,
    ]
    main(
        [
            "run-all",
            *input_args,
            "--output",
            str(tmp_path / "out"),
            "--stop-after",
            "raw_listings",
        ]
    )
    stdout = capsys.readouterr().out
    assert "output_name" in stdout and "cleaned_listings" not in stdout


def test_saves_named_query_result(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "query",
            "top_five_customers",
            "--data",
            sample_dir("sf0.001"),
            "--save",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 5


def test_lists_every_query_with_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == list(named_queries())
