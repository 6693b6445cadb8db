"""CLI tests, run in-process with the shared test SparkSession."""

from datetime import date
from pathlib import Path

import pytest

from musterroll.catalog import JOBS
from musterroll.cli import build_parser, main
from musterroll.operators.settings import RuleSettings
from musterroll.sources.csv_files import read_csv
from musterroll.sources.extract import MissingInputError
from musterroll.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_options_are_parsed_as_job_parameter_types():
    parse_args = build_parser().parse_args
    args = parse_args(
        "dq_review_history --input in --as-of 2024-02-29 --months 3 --missing-only".split()
    )
    assert (args.as_of, args.months, args.missing_only) == (date(2024, 2, 29), 3, True)
    args = parse_args(
        [
            "email_validation",
            "--input",
            "in",
            "--domain-aliases",
            '{"old.example": "new.example"}',
        ]
    )
    assert args.domain_aliases == {"old.example": "new.example"}
    args = parse_args(
        ["dq_master_run", "--input", "in", "--settings", '{"working_age": 18}']
    )
    assert args.settings == RuleSettings(working_age=18)


def test_lists_superseded_directories(spark, output_dir, capsys):
    for _ in range(2):
        Warehouse(spark, output_dir).replace("table", spark.range(1))
    main(["list_superseded", "--output", output_dir])
    (path,) = capsys.readouterr().out.splitlines()
    assert (
        path.startswith(f"{output_dir}/_superseded/table/")
        and spark.read.parquet(path).count() == 1
    )


def test_report_is_printed_published_and_exported(
    spark, small_dir, output_dir, tmp_path, capsys
):
    band_args = ["--edges", "[0]", "--labels", '["Paid"]']
    main(
        [
            "salary_band_counts",
            "--input",
            small_dir,
            "--output",
            output_dir,
            "--csv",
            str(tmp_path / "csv"),
            *band_args,
        ]
    )
    published_df = Warehouse(spark, output_dir).read("salary_band_counts")
    assert "Paid" in capsys.readouterr().out
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path / "csv"), published_df.schema))
        == collect_sorted_rows(published_df)
        != []
    )


def test_job_errors_propagate(tmp_path):
    with pytest.raises(MissingInputError):
        main(["dq_master_run", "--input", str(tmp_path)])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
