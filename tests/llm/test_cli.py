from musterroll.llm.__main__ import main
from musterroll.sources.warehouse import Warehouse


def test_cli_runs_job_and_persists_index(spark, small_dir, output_dir, tmp_path):
    index_dir = tmp_path / "index"
    main(
        [
            "exact_copies",
            "--input",
            small_dir,
            "--output",
            output_dir,
            "--index-dir",
            str(index_dir),
            "--show",
            "0",
        ]
    )
    kept_count = (
        Warehouse(spark, output_dir).read("exact_copies").filter("kept").count()
    )
    assert spark.read.parquet(f"{index_dir}/*").count() == kept_count > 0
