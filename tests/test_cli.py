import pytest

from hearthcast import cli


def test_runs_job_with_cli_options(spark, small_dir, tmp_path):
    path_args = [
        "--data-dir",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--result",
        str(tmp_path / "rows"),
    ]
    cli.main(["homes_fixture_extract", *path_args, "--rows", "7"], spark)
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 14
    extract_df = spark.read.parquet(str(tmp_path / "extract/homes_2022.parquet"))
    assert (
        extract_df.schema
        == spark.read.parquet(f"{small_dir}/homes_2022.parquet").schema
    )


def test_serve_requests_requires_models_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "serve_requests",
                "--data-dir",
                "a",
                "--stream-dir",
                "b",
                "--output-dir",
                "c",
                "--follow",
            ]
        )
    assert "required: --models-dir" in capsys.readouterr().err
