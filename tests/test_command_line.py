"""Tests for the CLI and job scratch directories."""

import pytest

from domigrid.__main__ import main
from domigrid.jobs import find_jobs
from domigrid.runtime import scratch_folder, shared_folder


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())


def test_job_runs_with_typed_options(spark, country, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "UTC"})
    result_path = str(tmp_path / "result")
    main(
        ["simplify_boundaries", country, "--tolerance", "0.5", "--result", result_path]
    )
    assert spark.read.parquet(result_path).agg({"max_error_m": "max"}).first()[0] <= 0.5


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    folders = {scratch_folder(spark) for _ in range(2)}
    assert len(folders) == 2 and all(
        f.startswith(f"{shared_folder(spark)}/") for f in folders
    )
