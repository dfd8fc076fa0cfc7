"""The command-line runner writes a job's result."""

import pytest

from vitrine.__main__ import main


def test_cli_runs_a_job(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "measurements")
    main(["models.object_measurements", tiny_dir, out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["unique_id", "object_id"] and written.count() > 0


def test_cli_rejects_unknown_jobs(tiny_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["nowhere.job", tiny_dir, str(tmp_path / "x")])
    with pytest.raises(SystemExit):
        main(["models.no_such_job", tiny_dir, str(tmp_path / "x")])
