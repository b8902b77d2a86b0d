"""Tests for the corpus jobs CLI, run in-process with the shared test SparkSession."""

import pytest

from tablecheck.llm import jobs
from tablecheck.llm.cli import JOBS, main
from tests.helpers import tuples


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    lines = capsys.readouterr().out.partition("jobs:\n")[2].splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_writes_full_result_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    argv = ["nearest_embeddings", "--data", small_dir, "--out", f"{tmp_path}/nearest"]
    assert main(argv) == 0
    with pytest.raises(SystemExit, match="exists already"):
        main(argv)
    assert tuples(spark.read.parquet(argv[-1])) == tuples(
        jobs.nearest_embeddings(spark, small_dir)
    )
