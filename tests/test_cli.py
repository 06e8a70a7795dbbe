"""The command line lists and runs jobs."""

import os
import tempfile

from sensorhouse.__main__ import BY_SHORT_NAME, main
from tests.reference import data_dir


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    out = capsys.readouterr().out
    assert "device_alerts" in out and "quality_by_file" in out


def test_runs_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "busiest")
    assert main(["run", "busiest_devices", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20
    assert len(BY_SHORT_NAME) >= 40
