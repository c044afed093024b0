"""Test the command-line entry points."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

PROJECT_ROOT = Path(__file__).parents[1]
SLIDING_ARGS = ["sliding", "--tokens=t", "--embeddings=e", "--output=o"]
TRAINING_ARGS = ["training", "--input=i", "--output=o"]


@pytest.mark.parametrize("setting", ["spark.checkpoint.dir", "spark.sql.warehouse.dir"])
def test_query_runs_in_subprocess_and_cleans_up_temp_files(
    data_dirs, tmp_path, setting
):
    submit_args = f"--conf {setting}={tmp_path}/shared --conf spark.ui.enabled=false pyspark-shell"
    command = [
        sys.executable,
        "-m",
        "windrow.queries",
        "split_loss",
        data_dirs["odd"],
        f"--output={tmp_path}/result",
    ]
    env = {
        **os.environ,
        "PYSPARK_SUBMIT_ARGS": submit_args,
        "SPARK_CONF_DIR": str(tmp_path),
    }
    # Capturing the output also waits for the JVM, which inherits the pipes and exits shortly after Python.
    subprocess.run(
        command, cwd=PROJECT_ROOT, env=env, capture_output=True, check=True, timeout=300
    )
    assert sorted(pq.read_table(tmp_path / "result")["split_name"].to_pylist()) == [
        "train",
        "valid",
    ]
    assert (tmp_path / "shared").is_dir()
    assert not [path for path in (tmp_path / "shared").rglob("*") if path.is_file()]
