"""The work folder of a session that names none."""

import os
import subprocess
import sys

JOB = """
from winback.session import build_session, reliable_checkpoint, work_dir

spark = build_session("local[1]", shuffle_partitions=1)
assert reliable_checkpoint(spark.range(3)).count() == 3
path = work_dir(spark, "job")
spark.range(4).write.parquet(path + "/numbers")
assert spark.read.parquet(path + "/numbers").count() == 4
assert work_dir(spark, "job").rsplit("/", 1)[0] == path.rsplit("/", 1)[0]
"""


def test_local_sessions_without_a_checkpoint_folder_get_one(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path), "PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", JOB], env=env, capture_output=True, text=True, timeout=120, check=False)
    assert run.returncode == 0, run.stderr[-2000:]
