"""The shared output folder works whether or not the session names spark.checkpoint.dir."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from shelfcast.session import new_output_dir, shared_folder
folder = shared_folder(spark)
assert folder and shared_folder(spark) == folder
path = new_output_dir(spark, "probe")
spark.range(3).write.parquet(path)
print("rows", spark.read.parquet(path).count())
"""


def test_shared_folder_without_checkpoint_setting():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    empty_conf = tempfile.mkdtemp(prefix="conf-", dir="/tmp")
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf)
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo)], env=env, capture_output=True, text=True,
                          timeout=300)
    assert "rows 3" in done.stdout, done.stderr[-2000:]
