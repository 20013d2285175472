"""Session construction and the shared output folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Per Spark application, the folder chosen when spark.checkpoint.dir is unset, so every call agrees.
_FALLBACK_FOLDERS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "shelfcast", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect.

    Adaptive execution stays on: it coalesces small shuffle partitions, splits skewed join partitions and turns a
    sort-merge join into a broadcast join only after measuring the smaller side at run time. Without
    ``shuffle_partitions``, a local session uses 8 and a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. When it is unset, the context's checkpoint directory is used
    if one was set. When neither exists, a session on one machine gets a fresh local folder, registered as the
    checkpoint directory; on a cluster that would put each executor's files on its own disk, so it is an error.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not folder:
        app = sc.applicationId
        if app not in _FALLBACK_FOLDERS:
            if not sc.getCheckpointDir() and not re.match(r"local(\[|$)", sc.master):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
            _FALLBACK_FOLDERS[app] = sc.getCheckpointDir() or tempfile.mkdtemp(prefix="shelfcast-")
        folder = _FALLBACK_FOLDERS[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_folder(spark), "shelfcast-output", f"{job}-{uuid.uuid4().hex[:12]}")


class Scratch:
    """Intermediate tables of one run, written to the shared folder so that a lost executor costs no recomputation.

    ``drop`` deletes a table once later steps are written. Whatever is left goes when the application ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_output_dir(spark, job)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._path(self.folder))
        self._files.deleteOnExit(self._path(self.folder))

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet under ``name`` and read back."""
        path = os.path.join(self.folder, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self._files.delete(self._path(os.path.join(self.folder, name)), True)
