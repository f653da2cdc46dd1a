"""Where jobs keep intermediate and warehouse data.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; it is read from the session, never hard-coded.
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="sitepulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


class ScratchTables:
    """Intermediate tables of one run, each in a new folder under the checkpoint root.

    Storing a table cuts its lineage, so a lost executor never makes earlier
    steps run again. ``drop`` removes only folders that this object made.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._root = scratch_folder(spark, name)
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        folder = f"{self._root}/{uuid.uuid4().hex[:12]}"
        frame.write.parquet(folder)
        stored = self._spark.read.schema(frame.schema).parquet(folder)
        self._made[id(stored)] = stored, folder
        return stored

    def drop(self, *frames: DataFrame) -> None:
        """Remove what ``store`` wrote for ``frames``, once nothing reads it any more."""
        for frame in frames:
            _, folder = self._made.pop(id(frame))
            path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
