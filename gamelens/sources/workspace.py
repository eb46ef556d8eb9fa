"""The shared folder where jobs keep checkpoints, outputs and positions.

On a cluster this is the folder the session names in ``spark.checkpoint.dir``
(a distributed file system path), so that streaming checkpoints and written
tables survive the loss of any executor. Only when the session names none -
a local session, as in tests - is a fresh local folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Whether the driver is the only machine."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder if unset.

    The same folder backs ``DataFrame.checkpoint``, so it is also registered
    as the context's checkpoint folder when only the setting names it. A cluster
    session that names no folder is an error: executors share no local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.getCheckpointDir() and not is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root or tempfile.mkdtemp(prefix="gamelens-"))
    return (root or spark.sparkContext.getCheckpointDir()).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob ``pattern`` whose write finished, in order of their names.

    Spark marks a finished write with a file of its own, so one entry per written
    folder is listed, however many data files it holds.
    """
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(status.getPath().getParent().toString() for status in found)
