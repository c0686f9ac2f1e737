"""Where jobs write their tables, stream checkpoints and hand-off files.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder, which
is then also set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new temp folder on local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="balancete-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


_made: set[str] = set()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    folder = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return folder


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Removes the intermediate tables in a folder that :func:`new_run_folder` named in this process."""
    if folder not in _made:
        raise ValueError(f"{folder} is no folder of this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _made.remove(folder)
