"""Where jobs keep state and output between runs.

Jobs that write (streams, batch files, snapshots) put their folders under
the session's ``spark.checkpoint.dir``, which on a cluster names a shared
file system every executor can reach. Only a local session without that
setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new temporary one only for local sessions."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="trigon-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df, path: str):
    """``df`` written as the new table ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df):
    """Writes ``df`` to the checkpoint folder and returns a DataFrame reading it back.

    Used for bounded intermediate tables (samples) that later plans read
    several times: it cuts their lineage, so a lost executor re-reads the
    checkpoint instead of recomputing the sample.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
