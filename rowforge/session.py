"""Table loading and shared work folders.

Jobs that write tables, checkpoints or stream state put them in a fresh
sub-folder of the cluster's checkpoint folder (``spark.checkpoint.dir``),
which must be on storage that every executor can reach.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  When neither is set, a session with a
    ``local`` master (one machine, so a local folder is shared by all its
    executor threads) gets a new temporary folder; on a cluster this raises,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="rowforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    Used where a plan is read several times or must not be recomputed
    differently after a task is retried; the folder is resolved first, so
    the call works on any session :func:`checkpoint_root` accepts.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
