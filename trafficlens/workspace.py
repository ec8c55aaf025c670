"""Where jobs put what they write: a shared folder every executor can reach.

Jobs that land intermediate tables, archives or stream checkpoints take that
folder from the session's ``spark.checkpoint.dir``. Only a local-mode
session without the setting (a test or a laptop) gets a scratch folder of its
own; on a cluster the setting is required, because a machine-local folder
would be invisible to the other executors and lost with its machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up once if it is unset locally."""
    root = _configured(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    scratch = tempfile.mkdtemp(prefix="trafficlens-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
