"""Where jobs write their tables.

Jobs that save a result (a cleaned copy, a validated copy, a forecast table, a
stream's state) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  The same folder backs ``DataFrame.checkpoint``.
Only a local session without that setting gets a fresh temporary folder, so
tests and single-machine use work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for saved tables and checkpoints."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="tablesmith-")
        sc.setCheckpointDir(os.path.join(_LOCAL_DIRS[key], "checkpoints"))
    return _LOCAL_DIRS[key]


def table_path(spark: SparkSession, name: str, *scope: str) -> str:
    """Path of a saved table; ``scope`` (such as the input folder) keeps runs apart."""
    base = work_dir(spark)
    if scope:
        digest = hashlib.sha1("\0".join(scope).encode()).hexdigest()[:12]
        return f"{base}/{name}/{digest}"
    return f"{base}/{name}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any previous version, and read it back.

    Reading back cuts the lineage, so later steps start from the saved files
    and a lost executor recomputes nothing upstream.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (never executor-local)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
