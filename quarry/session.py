"""Session helpers: shared work folders, lineage cuts and per-run output namespaces.

Everything a job writes (tables, text part files, stream checkpoints) goes under one shared
folder so that it survives the loss of any executor: the folder the cluster names in
``spark.checkpoint.dir``, or, when that is unset, the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` if set, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared home and return it.

    The cluster's own ``spark.checkpoint.dir`` is used as is; only when it is unset is a folder
    under the warehouse chosen.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server side owns the checkpoint folder
        return shared_root(spark)
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and return it with a short lineage.

    Partitions and their row order are kept, which is what positional numbering relies on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/quarry_runs/{job}-{uuid.uuid4().hex[:12]}"


def run_namespace(spark: SparkSession, job: str, create: bool = True) -> tuple[str, str]:
    """A fresh catalog namespace for one run of ``job`` and its folder; created unless told not."""
    folder = run_folder(spark, job)
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    if create:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{folder}'")
    return name, folder
