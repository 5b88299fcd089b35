"""Session-level helpers: shared work folders and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only
    when it is unset (a local session, as in tests) a fresh folder is made
    and set, so later calls in the same session reuse it. A cluster without
    the setting is an error, as its executors share no local folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="panelcast-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and read it back.

    Cuts the lineage so later stages never recompute (or refit) what is
    already stored, and survives the loss of executors holding cached blocks.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was completely written at ``path``; a stopped write doesn't count."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def ship_package(spark: SparkSession) -> None:
    """Make pandas functions of this package importable in Python workers.

    Functions from an installed package are pickled by reference; when the
    package is only on the driver's path, pickle it by value instead.
    """
    from pyspark import cloudpickle

    import panelcast

    try:
        cloudpickle.register_pickle_by_value(panelcast)
    except ValueError:
        pass
