"""Session-level helpers: the shared scratch folder, lineage cuts and shipping this package."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs write lineage cuts and scratch tables below it. On a cluster the
    setting must name a shared folder; only a local-mode session that names
    none gets a fresh folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # In local mode every executor thread shares this machine's disk, so a
        # fresh local folder is a shared folder; it is named once per session.
        import tempfile

        base = tempfile.mkdtemp(prefix="tillroll-run-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a plan must be read twice with identical contents (for example
    to number rows from per-partition counts). A reliable checkpoint survives
    the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    For large tables: takes a fraction of a checkpoint's room, readers load only the
    columns they use, and Spark knows its size, so that a small table is sent to all workers.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of grouped pandas functions.

    When the package is installed on every executor, or passed with
    ``--py-files``, Python workers already import it and this only adds the
    same code again. Otherwise the package folder is zipped once per
    application on the driver and handed to ``SparkContext.addPyFile``, which
    copies it to every executor.
    """
    import os
    import tempfile
    import zipfile

    import tillroll

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(tillroll.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tillroll-lib-"), "tillroll.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
