"""Session helpers: building a session, shipping this package to Python
workers, and finding the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "transitlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session tuned for this library: AQE on, UTC session zone, UI off.

    On a cluster the master and partition count come from spark-submit; this
    helper is for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # A decoded snapshot is one Arrow record; keep batches small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``transitlake`` importable on every Python worker.

    On a cluster the package would normally travel with ``--py-files``; this
    zips the installed package once per SparkContext and adds it with
    ``addPyFile`` so executors can import the decoder and helpers.
    """
    sc = spark.sparkContext
    if getattr(sc, "_has_transitlake", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="transitlake-pyfiles-")
    zpath = os.path.join(out_dir, "transitlake.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zpath)
    sc._has_transitlake = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it.  The setting belongs
    to the cluster; this raises if it is unset so that a job never falls back
    to a machine-local folder silently.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs: below ``spark.checkpoint.dir``.

    When the setting is unset and the session runs in local mode (tests,
    laptops), a fresh local folder is set as the checkpoint folder.  On a
    cluster an unset setting is an error, never a machine-local fallback.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="transitlake-"))


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job."""
    import uuid

    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` and reads it back.

    Spark removes the shuffle files of the write as soon as it ends.  By default they
    stay until the JVM happens to collect garbage, so a job of many steps would hold
    those of all its steps on disk at once.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` where none is set.

    Only tests and local runs should reach the fallback.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)
