"""Session settings the library relies on, and where it may write."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: UTC instants, and duplicate JSON
# object keys resolved "last one wins" instead of nulling the whole document.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

OUTPUT_DIR_CONF = "spark.restshred.outputDir"


def build_session(master: str = "local[*]", app: str = "restshred", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (used by tests and tools)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        # Long sessions run thousands of small jobs; keep only recent job metadata.
        .config("spark.ui.retainedJobs", "200")
        .config("spark.ui.retainedStages", "200")
        .config("spark.ui.retainedTasks", "2000")
        .config("spark.sql.ui.retainedExecutions", "50")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the JSON operators depend on; idempotent."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there. Only when nothing is set (local runs and
    tests) is a fresh private folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="restshred-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs without an explicit target write their tables.

    ``spark.restshred.outputDir`` wins; otherwise a ``restshred-output`` folder next
    to the checkpoint data, which on a cluster is shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = ensure_checkpoint_dir(spark)
    root = os.path.join(base.rstrip("/"), "restshred-output")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED_CONF = "spark.restshred.pyFilesShipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for Arrow/pandas UDF paths).

    The package folder is zipped once per session and added with ``addPyFile``,
    which distributes it to every executor.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="restshred-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "restshred"), "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")


def scratch_folder(spark: SparkSession) -> str:
    """Path of a new folder in the shared checkpoint folder; the caller creates it."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return it re-read, for results that must not be worked out again, such as replies of an API."""
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
