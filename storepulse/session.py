"""Session construction and output-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.storepulse.outputDir"


def build_session(app_name: str = "storepulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the analytics in this package.

    Sale times are wall-clock values without a zone, so the session time zone is
    pinned to UTC: parsing and calendar functions then never shift them.
    Adaptive execution stays on so shuffle partition counts, broadcast
    conversions and skewed joins are re-planned from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write (stores, quarantine, stream state).

    Uses ``spark.storepulse.outputDir`` when set, else a folder under the
    session's checkpoint directory, which on a cluster is shared storage.  Only
    a local-mode session without either setting falls back to a fresh folder on
    the local disk.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/storepulse-output"
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="storepulse-")
        spark.conf.set(OUTPUT_DIR_CONF, root)
        return root
    raise RuntimeError(
        "No shared output folder: set spark.checkpoint.dir or "
        f"{OUTPUT_DIR_CONF} to a folder every executor can reach")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder path under :func:`output_root` for one run."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, with a single write job
    (an eager ``checkpoint()`` runs its plan once to count and again to
    write).  The folder lies in shared storage on a cluster, so the data
    survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only when none is configured.

    Spark places checkpoints in a fresh sub-folder of the folder it is given,
    so an existing setting is returned as it is and never set again.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or fresh_dir(spark, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()
