"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. UTC keeps hour and day buckets stable; variant
# duplicate keys follow JSON's usual "last value wins" for repeated names.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Spark would otherwise split one from_json into one parse per field read.
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
}


def build_session(master: str | None = None, app: str = "roadfeed",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.ui.enabled", "false")
    # Reliable checkpoints of iterative jobs are removed once unreferenced.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in SESSION_SETTINGS.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


def parse_once(spark: SparkSession) -> None:
    """Settings the JSON readers rely on, applied to the session in use.

    With Spark's JSON expression optimisation on, reading several fields of
    one decoded value is rewritten into one pruned parse per field; the
    decoders read all fields, so one full parse is far cheaper. A body with
    a repeated name keeps its last value, as JSON readers commonly do,
    instead of failing to parse.
    """
    spark.conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, so that tests and single-machine runs work out of the box.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "written tables and stream checkpoints live there")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadfeed-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of a job under the checkpoint root.

    Each call without ``run`` gets a new, unique folder, so runs never
    overwrite each other's tables. Pass ``run`` to address a known run again
    (for example to resume a stream from its checkpoint).
    """
    run = run or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/roadfeed/{job}/{run}"
