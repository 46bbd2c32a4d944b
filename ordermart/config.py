"""Session settings and the shared folders that jobs write to.

Jobs never pick a machine-local folder themselves.  Everything they write goes
under the warehouse folder, which is read from the session:

* ``spark.ordermart.warehouse.dir`` when it is set, otherwise
* ``<spark.checkpoint.dir>/ordermart`` -- the shared folder the cluster names
  for checkpoints, which every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.ordermart.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on.  AQE re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed ones; the session time
# zone is pinned so no result depends on where the driver runs.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ordermart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # Runtime-settable options are applied again in case the session existed.
    for key in ("spark.sql.sources.partitionOverwriteMode", "spark.sql.session.timeZone"):
        spark.conf.set(key, settings[key])
    return spark


def partition_settings(
    input_bytes: int,
    target_bytes: int = 256 * 1024 * 1024,
    scan_bytes: int = 512 * 1024 * 1024,
    max_partitions: int = 100_000,
) -> dict[str, str]:
    """Scan and shuffle sizing for a run over ``input_bytes`` of input.

    Scan splits are ``scan_bytes`` each.  A shuffle starts with enough
    partitions for the whole input at ``target_bytes`` apiece (the sales fact
    is about as large as its inputs), but at most ``max_partitions``: shuffle
    bookkeeping grows with map tasks times reduce partitions, so beyond that
    partitions grow instead and sort-based shuffle spills them.  Adaptive
    execution coalesces partitions toward ``target_bytes`` for smaller stages
    and splits those above ``target_bytes`` and five times the median.
    """
    partitions = min(max_partitions, max(1, -(-int(input_bytes) // int(target_bytes))))
    return {
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_bytes),
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} (or {WAREHOUSE_CONF}) to a folder on shared storage"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for every table the jobs write."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/ordermart"


def source_namespace(source_dir: str) -> str:
    """Stable folder name for the tables derived from one input folder.

    Two input folders never share derived tables, so a build over one data set
    cannot overwrite the warehouse of another.
    """
    normalized = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:10]
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(normalized.rstrip("/"))) or "source"
    return f"{base}-{digest}"
