"""Session settings the jobs are designed for, and the shared folder jobs write work files to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume at scale. Adaptive execution re-plans joins and partition counts from
# runtime sizes (a join side that turns out small is broadcast, skewed shuffle partitions are
# split); wall-clock times are kept as TIMESTAMP_NTZ, so the session zone only matters for
# rendering and is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Shuffle partitions are sized at run time: set spark.sql.shuffle.partitions high enough for
    # the largest shuffle (input bytes / 128 MiB) and let adaptive execution merge small ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings in RECOMMENDED_CONF on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put every intermediate they keep (lineage cuts, streaming checkpoints, run outputs of
    the packaged entry points) under this folder, so that a lost executor or a restarted driver
    can find them again. When the setting is missing, the jobs use ``_checkpoints`` under the
    session's warehouse folder, the shared location the cluster keeps managed tables in, and
    register it as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder now, so that later steps start from stored rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the checkpoint root and read it back.

    Later steps then read the stored rows (and only the columns they need) instead of
    recomputing what is behind them, and a lost executor costs nothing that was already written.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# For streaming jobs with large state (seen ids, per-key aggregates): keep state in RocksDB on
# local disk of each executor, with changes uploaded to the checkpoint folder.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Settings fixed when the session starts (pass them to the session builder or spark-submit):
# checkpoint files written by per-batch merges are removed once nothing refers to them, so a
# long-running incremental job does not fill the shared folder.
SESSION_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
