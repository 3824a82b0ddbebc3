"""Session construction and the shared scratch folder.

Jobs that must cut lineage or keep state between runs (surrogate-key
numbering, the materialised warehouse, incremental state tables) write under
the folder the cluster names in ``spark.checkpoint.dir``.  The library never
picks a machine-local folder on its own: a session without that setting is
an error, except in :func:`build_session`, which callers use for local runs
and tests and which takes the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC wall clock for zone-less timestamps,
# AQE for runtime re-planning (partition coalescing, skew-join splitting,
# broadcast promotion after a shuffle) and ANSI mode left on.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "marquee",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the warehouse's settings.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` when given; on a
    cluster pass a shared folder (HDFS, object store), never a local one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Read from ``spark.checkpoint.dir``; falls back to the checkpoint folder
    already set on the SparkContext.  Raises when neither is set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`scratch_root`."""
    return "/".join([scratch_root(spark), "marquee", *parts])
