"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects.  Dates in the warehouse are UTC calendar days,
# and adaptive execution re-plans joins (broadcast only when the runtime size
# of a side is under the threshold) and splits skewed shuffle partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams merge session windows within each partition before shuffling.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(master: str | None = None, app_name: str = "stockyard",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Checkpoint files of frozen intermediate results are removed once the
    # session no longer references them.
    startup = {"spark.ui.enabled": "false",
               "spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    for key, value in {**JOB_CONF, **startup, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings a job needs to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs that cut lineage or keep streaming state need it set.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if found and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the whole cluster shares.")
        # On a single machine any folder will do.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = warehouse.rstrip("/") + "/_stockyard_checkpoints"
        spark.conf.set("spark.checkpoint.dir", found)
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")
