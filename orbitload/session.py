"""Session settings for ingestion jobs and the shared folder for lineage cuts."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for naive timestamps, AQE for
# runtime re-planning (partition coalescing and skewed-join splitting), and
# RocksDB for streaming state, which grows with the number of landed answers.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "orbitload", metastore: str | None = None,
                  **conf: str) -> SparkSession:
    """A session with :data:`JOB_CONF` applied; extra settings override it.

    With ``metastore`` the session keeps its table catalog in a persistent
    Hive metastore (an embedded one in that folder, unless the platform
    configures its own), so managed tables are found again by later runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport().config(
            "spark.hadoop.javax.jdo.option.ConnectionURL",
            f"jdbc:derby:;databaseName={metastore.rstrip('/')}/metastore_db;create=true",
        )
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system; a job refuses to
    run without it rather than write to one machine's disk. Only a local
    session without the setting (as in tests) gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # A Spark Connect client has no SparkContext; the setting must be given.
        if not root:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return root
    root = root or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="orbitload-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root
