"""Session settings and shared storage locations.

Jobs that write intermediate tables or cut lineage put them under the
folder named by ``spark.checkpoint.dir``: on a cluster this is a shared
file system that survives the loss of an executor.  Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the marts at any scale: adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed
# partitions; timestamps are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "subscription-mart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already set on the context or named by
    ``spark.checkpoint.dir``.  A local session with neither gets a fresh
    temporary folder; a cluster session with neither is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="subscription-mart-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's tables."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/subscription-mart/{name}-{uuid.uuid4().hex[:12]}"


def published_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """The fixed folder of a published table, the same on every run over ``data_dir``.

    Tables lie under ``spark.subscription_mart.tables``, or else under the
    folder that ``spark.checkpoint.dir`` names; each data folder has its own.
    """
    root = (spark.conf.get("spark.subscription_mart.tables", None)
            or f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_dir(spark)).rstrip('/')}/subscription-mart/tables")
    folder = data_dir.rstrip("/")
    return f"{root.rstrip('/')}/{folder.rpartition('/')[2]}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}/{table}"
