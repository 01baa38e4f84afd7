"""Session helpers: a tuned SparkSession for command-line runs and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings a review-bias run relies on. AQE re-plans joins and coalesces small shuffle
# partitions at run time and splits skewed join partitions (one best-seller can hold a
# tenth of all reviews).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints cut lineage between steps; remove their files once the DataFrames that
    # read them are gone, so long-lived sessions do not accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(app_name: str = "starbias", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only when the session has none (a
    local run or a test) is a fresh folder created and registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="starbias-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the input at ``source``.

    The folder is keyed by a digest of the input path so that reruns on the same input
    replace their own outputs and runs over different inputs never collide.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/starbias/{digest}/{job}"


def materialize(df):
    """Reliably checkpoint ``df`` into the shared checkpoint folder and cut its lineage.

    Used between steps of a chain that reads a result several times (order statistics,
    scalar subqueries), so the upstream plan runs once and survives lost executors.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
