"""Spark session settings and the shared working folder for jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, ANSI casts (decimals become plain
# text, never 1E-8), adaptive execution (runtime coalescing, skew-join splitting and
# broadcast decisions from real sizes) and Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tickforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or land intermediate
    tables write below it, so the files survive the loss of any executor.
    A session in local mode (one machine) without the setting gets a new
    folder below its warehouse; a cluster session without it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running jobs "
                "that need a working folder")
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tickforge-work-{uuid.uuid4().hex}"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tickforge/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back; ``options`` are those of the Parquet writer.

    Cuts the lineage with files that every executor reaches, so a lost
    executor costs only its running tasks.
    """
    path = run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
