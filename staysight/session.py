"""Session settings the jobs are written for.

On a cluster the session comes from ``spark-submit`` with ``JOB_SETTINGS``:
adaptive execution, skew-join splitting and UTC session time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    cores: int = 8,
    checkpoint_dir: str | None = None,
    app: str = "staysight",
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for development runs and tests.

    ``settings`` adds or overrides session settings (for example the
    warehouse folder). The checkpoint folder is set only when the session has
    none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.staysight.text.partitions", str(cores))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**JOB_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
