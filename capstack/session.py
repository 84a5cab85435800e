"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every capstack job relies on. Timestamps are compared in UTC and
# adaptive execution is left on so joins against small metadata tables become
# broadcast joins only after their real size has been measured.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Local runs hold executors inside the driver JVM, so its heap is the memory.
LOCAL_DRIVER_MEMORY = "12g"


def build_session(master: str = "local[8]", app_name: str = "capstack",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with capstack's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        settings["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder: the one the cluster names in
    spark.checkpoint.dir, or one already set on the SparkContext."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.getCheckpointDir()
    if current.isPresent():
        return current.get()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate that later stages read more than once.

    With a shared checkpoint folder configured the rows are written there, so
    a lost executor never forces the whole upstream plan to be recomputed.
    Without one the rows are persisted in memory and on local disk, which is
    still correct after executor loss because Spark recomputes lost blocks.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
