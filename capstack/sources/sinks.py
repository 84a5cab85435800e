"""Writing result tables and JSON documents."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstack.session import checkpoint_dir


#: Timestamps in JSON keep their microseconds; other formats ignore this.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def result_folder(spark: SparkSession, output: str | None, job: str, source: str) -> str:
    """Where a job stores its results: ``output``, or else a folder of its own beside
    the checkpoints, which all executors share. It is the same in every run of the
    job over the data folder ``source``, so that a run replaces what the last one stored."""
    if output:
        return output.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise ValueError(f"{job} stores its results: give an output folder or set spark.checkpoint.dir")
    return f"{shared.rstrip('/')}/{job}-{blake2b(source.rstrip('/').encode(), digest_size=8).hexdigest()}"


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite); partitions of
    keys absent from this batch keep their stored files."""
    # Rows of a key are brought together first, so tasks do not each write a small file for it.
    # Creating a file takes far longer than filling it, so the number of tasks does not depend on
    # bytes. By the keys themselves, rows that are already together would stay in fewer tasks.
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    (df.repartition(tasks, F.xxhash64(*partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**EXACT_TIMES)
     .partitionBy(*partition_by)
     .format(fmt)
     .save(path))
