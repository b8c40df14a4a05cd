"""Where plans store their tables, and how they write them.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach them and they survive the
loss of any machine. Writes replace partitions dynamically (only the
partitions present in the new data are rewritten), which makes every store
idempotent: re-running a step after a failure leaves the same table as one
clean run, and nothing outside the written partitions is touched.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StorageNotConfigured(RuntimeError):
    """Raised when a plan must store a table but no shared folder is configured."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise StorageNotConfigured("set spark.checkpoint.dir to a folder shared by the cluster")
    return d


# Part of every stored table's path; a change to what plans store raises it, so that old rows are not read again.
STORE_VERSION = "v5"


def default_store(spark: SparkSession, name: str, data_dir: str) -> str:
    """A stable folder for one plan's tables over one input folder."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "ledgerlens", STORE_VERSION, name, digest)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                     rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks (a handful of files instead of one per task), while
    adaptive execution still splits a partition value that holds a large
    share of the rows over several tasks. Without ``rebalance``, rows are
    written by the tasks that hold them: right where all go to one partition,
    which would otherwise meet in one task whenever that splitting is off, as
    it is in a stream.
    """
    rows = df.hint("rebalance", *partition_cols) if rebalance else df
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def store(df: DataFrame, path: str, partition_cols: list[str], rebalance: bool = True) -> DataFrame:
    """Write with :func:`write_partitions`, then read back exactly the rows of ``df``.

    Partitions that ``df`` has no rows for keep those of earlier runs. Each
    run's rows carry its key, so such old rows are never returned.
    """
    run = uuid.uuid4().hex
    return store_merged(df.withColumn("_run", F.lit(run)), path, partition_cols, rebalance).where(F.col("_run") == run).select(*df.columns)


def store_merged(df: DataFrame, path: str, partition_cols: list[str], rebalance: bool = True) -> DataFrame:
    """Write with :func:`write_partitions`, then read the whole table back, partitions of earlier runs included.

    Reading back with the written schema keeps partition values such as
    '2526' or '8' as text instead of letting Spark guess numbers.
    """
    write_partitions(df, path, partition_cols, rebalance=rebalance)
    return read_stored(df.sparkSession, path, df.schema).select(*df.columns)


def read_stored(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a readable stored table exists at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_stage(df: DataFrame, path: str, batch_bytes: int = 4 << 20) -> DataFrame:
    """Write one stage of a longer job as Parquet and read it back.

    Python steps of the stage get batches of about ``batch_bytes``, so that long texts do not add up in memory.
    """
    spark = df.sparkSession
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(batch_bytes))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_BYTES, before)
    return spark.read.parquet(path)
