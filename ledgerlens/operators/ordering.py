"""Global ordinals and running totals without gathering all rows, or all rows of a key, in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_ordinal(df: DataFrame, order_cols: Sequence[str | Column], out_col: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in the total order of ``order_cols``.

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the row count of all earlier partitions. Only the per-
    partition counts (one row per partition, a bounded table) are broadcast.
    The range-partitioned rows are checkpointed so that counting and numbering
    see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part").orderBy(*order_cols)) - 1)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset")


def running_total(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str | Column,
                  out_col: str = "before") -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``keys`` (0 for the first).

    Rows are range-partitioned on keys and order, so a key with many rows is
    spread over several tasks. Sums are taken within each partition and shifted
    by the key's totals of earlier partitions; that table has one row per key
    and partition. The partitioned rows are checkpointed, so both steps see the
    same partitions.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.col(value) if isinstance(value, str) else value
    ranged = df.withColumn("_value", value).repartitionByRange(n, *keys, *order_cols).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("_part", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_value").over(earlier), F.lit(0)))
    parts = ranged.groupBy(*keys, "_part").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_part").alias("_of_part"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_part") == F.col("_of_part")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return local.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_local")).alias(out_col))
