"""Keep each radio unit's most recent observed site as weekly dumps stream in.

Dumps may arrive in any order and a dump may be split over several batches.
Per serial number the newest week seen counts, with the smallest site and the
latest sighting in that week; a late, older dump never replaces it. The state
is the current-state table itself, partitioned by a hash bucket of the serial.
Each batch is merged with the buckets it touches in a staging folder named by
the batch id, then swapped into the table with dynamic partition overwrite.
Merging the same sightings again changes nothing, so a replayed batch leaves
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import site_key, strip_space
from ledgerlens.plans.storage import exists, read_stored, write_partitions
from ledgerlens.sources import snapshots as S
from ledgerlens.sources.tables import SCHEMAS

BUCKETS = 64
CURRENT = T.StructType([
    T.StructField("serial_no", T.StringType()), T.StructField("week_key", T.IntegerType()),
    T.StructField("dump_file", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("last_seen_at", T.TimestampType()),
])
# The stored current-state table: CURRENT plus its bucket partition column.
STORED = T.StructType([*CURRENT.fields, T.StructField("bucket", T.IntegerType())])


def sightings(units: DataFrame) -> DataFrame:
    """Rows of tagged dumps with normalised serial and site and a sortable week key."""
    tag = S.week_tag("dump_file")
    return (units.where(F.col("serial_no").isNotNull() & tag.isNotNull())
            .select(F.upper(strip_space("serial_no")).alias("serial_no"),
                    (S.dump_year(tag) * 100 + S.dump_week(tag)).cast("int").alias("week_key"),
                    "dump_file", site_key("site").alias("site"), "last_seen_at"))


def latest_per_serial(rows: DataFrame) -> DataFrame:
    """The newest week of each serial, with the smallest site (nulls last) and the latest sighting in that week.

    ``rows`` may hold earlier results of this function beside new sightings.
    """
    back = -F.col("week_key")
    found = rows.groupBy("serial_no").agg(
        F.min(F.struct(back, "dump_file")).alias("dump"), F.min(F.struct(back, F.col("site").isNull(), "site")).alias("at"),
        F.max(F.struct("week_key", "last_seen_at")).alias("seen"))
    return found.select("serial_no", "seen.week_key", "dump.dump_file", "at.site", "seen.last_seen_at")


def _bucket(c: str = "serial_no"):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(BUCKETS)).cast("int")


def _upsert(store_dir: str):
    current = f"{store_dir}/current"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not exists(spark, current):
            write_partitions(latest_per_serial(batch).withColumn("bucket", _bucket()), current, ["bucket"])
            return
        touched = [r.bucket for r in batch.select(_bucket().alias("bucket")).distinct().collect()]  # at most BUCKETS values
        if not touched:
            return
        old = read_stored(spark, current, STORED).where(F.col("bucket").isin(touched)).drop("bucket")
        merged = latest_per_serial(old.unionByName(batch)).withColumn("bucket", _bucket())
        staging = f"{store_dir}/staging"
        write_partitions(merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), staging, ["batch_id"])
        staged = read_stored(spark, staging).where(F.col("batch_id") == batch_id).drop("batch_id")
        write_partitions(staged, current, ["bucket"])

    return upsert


def run(spark: SparkSession, source: str, store_dir: str,
        max_files_per_trigger: int | None = None) -> None:
    """Process every dump file of ``source``, a folder or a path pattern (resuming from the checkpoint), then stop."""
    reader = spark.readStream.schema(SCHEMAS["radio_units"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (sightings(reader.parquet(source)).writeStream
         .foreachBatch(_upsert(store_dir))
         .option("checkpointLocation", f"{store_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored current-state table: one row per serial."""
    return read_stored(spark, f"{store_dir}/current", STORED).select(
        "serial_no", "dump_file", "site", "last_seen_at")
