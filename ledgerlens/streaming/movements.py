"""Record movement requests continuously as they arrive.

Deliveries stream in from a landing folder. A request id is recorded once,
from its earliest delivery in the first batch that holds it: each batch leaves
out the ids that earlier batches stored, so a retry arriving later, however
late, adds nothing. Each micro-batch's verdicts and lines are written by
``foreachBatch`` into partitions named by the batch id, so a batch replayed
after a restart replaces its own output and never duplicates it; the
checkpoint keeps the offsets across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import movements as M
from ledgerlens.plans.storage import exists, read_stored, write_partitions
from ledgerlens.sources.tables import SCHEMAS

REQUEST_SCHEMA = SCHEMAS["movement_requests"]


def new_requests(deliveries: DataFrame, recorded_ids: DataFrame) -> DataFrame:
    """The earliest delivery of every request id that is not among ``recorded_ids``."""
    known = recorded_ids.select(F.col("request_id").alias("known_id"))
    return M.first_deliveries(deliveries.join(known, F.col("request_id").eqNullSafe(F.col("known_id")), "left_anti"))


def _write_batch(store_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        earlier = spark.createDataFrame([], "request_id string")
        if exists(spark, f"{store_dir}/requests"):
            # A replayed batch finds its own ids too; they are not from an earlier one.
            earlier = read_stored(spark, f"{store_dir}/requests").where(F.col("batch_id") < batch_id).select("request_id")
        scan = M.movement_verdicts(new_requests(batch, earlier)).persist()
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        tables = {
            "requests": scan.select("request_id", "received_at", "sent_at", "item_count", "rejected_reason", tag),
            "install_lines": M.install_lines(scan).select(*M.INSTALL_LINE_COLUMNS, tag),
            "removal_lines": M.removal_lines(scan).select(*M.REMOVAL_LINE_COLUMNS, tag),
            "rejected": scan.where(F.col("rejected_reason").isNotNull()).select(
                "request_id", "received_at", "body", "rejected_reason", tag)}
        for name, rows in tables.items():
            write_partitions(rows, f"{store_dir}/{name}", ["batch_id"], rebalance=False)
        scan.unpersist()

    return write


def run(spark: SparkSession, source: str, store_dir: str,
        max_files_per_trigger: int | None = None) -> None:
    """Process every delivery file of ``source``, a folder or a path pattern (resuming from the checkpoint), then stop."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source).writeStream
         .foreachBatch(_write_batch(store_dir))
         .option("checkpointLocation", f"{store_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def recorded(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per request: status, reason and line counts, from the stored tables."""
    req = read_stored(spark, f"{store_dir}/requests").withColumnRenamed("rejected_reason", "rejected_reason")

    def lines(name: str) -> DataFrame:
        path = f"{store_dir}/{name}"
        if exists(spark, path):
            return read_stored(spark, path).select("request_id")
        return spark.createDataFrame([], "request_id string")

    return M.record_summary(req, lines("install_lines"), lines("removal_lines"))


def daily_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Requests per UTC day of sending: all, late (received over 48 hours after sending) and accepted."""
    req = read_stored(spark, f"{store_dir}/requests").where(F.col("sent_at").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    late = (F.unix_micros("received_at") - F.unix_micros("sent_at")) > F.lit(48 * 3600 * 1_000_000)
    return req.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(F.col("rejected_reason").isNull(), 1)).alias("accepted"))
