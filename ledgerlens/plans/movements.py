"""Movement-request plans over a data folder: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import movements as M
from ledgerlens.operators import reports as P
from ledgerlens.operators.ordering import global_ordinal
from ledgerlens.plans.context import RunInputs
from ledgerlens.plans.storage import default_store, store, write_partitions
from ledgerlens.sources.tables import Tables


def _scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.movement_scan(Tables(spark, data_dir).movement_requests)


def quarantine_rejected(scan: DataFrame, path: str) -> None:
    """Store rejected requests with their reason and raw body, by request bucket."""
    rej = scan.where(F.col("rejected_reason").isNotNull()).select(
        "request_id", "received_at", "body", "rejected_reason", M.request_bucket().alias("request_bucket"))
    write_partitions(rej, path, ["request_bucket"])


def movement_scan(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One verdict per request from its first delivery; rejected deliveries are quarantined."""
    scan = _scan(spark, data_dir)
    quarantine_rejected(scan, quarantine_dir or default_store(spark, "movement_rejects", data_dir))
    return scan.select("request_id", "received_at", "item_count", "rejected_reason")


def install_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install-sheet lines from montage items of accepted requests, numbered per request."""
    return M.install_lines(_scan(spark, data_dir)).select(*M.INSTALL_LINE_COLUMNS)


def removal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removal-sheet lines from every item of accepted requests."""
    return M.removal_lines(_scan(spark, data_dir)).select(*M.REMOVAL_LINE_COLUMNS)


def record_scan(scan: DataFrame, store_dir: str) -> DataFrame:
    """Store a scan's verdicts, rejects and install and removal lines; return the per-request summary.

    The verdicts are stored first and the lines are derived from the stored
    table, so request bodies are parsed and deduplicated once. Every table is
    partitioned by a hash bucket of request_id and every write replaces whole
    buckets, so a restart after a stop neither loses nor duplicates lines, and
    a retried request never adds lines.
    """
    bucket = M.request_bucket().alias("request_bucket")
    verdicts = store(scan.select("request_id", "received_at", "sent_at", "body", "item_count", "rejected_reason",
                                 bucket), f"{store_dir}/requests", ["request_bucket"])
    ins = store(M.install_lines(verdicts).select(*M.INSTALL_LINE_COLUMNS, bucket),
                f"{store_dir}/install_lines", ["request_bucket"])
    rem = store(M.removal_lines(verdicts).select(*M.REMOVAL_LINE_COLUMNS, bucket),
                f"{store_dir}/removal_lines", ["request_bucket"])
    write_partitions(verdicts.where(F.col("rejected_reason").isNotNull()).select(
        "request_id", "received_at", "body", "rejected_reason", "request_bucket"),
        f"{store_dir}/rejected", ["request_bucket"])
    return M.record_summary(verdicts, ins, rem)


def record_movements(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Turn received requests into stored install and removal lines, rejecting bad requests."""
    out = store_dir or default_store(spark, "record_movements", data_dir)
    return record_scan(_scan(spark, data_dir), out)


def request_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which install items of movement requests the warehouse stock can serve, first come first served."""
    inp = RunInputs(spark, data_dir)
    return M.stock_allocation(M.install_lines(_scan(spark, data_dir)), inp.t.stock_ledger,
                              [(s.name, s.date) for s in inp.stock_exports])


SINK_COLUMNS = ["source_file", "sheet", "source_row", "col_a", "col_b", "col_c", "col_d", "col_e", "request_id"]


def default_report_file(files: DataFrame) -> str:
    """The intact report file modified last (ties to the smaller name)."""
    intact = files.join(P.intact_files(files), "source_file", "left_semi")
    rows = intact.orderBy(F.col("modified_at").desc(), F.col("source_file").asc()).limit(1).collect()
    if not rows:
        raise ValueError("no intact report file")
    return rows[0].source_file


def _append(existing: DataFrame, new: DataFrame, first_row: int, file: str) -> DataFrame:
    occupied = existing.where(F.col("col_a").isNotNull() & (F.col("col_a") != ""))
    last = occupied.agg(F.max("source_row")).first()[0]  # one value
    start = first_row if last is None else last + 1
    ordered = global_ordinal(new, ["received_at", "request_id", "item_pos"])
    return ordered.select(F.lit(file).alias("source_file"), "sheet",
                          (F.lit(start) + F.col("ordinal")).cast("bigint").alias("source_row"),
                          "col_a", "col_b", "col_c", "col_d", "col_e", "request_id")


def movement_sink(spark: SparkSession, data_dir: str, file: str | None = None,
                  store_dir: str | None = None) -> DataFrame:
    """A report's existing lines plus the lines of all accepted requests appended after them.

    New lines go after the sheet's last occupied row (column A filled), in
    (received_at, request_id, item_pos) order. The stored report's lines are
    replaced with the result (partition per report file).
    """
    t = Tables(spark, data_dir)
    target = file or default_report_file(t.report_files)
    scan = M.movement_scan(t.movement_requests).persist()
    ins_old = P.install_sheet_rows(t.report_installs.where(F.col("source_file") == target))
    rem_old = P.removal_sheet_rows(t.report_removals.where(F.col("source_file") == target))
    ins_new = M.install_lines(scan).select(
        F.lit(P.INSTALL_SHEET).alias("sheet"), F.col("material_name").alias("col_a"),
        F.col("work_kind").alias("col_b"), F.col("site").alias("col_c"), F.col("quantity").alias("col_d"),
        F.col("material_condition").alias("col_e"), "request_id", "received_at", "item_pos")
    rem_new = M.removal_lines(scan).select(
        F.lit(P.REMOVAL_SHEET).alias("sheet"), F.col("asset_id").alias("col_a"),
        F.col("asset_name").alias("col_b"), F.col("origin").alias("col_c"), F.col("destination").alias("col_d"),
        F.lit(None).cast("string").alias("col_e"), "request_id", "received_at", "item_pos")
    no_request = F.lit(None).cast("string").alias("request_id")
    result = (ins_old.select("*", no_request)
              .unionByName(rem_old.select("*", no_request))
              .unionByName(_append(ins_old, ins_new, M.INSTALL_FIRST_ROW, target))
              .unionByName(_append(rem_old, rem_new, M.REMOVAL_FIRST_ROW, target)))
    out = store_dir or default_store(spark, "movement_sink", data_dir)
    stored = store(result.select(*SINK_COLUMNS), out, ["source_file"], rebalance=False)
    scan.unpersist()
    return stored.where(F.col("source_file") == target).select(*SINK_COLUMNS)
