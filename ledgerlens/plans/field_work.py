"""Field-work plans over a data folder: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.text import strip_space
from ledgerlens.operators import field_work as W
from ledgerlens.operators import history as H
from ledgerlens.plans.context import RunInputs


def equipment_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field report, site and equipment type: units installed against units removed."""
    inp = RunInputs(spark, data_dir)
    entries = [e for e in inp.catalog_entries if e.strip()]
    return W.equipment_replacements(inp.t.report_installs, inp.t.report_removals, inp.t.report_files, entries)


def return_lag_by_contractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from an asset's removal in the field to its return, per contractor."""
    t = RunInputs(spark, data_dir).t
    return W.return_lag_by_contractor(t.asset_returns, t.return_journal, t.contractors, t.report_removals, t.report_journal)


def transfer_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reported transfer, when the books followed it."""
    inp = RunInputs(spark, data_dir)
    index = H.snapshot_index(spark, inp.asset_exports)
    ledger = inp.t.asset_ledger.withColumn("asset_id", strip_space("asset_id"))
    return W.transfer_posting(inp.t.report_removals, inp.t.report_files, inp.t.report_journal,
                              H.asset_sites(ledger, index), index)


def stocktaking_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset on the newest books with the latest evidence of where it really is."""
    inp = RunInputs(spark, data_dir)
    t = inp.t
    return W.stocktaking_sheet(inp.assets(), t.radio_units, t.report_removals, t.report_journal, t.asset_returns,
                               t.return_journal)
