"""Field reports: install and removal sheets of report workbooks, as tables.

A report file is intact when the folder listing shows a workbook signature
and both sheets. Lines of other files are skipped (and listed), never an
error for the whole scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import CONDITION_NEW, contains_ci
from ledgerlens.operators.ordering import global_ordinal

# Sheet names of a field report, and the first four bytes of a workbook (a ZIP file).
INSTALL_SHEET = "монтаж"
REMOVAL_SHEET = "демонтаж"
WORKBOOK_MAGIC = "504b0304"
HOME_REGION = "NS"

INSTALL_COLUMNS = ["source_file", "source_row", "material_name", "work_kind", "site", "quantity",
                   "material_condition"]
REMOVAL_COLUMNS = ["source_file", "source_row", "asset_id", "asset_name", "origin", "destination"]


def file_status(files: DataFrame) -> DataFrame:
    """Per listed file: 'not_a_workbook', 'missing_sheet' or 'ok'."""
    sheets = F.coalesce(F.col("sheet_names"), F.array().cast("array<string>"))
    status = (F.when(F.col("magic") != F.lit(WORKBOOK_MAGIC), "not_a_workbook")
              .when(~(F.array_contains(sheets, INSTALL_SHEET) & F.array_contains(sheets, REMOVAL_SHEET)),
                    "missing_sheet")
              .otherwise("ok"))
    return files.select("source_file", status.alias("status"))


def intact_files(files: DataFrame) -> DataFrame:
    return file_status(files).where(F.col("status") == "ok").select("source_file")


def skipped_files(files: DataFrame) -> DataFrame:
    """Listed files whose lines are skipped, with the reason."""
    return file_status(files).where(F.col("status") != "ok")


def _of_intact(lines: DataFrame, files: DataFrame) -> DataFrame:
    # One row per listed file; adaptive execution broadcasts it when its
    # measured size is small and shuffles otherwise.
    return lines.join(intact_files(files), "source_file", "left_semi")


def _filled(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit("null"))


def combined_installs(installs: DataFrame, files: DataFrame) -> DataFrame:
    """Install lines of intact reports that name a site and are new material."""
    return (_of_intact(installs, files)
            .where(_filled("site") & (F.col("material_condition") == F.lit(CONDITION_NEW)))
            .select(*INSTALL_COLUMNS))


def combined_removals(removals: DataFrame, files: DataFrame, region: str = HOME_REGION) -> DataFrame:
    """Removal lines of intact reports that have an origin and went to a home-region site."""
    return (_of_intact(removals, files)
            .where(_filled("origin") & contains_ci("destination", region))
            .select(*REMOVAL_COLUMNS))


SHEET_ROW_COLUMNS = ["source_file", "sheet", "source_row", "col_a", "col_b", "col_c", "col_d", "col_e"]


def install_sheet_rows(installs: DataFrame) -> DataFrame:
    return installs.select("source_file", F.lit(INSTALL_SHEET).alias("sheet"), "source_row",
                           F.col("material_name").alias("col_a"), F.col("work_kind").alias("col_b"),
                           F.col("site").alias("col_c"), F.col("quantity").alias("col_d"),
                           F.col("material_condition").alias("col_e"))


def removal_sheet_rows(removals: DataFrame) -> DataFrame:
    return removals.select("source_file", F.lit(REMOVAL_SHEET).alias("sheet"), "source_row",
                           F.col("asset_id").alias("col_a"), F.col("asset_name").alias("col_b"),
                           F.col("origin").alias("col_c"), F.col("destination").alias("col_d"),
                           F.lit(None).cast("string").alias("col_e"))


def report_rows(installs: DataFrame, removals: DataFrame, files: DataFrame,
                chosen: Sequence[str] | None = None) -> DataFrame:
    """Both sheets of chosen reports as rows; blank lines dropped, null text shown as ''.

    ``chosen`` lists file names (default: every listed file); names that are
    not listed give no rows. Removal rows keep a null col_e.
    """
    intact = intact_files(files)
    if chosen is not None:
        intact = intact.where(F.col("source_file").isin(list(chosen)))
    ins = install_sheet_rows(installs.where(_filled("site")))
    rem = removal_sheet_rows(removals.where(_filled("origin")))
    rows = ins.unionByName(rem).join(intact, "source_file", "left_semi")
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("col_a", "col_b", "col_c", "col_d")]
    col_e = F.when(F.col("sheet") == INSTALL_SHEET, F.coalesce("col_e", F.lit(""))).alias("col_e")
    return rows.select("source_file", "sheet", "source_row", *filled, col_e)


def tolerant_report_scan(files: DataFrame, installs: DataFrame, removals: DataFrame) -> DataFrame:
    """Per listed file: its status and, when intact, its row counts on both sheets."""
    status = file_status(files)
    ic = installs.groupBy("source_file").agg(F.count(F.lit(1)).alias("_i"))
    rc = removals.groupBy("source_file").agg(F.count(F.lit(1)).alias("_r"))
    j = status.join(ic, "source_file", "left").join(rc, "source_file", "left")
    ok = F.col("status") == "ok"
    return j.select("source_file", "status",
                    F.when(ok, F.coalesce("_i", F.lit(0))).otherwise(0).cast("bigint").alias("install_rows"),
                    F.when(ok, F.coalesce("_r", F.lit(0))).otherwise(0).cast("bigint").alias("removal_rows"))


def nest_report_rows(files: DataFrame, installs: DataFrame, removals: DataFrame) -> DataFrame:
    """One nested record per listed file: its two sheets' lines in row order.

    A group is one report's sheet, bounded by what a workbook sheet can hold.
    Broken files get two empty arrays and their status as error.
    """
    rows = report_rows(installs, removals, files)
    line = F.struct("source_row", "col_a", "col_b", "col_c", "col_d", "col_e")
    per = rows.groupBy("source_file").agg(
        F.sort_array(F.collect_list(F.when(F.col("sheet") == INSTALL_SHEET, line))).alias("installs"),
        F.sort_array(F.collect_list(F.when(F.col("sheet") == REMOVAL_SHEET, line))).alias("removals"))
    status = file_status(files)
    j = status.join(per, "source_file", "left")
    empty = F.array().cast(per.schema["installs"].dataType)
    return j.select("source_file",
                    F.coalesce("installs", empty).alias("installs"),
                    F.coalesce("removals", empty).alias("removals"),
                    F.when(F.col("status") != "ok", F.col("status")).alias("error"))


def select_reports(files: DataFrame, installs: DataFrame, removals: DataFrame, start: int, stop: int | None) -> DataFrame:
    """The reports at positions ``start`` up to but without ``stop`` of the listing by file name, as nested records.

    Positions count every listed file from 0; no ``stop`` means to the end.
    Lines are read for the chosen files only.
    """
    listed = global_ordinal(files, ["source_file"], "position").where(F.col("position") >= start)
    chosen = listed if stop is None else listed.where(F.col("position") < stop)
    return chosen.select("position", "source_file").join(nest_report_rows(chosen, installs, removals), "source_file").select(
        "position", "source_file", "installs", "removals", "error")
