"""What field work reports, held against the books: returns, transfers, replacements and stocktaking.

Dates come from two journals: the day a field report was worked and the day a
return request was received. Evidence is reduced to one row per asset or serial
number before it is joined, so repeated lines change nothing and a number that
many lines share does not multiply them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_main_record, leftmost_entry, site_key, strip_space, typed_quantity
from ledgerlens.operators.balances import storage_owners
from ledgerlens.operators.reports import intact_files

_ASSET_NUMBER = "^[0-9]{12}$"
# Texts that stand for "no place" in reports: empty, the word null, and the form's "not chosen".
_NO_PLACE = ("", "NULL", "НЕ ВЫБРАНО")


def _is_place(key: Column) -> Column:
    """Whether an upper-cased site names a place; null does not."""
    return F.coalesce(~key.isin(*_NO_PLACE), F.lit(False))


def equipment_replacements(installs: DataFrame, removals: DataFrame, files: DataFrame,
                           entries: Sequence[str]) -> DataFrame:
    """Per report file, site and catalog entry: units installed, removed, and replaced (the smaller of both).

    Install lines count their quantity if it is above 0, removal lines one
    unit each. Lines of broken files or without a site are left out; names
    without a catalog entry form a group of their own.
    """
    number = "decimal(18,3)"
    added = installs.select("source_file", site_key("site").alias("site"), leftmost_entry("material_name", entries).alias(
        "equipment"), typed_quantity("quantity").alias("installed"), F.lit(0).alias("removed")).where("installed > 0")
    gone = removals.select("source_file", site_key("origin").alias("site"), leftmost_entry("asset_name", entries).alias(
        "equipment"), F.lit(0).cast(number).alias("installed"), F.lit(1).alias("removed"))
    lines = added.unionByName(gone).where(F.coalesce(~F.col("site").isin("", "NULL"), F.lit(False)))
    sums = lines.join(intact_files(files), "source_file", "left_semi").groupBy("source_file", "site", "equipment").agg(
        F.sum("installed").cast(number).alias("installed"), F.sum("removed").alias("removed"))
    return sums.select("*", F.least("installed", F.col("removed").cast(number)).alias("replaced"))


def return_lag_by_contractor(returns: DataFrame, return_journal: DataFrame, contractors: DataFrame,
                             removals: DataFrame, report_journal: DataFrame) -> DataFrame:
    """Per contractor: dated returns, those with an earlier removal, and the days between the two.

    A return is a distinct (asset_id, request_no) with a 12-digit asset number.
    It belongs to every contractor one of whose codes a line's storage code
    contains, ignoring case. Its lag runs from the asset's latest removal on or
    before the day of return.
    """
    owners = storage_owners(returns, contractors)
    lines = returns.select(strip_space("asset_id").alias("asset_id"), "request_no", "storage_code").where(
        F.col("asset_id").rlike(_ASSET_NUMBER)).distinct()
    dated = lines.join(return_journal.where("received_on is not null"), "request_no")
    owned = dated.join(owners, "storage_code").select("contractor", "asset_id", "request_no", "received_on").distinct()

    removed = removals.select("source_file", strip_space("asset_id").alias("asset_id")).where(
        F.col("asset_id").rlike(_ASSET_NUMBER)).join(report_journal.where("work_date is not null"), "source_file")
    # An asset has one row per day here, however many lines name it.
    days = removed.select("asset_id", F.col("work_date").alias("day"), F.col("work_date").alias("removed_on")).unionByName(
        dated.select("asset_id", F.col("received_on").alias("day")), allowMissingColumns=True).groupBy(
        "asset_id", "day").agg(F.max("removed_on").alias("removed_on"))
    latest = F.last("removed_on", ignorenulls=True).over(Window.partitionBy("asset_id").orderBy("day"))
    lags = days.select("asset_id", F.col("day").alias("received_on"), F.datediff("day", latest).alias("lag"))
    per = owned.join(lags, ["asset_id", "received_on"]).groupBy("contractor").agg(
        F.count(F.lit(1)).alias("returns"), F.count("lag").alias("matched"), F.avg("lag").alias("average_days"),
        F.median("lag").alias("median_days"), F.max("lag").cast("bigint").alias("max_days"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return contractors.select("contractor").distinct().join(per, "contractor", "left").select(
        "contractor", zero("returns"), zero("matched"), "average_days", "median_days", "max_days")


def transfer_posting(removals: DataFrame, files: DataFrame, report_journal: DataFrame, sites: DataFrame,
                     export_dates: DataFrame) -> DataFrame:
    """Per reported transfer: the first ledger export, on or after the work day, with the asset at its destination.

    ``sites`` holds each asset's site per export (asset_id, snap_date, site),
    ``export_dates`` one ``snap_date`` per export. status is 'undated', 'posted',
    'no_export' (none since), 'not_on_books' (the asset is in none since) or 'open'.
    """
    lines = removals.join(intact_files(files), "source_file", "left_semi").select(
        "source_file", "source_row", strip_space("asset_id").alias("asset_id"), site_key("destination").alias("destination"))
    lines = lines.where(F.col("asset_id").rlike(_ASSET_NUMBER) & _is_place(F.col("destination"))).join(
        report_journal, "source_file", "left")
    # At most one element per export.
    booked = sites.groupBy("asset_id").agg(F.collect_list(F.struct("snap_date", "site")).alias("booked"))
    last = export_dates.agg(F.max("snap_date")).first()[0]
    since = F.filter("booked", lambda x: x["snap_date"] >= F.col("work_date"))
    there = F.filter("since", lambda x: x["site"] == F.col("destination"))
    found = lines.join(booked, "asset_id", "left").withColumn("since", since).withColumn(
        "posted_on", F.array_min(F.transform(there, lambda x: x["snap_date"])))
    status = (F.when(F.col("work_date").isNull(), "undated").when(F.col("posted_on").isNotNull(), "posted")
              .when(F.coalesce(F.lit(last).cast("date") < F.col("work_date"), F.lit(True)), "no_export")
              .when(F.coalesce(F.size("since"), F.lit(0)) <= 0, "not_on_books").otherwise("open"))
    return found.select("source_file", "source_row", "asset_id", "destination", "work_date", "posted_on",
                        status.alias("status"))


def stocktaking_sheet(assets: DataFrame, units: DataFrame, removals: DataFrame, report_journal: DataFrame,
                      returns: DataFrame, return_journal: DataFrame) -> DataFrame:
    """Per booked asset: where it was last seen, moved or returned to, against its booked site.

    ``assets`` is one ledger export. The latest evidence wins; on the same day
    an observation beats a move, a move beats a return, then the smallest place
    wins. Undated evidence, or evidence without a place, is ignored.
    """
    main = assets.where(is_main_record("sub_number") & F.col("asset_id").isNotNull()).select(
        site_key("asset_id").alias("asset_id"), site_key("site").alias("site"), site_key("serial_no").alias("serial_no"))
    booked = main.groupBy("asset_id").agg(F.min("site").alias("booked_site"))
    serials = main.where("serial_no != ''").select("asset_id", "serial_no").distinct()

    def best(rows: DataFrame, key: str, day: str | Column, rank: int, place: str) -> DataFrame:
        # The smallest of (days backwards, kind, place) is the evidence that wins.
        found = rows.select(site_key(key).alias(key), F.struct((-F.unix_date(day)).alias("back"), F.lit(rank).alias(
            "rank"), site_key(place).alias("place")).alias("found"))
        return found.where(F.col("found.back").isNotNull() & _is_place(F.col("found.place"))).groupBy(key).agg(
            F.min("found").alias("found"))

    seen_on = F.date_from_unix_date(F.floor(F.unix_seconds("last_seen_at") / 86400).cast("int"))
    observed = best(units, "serial_no", seen_on, 0, "site").join(serials, "serial_no").select("asset_id", "found")
    moved = best(removals.join(report_journal, "source_file"), "asset_id", "work_date", 1, "destination")
    returned = best(returns.join(return_journal, "request_no"), "asset_id", "received_on", 2, "destination")
    latest = observed.unionByName(moved).unionByName(returned).groupBy("asset_id").agg(F.min("found").alias("found"))
    site = F.col("found.place")
    status = F.when(F.col("found").isNull(), "no_evidence").when(site == F.col("booked_site"), "confirmed").otherwise(
        "elsewhere")
    kinds = F.array(F.lit("observed"), F.lit("moved"), F.lit("returned"))
    return booked.join(latest, "asset_id", "left").select(
        "asset_id", "booked_site", status.alias("status"), F.get(kinds, F.col("found.rank")).alias("evidence"),
        site.alias("found_site"), F.date_from_unix_date(-F.col("found.back")).alias("found_on"))
