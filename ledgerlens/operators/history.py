"""Changes across snapshots: what moved, appeared, vanished or repeats.

Snapshots are numbered in order (an ordinal per export or dump, a small
lookup table built from the names). Every operator first reduces the rows to
one per (key, snapshot), so later windows and self-joins see at most one row
per snapshot for a key, however many raw rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import is_main_record, site_key, strip_space, unit_count
from ledgerlens.sources.snapshots import Snapshot


def snapshot_index(spark: SparkSession, snapshots: Sequence[Snapshot]) -> DataFrame:
    """(name, ordinal, date, tag) for snapshots in order; one row per snapshot."""
    schema = T.StructType([T.StructField("snap_name", T.StringType()), T.StructField("ordinal", T.IntegerType()),
                           T.StructField("snap_date", T.DateType()), T.StructField("snap_tag", T.StringType())])
    return spark.createDataFrame([(s.name, i, s.date, s.tag) for i, s in enumerate(snapshots)], schema)


def _with_ordinal(df: DataFrame, index: DataFrame, name_col: str) -> DataFrame:
    # The index has one row per snapshot (monthly or weekly files), a bounded table.
    return df.join(F.broadcast(index), F.col(name_col) == F.col("snap_name")).drop("snap_name")


def asset_sites(assets: DataFrame, index: DataFrame) -> DataFrame:
    """Per (asset_id, export): the smallest trimmed, upper-cased site of its main rows, nulls last."""
    main = assets.where(is_main_record("sub_number") & F.col("asset_id").isNotNull())
    main = _with_ordinal(main, index, "source_file")
    return main.groupBy("asset_id", "ordinal", "snap_date").agg(F.min(site_key("site")).alias("site"))


def location_digests(assets: DataFrame) -> dict[str, str]:
    """Per export a digest of the rows that say where an asset is, whatever their order. One row comes per export."""
    row = F.xxhash64("asset_id", "sub_number", "site").cast("decimal(38,0)")
    return {r.source_file: f"{r.n}:{r.total}" for r in assets.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum(row).alias("total")).collect()}


def ledger_snapshot_diff(sites: DataFrame, index: DataFrame) -> DataFrame:
    """Assets added, removed or moved between consecutive exports (export_date of the later one).

    The exports come from ``index``: one without any main record removes all assets.
    """
    dates = index.select("ordinal", "snap_date")
    cur = sites.select("asset_id", "ordinal", F.col("site").alias("new_site"), F.lit(True).alias("_now"))
    prev = sites.select(
        "asset_id", (F.col("ordinal") + 1).alias("ordinal"), F.col("site").alias("old_site"),
        F.lit(True).alias("_before"))
    j = cur.where(F.col("ordinal") > 0).join(prev, ["asset_id", "ordinal"], "full")
    change = (F.when(F.col("_before").isNull(), "added")
              .when(F.col("_now").isNull(), "removed")
              .when(~F.col("old_site").eqNullSafe(F.col("new_site")), "moved"))
    out = j.withColumn("change", change).where(F.col("change").isNotNull())
    out = out.join(F.broadcast(dates), "ordinal")
    return out.select(F.col("snap_date").alias("export_date"), "asset_id", "change",
                      F.when(F.col("change") != "added", F.col("old_site")).alias("old_site"),
                      F.when(F.col("change") != "removed", F.col("new_site")).alias("new_site"))


def book_value_rollforward(assets: DataFrame, index: DataFrame) -> DataFrame:
    """Per export after the first and asset class: opening, added, removed, changed and closing book value.

    An asset is a trimmed asset_id within its class; sub-records count, rows
    repeated in full count once. Each value speaks for its own export and for
    the next one, so one aggregation lines both up without a self-join.
    """
    last = index.agg(F.max("ordinal")).first()[0] or 0
    rows = _with_ordinal(assets.where("asset_id is not null").distinct(), index.select("snap_name", "ordinal"), "source_file")
    values = rows.groupBy("ordinal", "asset_class", strip_space("asset_id").alias("asset_id")).agg(
        F.sum(F.coalesce("book_value", F.lit(0.0))).alias("v"))
    both = values.select("asset_class", "asset_id", F.explode(F.array(
        F.struct(F.col("ordinal"), F.col("v").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct((F.col("ordinal") + 1).alias("ordinal"), F.lit(None).cast("double").alias("now"), F.col("v").alias(
            "before")))).alias("s")).select("asset_class", "asset_id", "s.*").where(F.col("ordinal").between(1, last))
    per = both.groupBy("ordinal", "asset_class", "asset_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    total = lambda v, name: F.round(F.coalesce(F.sum(v), F.lit(0.0)), 2).alias(name)
    out = per.groupBy("ordinal", "asset_class").agg(
        total(before, "opening_value"), total(F.when(before.isNull(), now), "added_value"),
        total(F.when(now.isNull(), before), "removed_value"), total(now - before, "value_change"),
        total(now, "closing_value"))
    return out.join(F.broadcast(index.select("ordinal", F.col("snap_date").alias("export_date"))), "ordinal").select(
        "export_date", "asset_class", "opening_value", "added_value", "removed_value", "value_change", "closing_value")


def location_stays(sites: DataFrame, index: DataFrame) -> DataFrame:
    """Maximal runs of consecutive exports with the asset at one site (null is a site value).

    valid_to is the date of the first export after the run, null when the run
    reaches the latest export.
    """
    last = index.agg(F.max("ordinal")).first()[0]
    w = Window.partitionBy("asset_id").orderBy("ordinal")
    prev_ord = F.lag("ordinal").over(w)
    prev_site = F.lag("site").over(w)
    start = prev_ord.isNull() | (prev_ord != F.col("ordinal") - 1) | ~prev_site.eqNullSafe(F.col("site"))
    runs = sites.withColumn("_start", start.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stays = runs.groupBy("asset_id", "_run").agg(
        F.first("site").alias("site"), F.min("ordinal").alias("_first"), F.max("ordinal").alias("_last"))
    dates = index.select("ordinal", "snap_date")
    from_d = dates.select(F.col("ordinal").alias("_first"), F.col("snap_date").alias("valid_from"))
    to_d = dates.select((F.col("ordinal") - 1).alias("_last"), F.col("snap_date").alias("valid_to"))
    out = stays.join(F.broadcast(from_d), "_first").join(F.broadcast(to_d), "_last", "left")
    return out.select("asset_id", "site", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current")) if last is not None else out


def extend_stays(stays: DataFrame, new_sites: DataFrame, new_date) -> DataFrame:
    """Update a stay table with one newer export: open stays continue, close or start anew.

    ``new_sites`` holds (asset_id, site) of the new export, one row per asset.
    An open stay whose asset sits at the same site stays open; otherwise it
    closes with valid_to = the new export's date, and the asset's new site (if
    present) opens a stay from that date.
    """
    closed = stays.where(~F.col("is_current"))
    open_ = stays.where(F.col("is_current")).alias("o")
    new = new_sites.alias("n")
    j = open_.join(new, F.col("o.asset_id") == F.col("n.asset_id"), "full")
    same = F.col("o.asset_id").isNotNull() & F.col("n.asset_id").isNotNull() & \
        F.col("o.site").eqNullSafe(F.col("n.site"))
    keep = j.where(same).select("o.*")
    ended = j.where(F.col("o.asset_id").isNotNull() & ~same).select(
        "o.asset_id", "o.site", "o.valid_from", F.lit(new_date).cast("date").alias("valid_to"),
        F.lit(False).alias("is_current"))
    started = j.where(F.col("n.asset_id").isNotNull() & ~same).select(
        "n.asset_id", "n.site", F.lit(new_date).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed.unionByName(keep).unionByName(ended).unionByName(started)


def serial_key(c: str | Column) -> Column:
    return F.upper(strip_space(c))


def unit_sites(units: DataFrame, index: DataFrame) -> DataFrame:
    """Per (serial, dump): the smallest trimmed, upper-cased site, nulls last, and the latest sighting."""
    rows = _with_ordinal(units.where(F.col("serial_no").isNotNull()), index, "dump_file")
    return rows.groupBy(serial_key("serial_no").alias("serial_no"), "dump_file", "ordinal").agg(
        F.min(site_key("site")).alias("site"), F.max("last_seen_at").alias("last_seen_at"))


def observed_unit_moves(per_dump: DataFrame) -> DataFrame:
    """(serial, dump) rows whose site differs from the serial's site in its previous dump."""
    w = Window.partitionBy("serial_no").orderBy("ordinal")
    prev = F.lag("site").over(w)
    seen = F.lag("ordinal").over(w).isNotNull()
    moved = per_dump.select("serial_no", "dump_file", prev.alias("from_site"), F.col("site").alias("to_site"),
                            seen.alias("_seen"))
    return moved.where(F.col("_seen") & ~F.col("from_site").eqNullSafe(F.col("to_site"))).drop("_seen")


def site_unit_churn(units: DataFrame, index: DataFrame) -> DataFrame:
    """Per dump after the first and site: units present, and units that appeared, vanished or stayed.

    A unit is a serial number (trimmed, upper case) at a site (trimmed, upper
    case); rows without either are not tracked. Every row speaks for its own
    dump (present now) and for the next dump (present before), so one
    aggregation per (serial, site, dump) sets both flags. The scan is read
    once, with no join between dumps. Repeated rows and hot sites are combined
    map-side before each of the two shuffles.
    """
    last = index.agg(F.max("ordinal")).first()[0]
    if last is None or last < 1:
        return units.sparkSession.createDataFrame(
            [], "dump_file string, previous_dump string, site string, units bigint, appeared bigint, "
                "vanished bigint, stayed bigint")
    rows = _with_ordinal(units.where(F.col("serial_no").isNotNull() & F.col("site").isNotNull()), index, "dump_file")
    roles = F.array(
        F.struct(F.col("ordinal").alias("at"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct((F.col("ordinal") + 1).alias("at"), F.lit(0).alias("now"), F.lit(1).alias("before")))
    spoken = rows.select(serial_key("serial_no").alias("serial_no"), site_key("site").alias("site"),
                         F.inline(roles)).where(F.col("at").between(1, last))
    flags = spoken.groupBy("serial_no", "site", F.col("at").alias("ordinal")).agg(
        (F.max("now") == 1).alias("in_cur"), (F.max("before") == 1).alias("in_prev"))
    in_cur, in_prev = F.col("in_cur"), F.col("in_prev")
    counts = flags.groupBy("ordinal", "site").agg(
        F.count(F.when(in_cur, 1)).alias("units"),
        F.count(F.when(in_cur & ~in_prev, 1)).alias("appeared"),
        F.count(F.when(in_prev & ~in_cur, 1)).alias("vanished"),
        F.count(F.when(in_cur & in_prev, 1)).alias("stayed"))
    names = index.select("ordinal", F.col("snap_name").alias("dump_file"))
    before = index.select((F.col("ordinal") + 1).alias("ordinal"), F.col("snap_name").alias("previous_dump"))
    # The index has one row per dump, a bounded table.
    return counts.join(F.broadcast(names), "ordinal").join(F.broadcast(before), "ordinal").select(
        "dump_file", "previous_dump", "site", *[F.col(c).cast("bigint").alias(c)
                                                for c in ("units", "appeared", "vanished", "stayed")])


def stock_turnover(stock: DataFrame, index: DataFrame) -> DataFrame:
    """Per stock export after the first, warehouse and material: units held now and before, arrived and left.

    Units are the whole quantities the lines hold (unreadable or negative
    quantities count 0). A material missing from one export holds 0 there.
    Each (warehouse, material, export) total speaks for its own export (held
    now) and for the next (held before), so one aggregation lines up
    consecutive exports with a single scan and no join between them.
    """
    last = index.agg(F.max("ordinal")).first()[0]
    if last is None or last < 1:
        return stock.sparkSession.createDataFrame(
            [], "source_file string, previous_file string, warehouse string, material_name string, "
                "units bigint, units_before bigint, arrived bigint, departed bigint")
    u = unit_count("quantity")
    held = _with_ordinal(stock, index, "source_file").groupBy("warehouse", "material_name", "ordinal").agg(
        F.coalesce(F.sum(F.when(u > 0, u)), F.lit(0)).cast("bigint").alias("units"))
    roles = F.array(
        F.struct(F.col("ordinal").alias("at"), F.col("units").alias("now"), F.lit(0).cast("bigint").alias("before")),
        F.struct((F.col("ordinal") + 1).alias("at"), F.lit(0).cast("bigint").alias("now"),
                 F.col("units").alias("before")))
    spoken = held.select("warehouse", "material_name", F.inline(roles)).where(F.col("at").between(1, last))
    both = spoken.groupBy("warehouse", "material_name", F.col("at").alias("ordinal")).agg(
        F.sum("now").alias("units"), F.sum("before").alias("units_before"))
    names = index.select("ordinal", F.col("snap_name").alias("source_file"))
    before = index.select((F.col("ordinal") + 1).alias("ordinal"), F.col("snap_name").alias("previous_file"))
    # The index has one row per export, a bounded table.
    out = both.join(F.broadcast(names), "ordinal").join(F.broadcast(before), "ordinal")
    return out.select(
        "source_file", "previous_file", "warehouse", "material_name",
        F.col("units").cast("bigint").alias("units"), F.col("units_before").cast("bigint").alias("units_before"),
        F.greatest(F.col("units") - F.col("units_before"), F.lit(0)).cast("bigint").alias("arrived"),
        F.greatest(F.col("units_before") - F.col("units"), F.lit(0)).cast("bigint").alias("departed"))


def duplicate_serials(units: DataFrame) -> DataFrame:
    """Serials reported at two or more distinct sites within one dump."""
    rows = units.where(F.col("serial_no").isNotNull() & F.col("site").isNotNull()).select(
        "dump_file", serial_key("serial_no").alias("serial_no"), site_key("site").alias("site")).distinct()
    per = rows.groupBy("dump_file", "serial_no").agg(F.sort_array(F.collect_list("site")).alias("sites"))
    return per.select("dump_file", "serial_no", "sites", F.size("sites").cast("bigint").alias("site_count")).where(
        F.col("site_count") >= 2)


def serial_reconciliation(assets: DataFrame, units: DataFrame) -> DataFrame:
    """Booked versus observed placement of each serial number."""
    def side(df: DataFrame, alias: str) -> DataFrame:
        return (df.where(F.col("serial_no").isNotNull())
                .groupBy(serial_key("serial_no").alias("serial_no"))
                .agg(F.min(site_key("site")).alias(alias), F.lit(True).alias(f"_{alias}")))

    j = side(assets, "ledger_site").join(side(units, "observed_site"), "serial_no", "full")
    status = (F.when(F.col("_observed_site").isNull(), "ledger_only")
              .when(F.col("_ledger_site").isNull(), "observed_only")
              .when(F.col("ledger_site") == F.col("observed_site"), "same_site")
              .otherwise("other_site"))
    return j.select("serial_no", status.alias("status"), "ledger_site", "observed_site")


def sub_key(c: str | Column) -> Column:
    """Sub-number read as a number, whole values without fraction ('0.0', '000' -> '0'); else null."""
    d = strip_space(c).try_cast("double")
    whole = d == F.floor(d)
    return F.when(whole, d.cast("bigint").cast("string")).otherwise(d.cast("string"))


def duplicate_asset_records(assets: DataFrame, index: DataFrame) -> DataFrame:
    """(export, asset, sub-number) groups holding two or more rows, with their distinct row count."""
    rows = _with_ordinal(assets.where(F.col("asset_id").isNotNull()), index, "source_file")
    full_row = F.struct(*[F.col(c) for c in assets.columns])
    per = rows.groupBy(F.col("snap_date").alias("export_date"), "asset_id", sub_key("sub_number").alias("sub_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(full_row).alias("distinct_rows"))
    return per.where(F.col("rows") >= 2).select("export_date", "asset_id", "sub_key", F.col("rows").cast("bigint"),
                                                F.col("distinct_rows").cast("bigint"))
