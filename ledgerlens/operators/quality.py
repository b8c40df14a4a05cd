"""Data-quality and catalog-maintenance views: sketches, name folding, fuzzy labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_main_record, nfkc_spacing_folded, site_key, strip_space


def approx_distinct_serials(units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct serials per region code (null region is a group)."""
    serial = F.upper(strip_space("serial_no"))
    return units.groupBy(site_key("region").alias("region_code")).agg(
        F.approx_count_distinct(serial, rsd).cast("double").alias("distinct_serials"))


def unit_type_heavy_hitters(units: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Unit-type spellings holding at least ``min_share`` of the rows with a unit type.

    Counting per spelling is a partial (map-side) aggregation, so only one row
    per spelling and partition is shuffled; the total is a single number.
    """
    typed = units.where(F.col("unit_type").isNotNull())
    total = typed.agg(F.count(F.lit(1))).first()[0]
    if not total:
        return typed.select("unit_type", F.lit(0.0).alias("share")).where(F.lit(False))
    counts = typed.groupBy("unit_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("unit_type", (F.col("n") / F.lit(float(total))).alias("share")).where(
        F.col("share") >= min_share)


def book_value_quantiles(assets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 book value of main assets per asset class (rank error 1/accuracy)."""
    main = assets.where(is_main_record("sub_number") & F.col("book_value").isNotNull())
    q = F.percentile_approx("book_value", [0.5, 0.9, 0.99], accuracy)
    return main.groupBy("asset_class").agg(q.alias("q")).select(
        "asset_class", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def folded_names(names: DataFrame, col: str = "asset_name") -> DataFrame:
    """Distinct raw names with their row counts and folded form.

    Names are counted before folding, so the Python helper sees each distinct
    spelling once per partition of distinct names.
    """
    raw = names.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw_name")).agg(
        F.count(F.lit(1)).alias("rows"))
    return raw.withColumn("normalized_name", nfkc_spacing_folded("raw_name"))


def name_normalization(assets: DataFrame) -> DataFrame:
    """Spelling variants of asset names collapsed by NFKC, spacing and case."""
    f = folded_names(assets)
    return f.groupBy("normalized_name").agg(F.count(F.lit(1)).alias("variants"),
                                            F.sum("rows").cast("bigint").alias("rows"))


def fuzzy_name_match(unit_types: DataFrame, entries: Sequence[str], max_distance: int = 2) -> DataFrame:
    """Nearest catalog entry of each distinct unit-type spelling by Levenshtein distance.

    Entries (a small lookup list) are embedded as a literal array; each
    spelling is compared with all of them in one expression, ties going to the
    earlier entry. Distances above ``max_distance`` give no entry.
    """
    distinct = unit_types.where(F.col("unit_type").isNotNull()).select("unit_type").distinct()
    key = F.upper(strip_space("unit_type"))
    cands = F.array(*[F.struct(F.levenshtein(key, F.lit(e.upper())).alias("d"), F.lit(i).alias("i"),
                               F.lit(e).alias("e")) for i, e in enumerate(entries)])
    best = F.array_min(cands)
    close = best["d"] <= max_distance
    return distinct.select("unit_type", F.when(close, best["e"]).alias("entry"),
                           F.when(close, best["d"]).cast("int").alias("distance"))


def discrepancy_anomaly(per_site: DataFrame, threshold: float = 3.0, min_history: int = 3) -> DataFrame:
    """Sites whose book-versus-observed gap in the newest export is unusual against their own history.

    ``per_site`` has (site, export_date, gap). Only sites with a row for the
    newest export date are judged. The gap there is compared with the mean and standard deviation of its
    earlier exports; it is flagged when the z-score exceeds ``threshold``, or
    when a site with a constant history changes. Sites with fewer than
    ``min_history`` earlier exports are reported but never flagged.
    """
    hist = Window.partitionBy("site").orderBy("export_date").rowsBetween(Window.unboundedPreceding, -1)
    x = per_site.select(
        "site", "export_date", "gap",
        F.avg("gap").over(hist).alias("baseline_mean"), F.stddev_samp("gap").over(hist).alias("baseline_std"),
        F.count("gap").over(hist).alias("history"))
    x = x.where(F.col("export_date") == per_site.agg(F.max("export_date")).scalar())
    z = F.when(F.col("baseline_std") > 0, (F.col("gap") - F.col("baseline_mean")) / F.col("baseline_std"))
    flagged = (F.col("history") >= min_history) & F.coalesce(
        F.abs(z) > threshold, (F.col("baseline_std") == 0) & (F.col("gap") != F.col("baseline_mean")), F.lit(False))
    return x.select("site", "export_date", F.col("gap").cast("bigint"), "baseline_mean", "baseline_std",
                    F.col("history").cast("bigint"), z.alias("z_score"), flagged.alias("is_anomaly"))
