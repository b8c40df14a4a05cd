"""What the books hold at a location: assets, returns and stock units.

Every function works on all sites at once; a ``site`` or ``warehouse``
argument of ``None`` means all of them, and a single-site call is the
all-site result filtered to that site.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import (
    STOCK_MARKER, contains_ci, is_main_record, regex_search, site_key, typed_quantity, unit_count,
)
from ledgerlens.operators.rules import containing
from ledgerlens.operators.skew import spread_left_join

ASSET_COLUMNS = ["asset_id", "asset_name", "batch", "site"]
RETURN_COLUMNS = ["asset_id", "asset_name", "site", "destination", "storage_code", "quantity",
                  "logistics_comment", "request_no"]
STOCK_UNIT_COLUMNS = ["project_element", "material_name", "warehouse", "batch", "unit_no", "quantity",
                      "asset_id", "asset_name"]

# Units generated from one stock line per array; a line of n units becomes
# ceil(n / UNIT_CHUNK) small arrays instead of one array of n elements.
UNIT_CHUNK = 4096


def _at(c: str, value: str | None) -> Column:
    return F.lit(True) if value is None else (F.col(c) == F.lit(value))


def site_assets(assets: DataFrame, site: str | None = None, name_pattern: str = "") -> DataFrame:
    """Main asset records at a site (or all), whose name matches ``name_pattern``.

    The empty pattern still drops rows with a null name.
    """
    return (assets.where(is_main_record("sub_number") & _at("site", site)
                         & regex_search("asset_name", name_pattern))
            .select(*ASSET_COLUMNS))


class UnknownContractor(KeyError):
    """Raised when a contractor is not in the contractors table."""


def contractor_codes(contractors: DataFrame, contractor: str) -> list[str]:
    """The storage codes of one contractor (its pattern holds codes joined by '|')."""
    rows = contractors.where(F.col("contractor") == F.lit(contractor)).limit(2).collect()
    if not rows:
        raise UnknownContractor(contractor)
    return [c for c in rows[0].storage_pattern.split("|") if c != ""]


def any_code(c: str, codes: Sequence[str]) -> Column:
    """The column contains any of the codes, ignoring case; null contains nothing."""
    test = F.lit(False)
    for code in codes:
        test = test | contains_ci(c, code)
    return test


def site_returns(returns: DataFrame, codes: Sequence[str], site: str | None = None) -> DataFrame:
    """Return lines at a site (or all) whose storage code contains one of the contractor's codes."""
    return returns.where(_at("site", site) & any_code("storage_code", codes)).select(*RETURN_COLUMNS)


def site_balance(assets_rows: DataFrame, returns_rows: DataFrame) -> DataFrame:
    """Assets and returns of a site stacked with a section label, never joined."""
    a = assets_rows.select(F.lit("assets").alias("section"), *ASSET_COLUMNS)
    r = returns_rows.select(F.lit("returns").alias("section"), *RETURN_COLUMNS)
    cols = ["section", "asset_id", "asset_name", "batch", "site", "destination", "storage_code",
            "quantity", "logistics_comment", "request_no"]
    return a.unionByName(r, allowMissingColumns=True).select(
        *[F.col(c).cast("decimal(18,3)") if c == "quantity" else F.col(c) for c in cols])


def json_records(balance: DataFrame) -> DataFrame:
    """Each balance row as one JSON object text, nulls written as null, Cyrillic unescaped."""
    rec = F.to_json(F.struct(*[F.col(c) for c in balance.columns]), {"ignoreNullFields": "false"})
    return balance.select("site", rec.alias("record"))


def storage_owners(returns: DataFrame, contractors: DataFrame) -> DataFrame:
    """Distinct (storage_code, contractor) where the code contains one of the contractor's codes, ignoring case."""
    codes = contractors.select("contractor", F.explode(F.split("storage_pattern", "[|]")).alias("code")).where("code != ''")
    return containing(returns.select("storage_code").distinct(), "storage_code", codes, "code").select(
        "storage_code", "contractor").distinct()


def returns_by_contractor(returns: DataFrame, contractors: DataFrame) -> DataFrame:
    """Return lines and quantities per (contractor, site), all contractors in one pass.

    Lines are summed per storage code before the codes meet their contractors;
    a line counts for every contractor whose codes it contains.
    """
    per_code = returns.groupBy("storage_code", "site").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    return per_code.join(storage_owners(returns, contractors), "storage_code").groupBy("contractor", "site").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").cast("decimal(18,3)").alias("quantity"))


def returns_not_in_ledger(returns: DataFrame, assets: DataFrame) -> DataFrame:
    """Return lines numbered with 12 digits whose number is on no row of the ledger export."""
    rid = F.trim("asset_id")
    lines = returns.where(rid.rlike("^[0-9]{12}$")).withColumn("_id", rid)
    booked = assets.select(F.trim("asset_id").alias("_id")).where(F.col("_id").isNotNull())
    return lines.join(booked, "_id", "left_anti").select("source_file", "asset_id", "site", "storage_code",
                                                         "request_no")


def book_value_by_site(assets: DataFrame) -> DataFrame:
    """Book and acquisition value of main assets per (site, asset class)."""
    main = assets.where(is_main_record("sub_number")).withColumn("site", site_key("site"))
    return main.groupBy("site", "asset_class").agg(
        F.count(F.lit(1)).alias("assets"), F.sum("book_value").alias("book_value_total"),
        F.sum("acquisition_value").alias("acquisition_total"))


def asset_age_profile(assets: DataFrame) -> DataFrame:
    """Main assets per (asset class, capitalization year): count, book and acquisition value.

    A null date or class is its own group, so every main record is counted.
    """
    main = assets.where(is_main_record("sub_number"))
    return main.groupBy("asset_class", F.year("capitalized_on").alias("capitalized_year")).agg(
        F.count(F.lit(1)).alias("assets"), F.sum("book_value").alias("book_value_total"),
        F.sum("acquisition_value").alias("acquisition_total"))


# ---------------------------------------------------------------------------
# Stock
# ---------------------------------------------------------------------------

def typed_scan(stock: DataFrame) -> DataFrame:
    """Stock lines with the quantity text typed as decimal(18,3), keeping the raw text."""
    return stock.select("source_file", "warehouse", "batch", "material_name",
                        F.col("quantity").alias("quantity_text"), typed_quantity("quantity").alias("quantity"))


def stock_lines(stock: DataFrame, warehouse: str | None = None, name_pattern: str = "") -> DataFrame:
    """Stock lines of a warehouse (or all) whose material matches, with their unit count."""
    return (stock.where(_at("warehouse", warehouse) & regex_search("material_name", name_pattern))
            .withColumn("_units", unit_count("quantity")))


def rejected_stock_lines(lines: DataFrame) -> DataFrame:
    """Lines whose quantity is not a whole number of at least 0, with the raw text and a reason."""
    q = typed_quantity("quantity")
    reason = (F.when(F.col("quantity").isNull(), "null_quantity")
              .when(q.isNull(), "unreadable_quantity")
              .when(q < 0, "negative_quantity")
              .otherwise("fractional_quantity"))
    return lines.where(F.col("_units").isNull()).select(
        "source_file", "project_element", "material_name", "warehouse", "batch",
        F.col("quantity").alias("quantity_text"), reason.alias("reason"))


def expand_units(lines: DataFrame, n_col: str = "_units") -> DataFrame:
    """One row per unit: a line of n units gives rows unit_no 1..n (n > 0 only).

    Units are generated in chunks of at most UNIT_CHUNK, so no single array
    grows with the quantity.
    """
    n = F.col(n_col)
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / UNIT_CHUNK).cast("bigint"))
    step1 = lines.where(n > 0).select("*", F.explode(chunks).alias("_chunk"))
    first = F.col("_chunk") * UNIT_CHUNK + 1
    last = F.least(n, first + UNIT_CHUNK - 1)
    return step1.select("*", F.explode(F.sequence(first, last)).alias("unit_no")).drop("_chunk")


def paired_stock(lines: DataFrame, assets: DataFrame) -> DataFrame:
    """Valid stock lines paired with the same location's main assets of the same batch, as lines of ``_units`` units.

    Each line pairs with every main record whose batch equals its batch and
    whose site equals its warehouse; null batches never pair; unpaired lines
    stay. Null text is then filled with the stock marker. A batch with a large
    share of all stock or assets is spread over several tasks.
    """
    main = (assets.where(is_main_record("sub_number") & F.col("batch").isNotNull())
            .select(F.col("batch"), F.col("site").alias("warehouse"), "asset_id", "asset_name"))
    paired = spread_left_join(lines.where(F.col("_units") > 0), main, ["batch", "warehouse"])
    texts = ["project_element", "material_name", "warehouse", "batch", "asset_id", "asset_name"]
    return paired.select(*texts, "_units").na.fill(STOCK_MARKER, subset=texts)


def as_units(lines: DataFrame) -> DataFrame:
    """One row per unit of paired stock lines, with the columns that other tables added to the lines at the end."""
    more = [c for c in lines.columns if c not in (*STOCK_UNIT_COLUMNS, "_units")]
    return expand_units(lines).withColumn("quantity", F.lit(1).cast("bigint")).select(
        *[F.col(c).cast("bigint") if c == "unit_no" else c for c in STOCK_UNIT_COLUMNS], *more)


def stock_units(lines: DataFrame, assets: DataFrame) -> DataFrame:
    """Valid stock lines paired with assets (see :func:`paired_stock`), then one row per unit."""
    return as_units(paired_stock(lines, assets))


def warehouse_stock_summary(stock: DataFrame) -> DataFrame:
    """Per (warehouse, material): lines, units the lines expand to, and rejected lines."""
    u = unit_count("quantity")
    return stock.groupBy("warehouse", "material_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(u > 0, u)), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.when(u.isNull(), 1)).alias("rejected"))


def stock_movements(units: DataFrame, removals: DataFrame) -> DataFrame:
    """Stock units with every reported transfer of the same asset number; the marker never joins."""
    moves = removals.select(F.col("asset_id").alias("_aid"), "source_file", "source_row", "origin",
                            "destination")
    # Units without an asset number stay out of the join: their null keys would all meet in one task.
    numbered = F.col("asset_id") != F.lit(STOCK_MARKER)
    columns = [*STOCK_UNIT_COLUMNS, "source_file", "source_row", "origin", "destination"]
    joined = units.where(numbered).withColumn("_aid", F.col("asset_id")).join(moves, "_aid", "left").select(*columns)
    return joined.unionByName(units.where(~numbered).select(*STOCK_UNIT_COLUMNS), allowMissingColumns=True)


def stock_installs(stock: DataFrame, installs: DataFrame) -> DataFrame:
    """Stock rows with every install line of the same material name; rows without one stay.

    ``stock`` may hold paired lines, to be expanded into units afterwards, so
    that lines and not units are joined. A common material is spread over
    several tasks.
    """
    lines = installs.where(F.col("material_name").isNotNull()).select(
        "material_name", "source_file", "source_row", F.col("site").alias("install_site"),
        F.col("quantity").alias("installed_quantity"))
    return spread_left_join(stock, lines, ["material_name"]).select(
        *stock.columns, "source_file", "source_row", "install_site", "installed_quantity")


def installs_vs_stock(installs: DataFrame, stock: DataFrame) -> DataFrame:
    """Per material name: quantity installed as new versus units held in stock."""
    inst = (installs.where(F.col("material_name").isNotNull()).groupBy("material_name")
            .agg(F.sum(typed_quantity("quantity")).alias("installed_quantity")))
    u = unit_count("quantity")
    held = (stock.where(F.col("material_name").isNotNull()).groupBy("material_name")
            .agg(F.sum(F.when(u > 0, u)).alias("stock_units")))
    j = inst.join(held, "material_name", "full")
    return j.select("material_name",
                    F.coalesce("installed_quantity", F.lit(0)).cast("decimal(18,3)").alias("installed_quantity"),
                    F.coalesce("stock_units", F.lit(0)).cast("bigint").alias("stock_units"))


def removal_origin_mismatch(removals: DataFrame, assets: DataFrame) -> DataFrame:
    """Removal lines whose stated origin differs from where the books place the asset."""
    booked = (assets.where(is_main_record("sub_number") & F.col("asset_id").isNotNull())
              .groupBy("asset_id").agg(F.min(site_key("site")).alias("ledger_site")))
    j = removals.join(booked, "asset_id")
    differs = ~site_key("origin").eqNullSafe(F.col("ledger_site")) | F.col("ledger_site").isNull()
    return j.where(differs).select("source_file", "source_row", "asset_id", "origin", "ledger_site")
