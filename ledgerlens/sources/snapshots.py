"""Snapshot selection: which monthly export or weekly dump a plan reads.

Exports carry their date only in the file name (``balance_FA_dd.mm.yyyy.xlsx``),
dumps a year-and-week tag (``hwinv_Wyyww.zip``). Names that do not parse are
never chosen. Choosing the newest snapshot runs one small job over the
``source_file`` column alone (dictionary encoded in Parquet, so cheap); the
chosen name then becomes a literal filter that Spark pushes into the Parquet
scan, where row-group statistics skip the other exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# File-name prefixes of the three export kinds, and the table each comes from.
EXPORT_KINDS: dict[str, tuple[str, str]] = {
    "assets": ("balance_FA_", "asset_ledger"),
    "stock": ("balance_STOCK_", "stock_ledger"),
    "transport": ("transport_hw_", "transport_units"),
}
DUMP_KIND = "dump"
_DATE_PART = r"([0-9]{2}[.][0-9]{2}[.][0-9]{4})"
_DUMP_NAME = r"^hwinv_W([0-9]{2})([0-9]{2})[.]zip$"


class NoSnapshotError(ValueError):
    """Raised when no validly named export or dump exists for a kind."""


def _name_pattern(kind: str) -> str:
    prefix = EXPORT_KINDS[kind][0]
    return "^" + prefix + _DATE_PART + r"[.]xlsx$"


def export_date(name: str | Column, kind: str) -> Column:
    """Date held in an export name of the given kind; null if the name or date is invalid."""
    c = F.col(name) if isinstance(name, str) else name
    text = F.regexp_extract(c, _name_pattern(kind), 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("dd.MM.yyyy")).cast("date"))


def week_tag(name: str | Column) -> Column:
    """'yyww' of a dump named exactly ``hwinv_Wyyww.zip`` with ww in 01..53, else null."""
    c = F.col(name) if isinstance(name, str) else name
    yy = F.regexp_extract(c, _DUMP_NAME, 1)
    ww = F.regexp_extract(c, _DUMP_NAME, 2)
    ok = (yy != "") & (ww.cast("int").between(1, 53))
    return F.when(ok, F.concat(yy, ww))


def dump_year(tag: str | Column) -> Column:
    c = F.col(tag) if isinstance(tag, str) else tag
    return (F.lit(2000) + F.substring(c, 1, 2).cast("int")).cast("int")


def dump_week(tag: str | Column) -> Column:
    c = F.col(tag) if isinstance(tag, str) else tag
    return F.substring(c, 3, 2).cast("int")


def iso_week_start(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ``year`` (week 1 holds January 4th)."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    iso_dow = ((F.dayofweek(jan4) + 5) % 7) + 1  # Monday = 1 .. Sunday = 7
    monday1 = F.date_sub(jan4, (iso_dow - 1).cast("int"))
    return F.date_add(monday1, ((week - 1) * 7).cast("int"))


def export_names(df: DataFrame, kind: str, name_col: str = "source_file") -> DataFrame:
    """Distinct names of validly named exports of one kind, with their dates."""
    return (
        df.select(F.col(name_col).alias("source_file"))
        .distinct()
        .withColumn("export_date", export_date("source_file", kind))
        .where(F.col("export_date").isNotNull())
    )


def dump_names(units: DataFrame) -> DataFrame:
    """Distinct tagged dump names with tag, year and week."""
    return (
        units.select("dump_file")
        .distinct()
        .withColumn("week_tag", week_tag("dump_file"))
        .where(F.col("week_tag").isNotNull())
        .withColumn("year", dump_year("week_tag"))
        .withColumn("week", dump_week("week_tag"))
    )


@dataclass(frozen=True)
class Snapshot:
    name: str
    date: object = None  # datetime.date for exports
    tag: str | None = None  # 'yyww' for dumps


# Largest number of snapshot files listed on the driver; a new one comes monthly or weekly.
MAX_SNAPSHOTS = 100_000


def _bounded_names(df: DataFrame) -> list:
    # One row per snapshot file: bounded by the number of files, and checked.
    rows = df.limit(MAX_SNAPSHOTS + 1).collect()
    if len(rows) > MAX_SNAPSHOTS:
        raise ValueError(f"more than {MAX_SNAPSHOTS} snapshot files")
    return rows


def ordered_exports(df: DataFrame, kind: str) -> list[Snapshot]:
    """All valid exports of a kind in date order (ties by name); one row per export name."""
    rows = _bounded_names(export_names(df, kind).orderBy("export_date", "source_file"))
    return [Snapshot(r.source_file, r.export_date) for r in rows]


def ordered_dumps(units: DataFrame) -> list[Snapshot]:
    """All tagged dumps in (year, week) order."""
    rows = _bounded_names(dump_names(units).orderBy("year", "week"))
    return [Snapshot(r.dump_file, None, r.week_tag) for r in rows]


def rows_of(df: DataFrame, snapshot: Snapshot, name_col: str = "source_file") -> DataFrame:
    """Rows of one snapshot; the equality on a literal reaches the Parquet scan."""
    return df.where(F.col(name_col) == F.lit(snapshot.name))


def latest_snapshot(assets: DataFrame, stock: DataFrame, transport: DataFrame) -> DataFrame:
    """Per export kind, the newest export by the date in its name (kind, source_file, export_date)."""
    parts = []
    for kind, df in (("assets", assets), ("stock", stock), ("transport", transport)):
        names = export_names(df, kind)
        parts.append(names.withColumn("kind", F.lit(kind)))
    allnames = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("kind").orderBy(F.col("export_date").desc(), F.col("source_file").asc())
    return (allnames.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("kind", "source_file", "export_date"))


def latest_archive(units: DataFrame) -> DataFrame:
    """The newest tagged weekly dump (dump_file, year, week)."""
    names = dump_names(units)
    return names.orderBy(F.col("year").desc(), F.col("week").desc()).limit(1).select("dump_file", "year", "week")


def snapshot_manifest(assets: DataFrame, stock: DataFrame, transport: DataFrame,
                      units: DataFrame) -> DataFrame:
    """Every export and dump name with its kind, parsed date or tag, validity and row count."""
    parts = []
    for kind, df in (("assets", assets), ("stock", stock), ("transport", transport)):
        counted = df.groupBy(F.col("source_file")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(
            F.lit(kind).alias("kind"), "source_file",
            export_date("source_file", kind).alias("export_date"),
            F.lit(None).cast("string").alias("week_tag"), "rows"))
    dumps = units.groupBy(F.col("dump_file").alias("source_file")).agg(F.count(F.lit(1)).alias("rows"))
    parts.append(dumps.select(
        F.lit(DUMP_KIND).alias("kind"), "source_file",
        F.lit(None).cast("date").alias("export_date"),
        week_tag("source_file").alias("week_tag"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    valid = F.col("export_date").isNotNull() | F.col("week_tag").isNotNull()
    return out.select("kind", "source_file", "export_date", "week_tag", valid.alias("valid"),
                      F.col("rows").cast("bigint").alias("rows"))


def pending_snapshots(manifest: DataFrame, staged: DataFrame) -> DataFrame:
    """Valid manifest names that have no staged result yet (anti join on kind and name)."""
    valid = manifest.where("valid").select("kind", "source_file", "export_date", "week_tag")
    return valid.join(staged.select("kind", "source_file"), ["kind", "source_file"], "left_anti")
