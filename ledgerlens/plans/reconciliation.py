"""Reconciliation plans over a data folder: each function takes (spark, data_dir).

They choose the newest ledger export and hardware dump, validate the rule
lists, and run the operators of :mod:`ledgerlens.operators.reconcile`.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import reconcile as C
from ledgerlens.operators import rules as R
from ledgerlens.plans.context import RunInputs
from ledgerlens.plans.storage import default_store, store as store_table, store_merged, write_partitions
from ledgerlens.sources import snapshots as S
from ledgerlens.sources.tables import Tables


def _radio(inp: RunInputs, assets: S.Snapshot | None = None, dump: S.Snapshot | None = None) -> C.Reconciliation:
    return C.reconcile(C.ledger_side(inp.assets(assets)), C.radio_observed_side(inp.units(dump)), inp.radio_rules)


def _transport(inp: RunInputs) -> C.Reconciliation:
    return C.reconcile(C.ledger_side(inp.assets()), C.transport_observed_side(inp.transport()),
                       inp.transport_rules)


def reconcile_radio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog pattern and site: radio units observed versus assets booked."""
    return _radio(RunInputs(spark, data_dir)).result.select(*C.RESULT_COLUMNS)


def reconcile_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transport rule and site: chassis and boards observed versus assets booked."""
    return _transport(RunInputs(spark, data_dir)).result.select(*C.RESULT_COLUMNS)


def reconcile_generated_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radio reconciliation with one literal rule per distinct observed unit type."""
    inp = RunInputs(spark, data_dir)
    types = (C.observed_label_rows(inp.units()).where(F.col("unit_type").isNotNull())
             .select(C.trim_upper("unit_type").alias("rule_name")).distinct())
    return C.reconcile_literals(C.ledger_side(inp.assets()), C.radio_observed_side(inp.units()), types).select(
        *C.RESULT_COLUMNS)


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rule lists, each entry accepted or rejected with a reason."""
    t = Tables(spark, data_dir)
    return R.validate_rules(R.radio_rule_rows(t.hw_catalog), R.transport_rule_rows(t.match_rules))


def rule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule of both families: reconciled, or why it yielded no rows."""
    inp = RunInputs(spark, data_dir)
    radio, transport = _radio(inp), _transport(inp)
    return C.rule_status(inp.validation, {R.RADIO: (inp.radio_rules, radio.hits),
                                          R.TRANSPORT: (inp.transport_rules, transport.hits)})


def _run_rows(inp: RunInputs) -> tuple[DataFrame, C.Reconciliation, C.Reconciliation]:
    radio, transport = _radio(inp), _transport(inp)
    rows = radio.result.select(F.lit(R.RADIO).alias("family"), *C.RESULT_COLUMNS).unionByName(
        transport.result.select(F.lit(R.TRANSPORT).alias("family"), *C.RESULT_COLUMNS))
    return rows, radio, transport


def reconciliation_run(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Scheduled end-to-end reconciliation that stores its results and rule statuses.

    Stored under ``store_dir``: ``results`` partitioned by (family, rule_name),
    replacing only the rules this run reports; ``statuses`` and ``rejected``
    partitioned by the run's snapshot pair. Every write replaces partitions, so
    a run stopped midway and restarted leaves the same tables as one clean run.
    Returns the stored results of this run: its exports, dump and rule lists.
    """
    inp = RunInputs(spark, data_dir)
    store = store_dir or default_store(spark, "reconciliation_run", data_dir)
    rows, radio, transport = _run_rows(inp)
    tag = [F.lit(inp.assets_export.date).alias("export_date"), F.lit(inp.dump.tag).alias("week_tag")]
    rules = hashlib.sha1(repr((inp.radio_rules, inp.transport_rules)).encode()).hexdigest()
    run_key = F.lit(f"{inp.assets_export.name}|{inp.dump.name}|{inp.transport_export.name}|{rules}").alias("run_key")
    stored = store_table(rows.select("*", *tag, run_key), f"{store}/results", ["family", "rule_name"])
    status = C.rule_status(inp.validation, {R.RADIO: (inp.radio_rules, radio.hits),
                                            R.TRANSPORT: (inp.transport_rules, transport.hits)})
    write_partitions(status.select("*", *tag, run_key), f"{store}/statuses", ["run_key"])
    write_partitions(inp.validation.where(~F.col("accepted")).select("*", run_key), f"{store}/rejected", ["run_key"])
    return stored.where(F.col("run_key") == run_key).select(
        "family", "rule_name", "site", F.col("observed_count").cast("bigint"),
        F.col("ledger_count").cast("bigint"), F.col("discrepancy").cast("bigint"))


def replace_rule_results(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                         history: list[tuple[S.Snapshot, S.Snapshot]] | None = None) -> DataFrame:
    """A stored radio result table where each run replaces only the rules it reports.

    ``history`` lists (ledger export, dump) pairs to run in order; by default
    the second-newest pair, then the newest. Results are partitioned by rule,
    and the write replaces exactly the partitions of the reported rules.
    """
    inp = RunInputs(spark, data_dir)
    store = store_dir or default_store(spark, "replace_rule_results", data_dir)
    if history is None:
        exports, dumps = inp.asset_exports, inp.dumps
        history = []
        if len(exports) >= 2 and len(dumps) >= 2:
            history.append((exports[-2], dumps[-2]))
        history.append((exports[-1], dumps[-1]))
    stored = None
    for export, dump in history:
        res = _radio(inp, export, dump).result.select(*C.RESULT_COLUMNS, F.lit(export.date).alias("as_of"))
        stored = store_rule_results(res, f"{store}/radio")
    return stored.select(
        "rule_name", "site", F.col("observed_count").cast("bigint"), F.col("ledger_count").cast("bigint"),
        F.col("discrepancy").cast("bigint"), "as_of")


def store_rule_results(result: DataFrame, path: str) -> DataFrame:
    """Replace the stored rows of every rule present in ``result``; other rules keep theirs."""
    return store_merged(result, path, ["rule_name"])


def export_dump_pairs(inp: RunInputs) -> list[tuple[S.Snapshot, S.Snapshot]]:
    """Each valid ledger export with the newest tagged dump whose ISO week ends on or before its date."""
    dumps = [(d, _week_end(d.tag)) for d in inp.dumps]
    pairs = []
    for export in inp.asset_exports:
        before = [d for d, end in dumps if end <= export.date]
        if before:
            pairs.append((export, before[-1]))
    return pairs


def radio_per_export(inp: RunInputs) -> DataFrame | None:
    """Radio reconciliation of every (ledger export, earlier dump) pair, in one plan.

    Each side is scanned once for all the snapshots it needs and tagged with
    its pair through a join with the pair index (one row per export, a
    bounded table); the engine then keys every count, gate and join by the
    export, so adding exports adds rows, not plan branches. A dump serving
    several exports is joined to each of them. Returns None when no export
    has an earlier dump.
    """
    pairs = export_dump_pairs(inp)
    if not pairs:
        return None
    index = inp.spark.createDataFrame([(e.name, e.date, d.name) for e, d in pairs],
                                      "export_file string, export_date date, pair_dump string")
    assets = (inp.t.asset_ledger.where(F.col("source_file").isin([e.name for e, _ in pairs]))
              .join(F.broadcast(index.select("export_file")), F.col("source_file") == F.col("export_file")))
    units = (inp.t.radio_units.where(F.col("dump_file").isin(sorted({d.name for _, d in pairs})))
             .join(F.broadcast(index.select("export_file", "pair_dump")), F.col("dump_file") == F.col("pair_dump")))
    by = ["export_file"]
    rec = C.reconcile(C.ledger_side(assets, by=by), C.radio_observed_side(units, by=by), inp.radio_rules, by=by)
    return rec.result.join(F.broadcast(index), "export_file").select(
        "export_date", F.col("pair_dump").alias("dump_file"), *C.RESULT_COLUMNS)


def reconciliation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radio totals per rule for every ledger export, paired with the newest dump before it.

    A dump precedes an export when its ISO week ends (Sunday) on or before the
    export date. All pairs run in one plan (see :func:`radio_per_export`).
    """
    res = radio_per_export(RunInputs(spark, data_dir))
    if res is None:
        return spark.createDataFrame([], "export_date date, dump_file string, rule_name string, sites bigint, "
                                         "observed_total bigint, ledger_total bigint, abs_discrepancy bigint")
    out = res.groupBy("export_date", "dump_file", "rule_name").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("observed_count").alias("observed_total"),
        F.sum("ledger_count").alias("ledger_total"), F.sum(F.abs("discrepancy")).alias("abs_discrepancy"))
    return out.select("export_date", "dump_file", "rule_name",
                      *[F.col(c).cast("bigint").alias(c) for c in
                        ("sites", "observed_total", "ledger_total", "abs_discrepancy")])


def _week_end(tag: str):
    # Counted from week 1, so that week 53 of a year with 52 weeks is the week after its last.
    year, week = 2000 + int(tag[:2]), int(tag[2:])
    return datetime.date.fromisocalendar(year, 1, 7) + datetime.timedelta(weeks=week - 1)


def ledger_equipment_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Main assets at home-region sites labelled by the catalog, counted per site and label.

    The result is stored tagged with its export date (partition ``export_date``).
    """
    inp = RunInputs(spark, data_dir)
    counts = C.ledger_equipment_counts(inp.assets(), inp.catalog_entries)
    store = store_dir or default_store(spark, "ledger_equipment_counts", data_dir)
    stored = store_table(counts.withColumn("export_date", F.lit(inp.assets_export.date)), store, ["export_date"])
    return (stored.where(F.col("export_date") == F.lit(inp.assets_export.date))
            .select("site", "equipment", F.col("ledger_count").cast("bigint")))


def observed_equipment_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Home-region units of the newest dump per site and raw type, labelled by the catalog.

    The result is stored tagged with its dump week (partition ``week_tag``).
    """
    inp = RunInputs(spark, data_dir)
    counts = C.observed_equipment_counts(inp.units(), inp.catalog_entries)
    store = store_dir or default_store(spark, "observed_equipment_counts", data_dir)
    stored = store_table(counts.withColumn("week_tag", F.lit(inp.dump.tag)), store, ["week_tag"])
    return (stored.where(F.col("week_tag") == F.lit(inp.dump.tag))
            .select("site", "unit_type", F.col("observed_count").cast("bigint"), "equipment"))


def compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed type counts beside ledger label counts for the same site and label."""
    inp = RunInputs(spark, data_dir)
    return C.compare_counts(C.observed_equipment_counts(inp.units(), inp.catalog_entries),
                            C.ledger_equipment_counts(inp.assets(), inp.catalog_entries))


def _coverage_sides(inp: RunInputs) -> tuple[DataFrame, DataFrame]:
    return C.ledger_label_rows(inp.assets()), C.observed_label_rows(inp.units())


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ledger and observed rows that the catalog labels."""
    inp = RunInputs(spark, data_dir)
    return C.catalog_coverage(*_coverage_sides(inp), inp.catalog_entries)


def catalog_shadowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries that label rows, that rows contain but never get as label, or that no row contains."""
    inp = RunInputs(spark, data_dir)
    return C.catalog_shadowing(*_coverage_sides(inp), inp.catalog_entries)


def unmatched_names_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side, the 20 most frequent names no catalog entry labels."""
    inp = RunInputs(spark, data_dir)
    return C.unmatched_names_top(*_coverage_sides(inp), inp.catalog_entries)


def site_discrepancy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 home-region sites whose books and hardware disagree most over radio rules."""
    return C.site_discrepancy_ranking(reconcile_radio(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation sums by family, rule and region with subtotals and a grand total."""
    rows, _, _ = _run_rows(RunInputs(spark, data_dir))
    return C.region_rollup(rows)


def staged_table(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ledger equipment counts of every valid export, stored by export date and read back.

    Each export's write replaces only its own partition. All exports are
    counted in one plan: the ledger is read once for the valid exports and
    tagged with their dates through the export index (one row per export, a
    bounded table).
    """
    inp = RunInputs(spark, data_dir)
    store = store_dir or default_store(spark, "staged_table", data_dir)
    index = spark.createDataFrame([(e.name, e.date) for e in inp.asset_exports],
                                  "export_file string, export_date date")
    assets = (inp.t.asset_ledger.where(F.col("source_file").isin([e.name for e in inp.asset_exports]))
              .join(F.broadcast(index), F.col("source_file") == F.col("export_file")))
    allc = C.ledger_equipment_counts(assets, inp.catalog_entries, by=["export_date"])
    return store_table(allc, store, ["export_date"]).select("export_date", "site", "equipment",
                                            F.col("ledger_count").cast("bigint"))
