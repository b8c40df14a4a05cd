"""Book-versus-observed reconciliation.

For every rule and site: how many units the network reports, how many assets
the books hold, and the difference. All rules run in one plan:

1. each side is pre-aggregated to (site, name) counts, so a hot site or a hot
   name becomes one row per group before anything else happens;
2. the (site, name) groups are tested against all rules in one projection
   (literal regexes, see :mod:`ledgerlens.operators.rules`) and re-counted per
   (rule, site);
3. the two sides are full-joined on (rule, site), already co-partitioned, and
   a semi join with the per-rule totals drops rules that matched nothing on
   one side.

The number of scans does not grow with the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import contains_ci, entry_lookup, is_main_record, leftmost_label, site_key, strip_space
from ledgerlens.operators.rules import Rule, containing, lookup, tag_matches

HOME_REGION = "NS"


def ledger_side(assets: DataFrame, region: str = HOME_REGION, by: Sequence[str] = ()) -> DataFrame:
    """Main records whose site contains the region code in any case: (*by, site, name, asset_id)."""
    return assets.where(is_main_record("sub_number") & contains_ci("site", region)).select(
        *by, "site", F.col("asset_name").alias("name"), "asset_id")


def radio_observed_side(units: DataFrame, region: str = HOME_REGION, by: Sequence[str] = ()) -> DataFrame:
    """Units whose region, trimmed and upper-cased, is the region code: (*by, site, name)."""
    return units.where(site_key("region") == F.lit(region.upper())).select(
        *by, "site", F.col("unit_type").alias("name"))


def transport_observed_side(units: DataFrame) -> DataFrame:
    """Chassis and boards, named by board type, else chassis type; all-null rows skipped."""
    blank = F.col("site").isNull() & F.col("chassis_type").isNull() & F.col("board_type").isNull()
    return units.where(~blank).select("site", F.coalesce("board_type", "chassis_type").alias("name"))


@dataclass
class Reconciliation:
    result: DataFrame  # rule_idx, rule_name, site, observed_count, ledger_count, discrepancy
    hits: DataFrame  # rule_idx, ledger_rows, observed_rows (matched rows, before any drop)


def reconcile(ledger: DataFrame, observed: DataFrame, rules: Sequence[Rule],
              by: Sequence[str] = ()) -> Reconciliation:
    """Per rule and site, observed units versus booked assets.

    ``ledger`` has columns site, name, asset_id; ``observed`` has site, name.
    A row counts under every rule whose pattern it matches. ledger_count counts
    matching rows with an asset number. Rows with a null site are dropped after
    matching. A rule yields rows only if it matched a row on both sides; then
    every site of either side appears, a missing side counting 0.

    ``by`` names columns of both sides that split them into independent runs
    (such as one run per snapshot pair): every count, gate and join is also
    keyed by them, so many runs share one plan and one scan of each side.
    """
    by = list(by)
    lgroups, ogroups = _named_groups(ledger, observed, by)
    compared = _compare(tag_matches(lgroups, "name", [(i, r.ledger_pattern) for i, r in enumerate(rules)]),
                        tag_matches(ogroups, "name", [(i, r.observed_pattern) for i, r in enumerate(rules)]),
                        by, "rule_idx", few_rules=not by)
    names = lookup(F.col("rule_idx"), [r.rule_name for r in rules])
    result = compared.result.select(*by, "rule_idx", names.alias("rule_name"), "site", "observed_count",
                                    "ledger_count", "discrepancy")
    return Reconciliation(result, compared.hits)


def reconcile_literals(ledger: DataFrame, observed: DataFrame, texts: DataFrame) -> DataFrame:
    """Like :func:`reconcile`, with one rule per row of ``texts`` (rule_name), matched as literal text.

    There can be as many rules as the data has distinct texts. Each distinct
    name of either side is matched once; the matches are checkpointed.
    """
    lgroups, ogroups = _named_groups(ledger, observed, [])
    names = lgroups.select("name").unionByName(ogroups.select("name")).distinct().checkpoint()
    matches = containing(names, "name", texts, "rule_name").checkpoint()
    return _compare(lgroups.join(matches, "name"), ogroups.join(matches, "name"), [], "rule_name", few_rules=False).result


def _named_groups(ledger: DataFrame, observed: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows per distinct (site, name), so that each name is matched once per site."""
    return (ledger.where(F.col("name").isNotNull()).groupBy(*by, "site", "name").agg(
                F.count(F.lit(1)).alias("rows"), F.count("asset_id").alias("numbered")),
            observed.where(F.col("name").isNotNull()).groupBy(*by, "site", "name").agg(
                F.count(F.lit(1)).alias("rows")))


def _compare(ledger_hits: DataFrame, observed_hits: DataFrame, by: list[str], rule: str,
             few_rules: bool) -> Reconciliation:
    """Counts per rule and site from the groups that each rule matched on either side."""
    # Per (rule, site), null sites included: the gate needs every matched row.
    lrs = ledger_hits.groupBy(*by, rule, "site").agg(
        F.sum("rows").alias("ledger_rows"), F.sum("numbered").alias("ledger_count"))
    ors = observed_hits.groupBy(*by, rule, "site").agg(F.sum("rows").alias("observed_count"))

    lhits = lrs.groupBy(*by, rule).agg(F.sum("ledger_rows").alias("ledger_rows"))
    ohits = ors.groupBy(*by, rule).agg(F.sum("observed_count").alias("observed_rows"))
    hits = lhits.join(ohits, [*by, rule], "full")

    # Both sides are already hash-partitioned on (rule, site), so the full
    # join adds no exchange. Null sites never pair; they still count towards
    # the rule's gate (the per-rule totals in ``hits``, taken before any row
    # is dropped) and are dropped after the join. The gate has one row per
    # rule. For a list bounded when its rules are collected it is broadcast,
    # so the joined rows are filtered where they are.
    gate = hits.where((F.col("ledger_rows") > 0) & (F.col("observed_rows") > 0)).select(*by, rule)
    if few_rules:
        gate = F.broadcast(gate)
    both = (ors.join(lrs, [*by, rule, "site"], "full")
            .where(F.col("site").isNotNull())
            .join(gate, [*by, rule], "left_semi"))
    obs = F.coalesce("observed_count", F.lit(0)).cast("bigint")
    led = F.coalesce("ledger_count", F.lit(0)).cast("bigint")
    return Reconciliation(both.select(*by, rule, "site", obs.alias("observed_count"), led.alias("ledger_count"),
                                      (obs - led).alias("discrepancy")), hits)


RESULT_COLUMNS = ["rule_name", "site", "observed_count", "ledger_count", "discrepancy"]


def rule_status(validation: DataFrame, hits_by_family: dict[str, tuple[Sequence[Rule], DataFrame]]) -> DataFrame:
    """Per validated rule: rejected, missing_in_ledger, missing_in_observed or ok.

    ``hits_by_family`` maps a family to its accepted rules and the ``hits``
    frame of its reconciliation.
    """
    parts = []
    for family, (rules, hits) in hits_by_family.items():
        entry = lookup(F.col("rule_idx"), [str(r.entry_no) for r in rules]).cast("bigint")
        parts.append(hits.select(F.lit(family).alias("family"), entry.alias("entry_no"),
                                 "ledger_rows", "observed_rows"))
    joined = validation
    if parts:
        allhits = parts[0]
        for p in parts[1:]:
            allhits = allhits.unionByName(p)
        joined = validation.join(allhits, ["family", "entry_no"], "left")
    else:
        joined = validation.withColumn("ledger_rows", F.lit(None)).withColumn("observed_rows", F.lit(None))
    status = (F.when(~F.col("accepted"), "rejected")
              .when(F.coalesce("ledger_rows", F.lit(0)) == 0, "missing_in_ledger")
              .when(F.coalesce("observed_rows", F.lit(0)) == 0, "missing_in_observed")
              .otherwise("ok"))
    return joined.select("family", "entry_no", "rule_name", status.alias("status"))


# ---------------------------------------------------------------------------
# Catalog label counts (the catalog entries as literal text, leftmost match)
# ---------------------------------------------------------------------------

def ledger_label_rows(assets: DataFrame, region: str = HOME_REGION) -> DataFrame:
    """Main records whose site contains the region code exactly as written (upper case)."""
    return assets.where(is_main_record("sub_number") & F.coalesce(F.col("site").contains(region), F.lit(False)))


def ledger_equipment_counts(assets: DataFrame, entries: Sequence[str], region: str = HOME_REGION,
                            by: Sequence[str] = ()) -> DataFrame:
    """Per (*by, site, label): main records whose name holds a catalog entry (label as spelled)."""
    rows = ledger_label_rows(assets, region)
    labelled = rows.select(*by, "site", leftmost_label("asset_name", entries).alias("equipment"))
    return (labelled.where(F.col("equipment").isNotNull())
            .groupBy(*by, "site", "equipment").agg(F.count(F.lit(1)).alias("ledger_count")))


def observed_label_rows(units: DataFrame, region: str = HOME_REGION) -> DataFrame:
    return units.where(site_key("region") == F.lit(region.upper()))


def observed_equipment_counts(units: DataFrame, entries: Sequence[str], region: str = HOME_REGION) -> DataFrame:
    """Per (site, raw unit type) counts of the region's units, then labelled by the catalog.

    Counting happens before labelling, so the regex runs once per group.
    """
    counts = (observed_label_rows(units, region).where(F.col("unit_type").isNotNull())
              .groupBy("site", "unit_type").agg(F.count(F.lit(1)).alias("observed_count")))
    return counts.select("site", "unit_type", "observed_count",
                         leftmost_label("unit_type", entries).alias("equipment"))


def compare_counts(observed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Observed type counts beside ledger label counts on (site, equipment); nulls never match."""
    o = observed.alias("o")
    l_ = ledger.alias("l")
    cond = (F.col("o.site") == F.col("l.site")) & (F.col("o.equipment") == F.col("l.equipment"))
    j = o.join(l_, cond, "full")
    return j.select(
        F.when(F.col("o.observed_count").isNotNull(), F.col("o.site")).otherwise(F.col("l.site")).alias("site"),
        F.when(F.col("o.observed_count").isNotNull(), F.col("o.equipment")).otherwise(F.col("l.equipment")).alias("equipment"),
        F.col("o.unit_type").alias("unit_type"),
        F.col("o.observed_count").cast("bigint").alias("observed_count"),
        F.col("l.ledger_count").cast("bigint").alias("ledger_count"))


def catalog_coverage(ledger_rows: DataFrame, observed_rows: DataFrame, entries: Sequence[str]) -> DataFrame:
    """Share of each side's rows that the catalog labels."""
    def side(df: DataFrame, col: str, source: str) -> DataFrame:
        lab = leftmost_label(col, entries)
        return df.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(lab).alias("labelled")).select(F.lit(source).alias("source"), "rows", "labelled")

    both = side(ledger_rows, "asset_name", "ledger").unionByName(
        side(observed_rows.where(F.col("unit_type").isNotNull()), "unit_type", "observed"))
    share = F.when(F.col("rows") > 0, F.col("labelled") / F.col("rows"))
    return both.select("source", F.col("rows").cast("bigint"), F.col("labelled").cast("bigint"),
                       share.cast("double").alias("share"))


def catalog_shadowing(ledger_rows: DataFrame, observed_rows: DataFrame, entries: Sequence[str]) -> DataFrame:
    """Per catalog entry: rows of each side whose name contains it, and rows it labels.

    A name is labelled by its leftmost entry (the entry listed first at the
    same place), so an entry that rows contain but that labels none of them is
    shadowed by the entries around it; one that no row contains is unused.
    Each side is counted per distinct name first, so every name is tested once
    however many rows repeat it. Entries repeated in the catalog (ignoring
    case) label nothing after their first listing.
    """
    spark = ledger_rows.sparkSession
    positions = spark.createDataFrame(list(enumerate(entries, start=1)), "catalog_position int, entry string")
    def side(df: DataFrame, col: str, source: str) -> DataFrame:
        names = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("name")).agg(
            F.count(F.lit(1)).alias("rows"))
        positions_of = {}
        for i, e in enumerate(entries, start=1):
            positions_of.setdefault(e, i)
        label_pos = entry_lookup(leftmost_label("name", entries), positions_of).cast("int")
        named = names.select("name", "rows", label_pos.alias("label_pos"))
        hits = tag_matches(named, "name", [(i, re.escape(e)) for i, e in enumerate(entries, start=1)],
                           "catalog_position")
        return hits.groupBy("catalog_position").agg(
            F.sum("rows").alias(f"{source}_rows_containing"),
            F.sum(F.when(F.col("label_pos") == F.col("catalog_position"), F.col("rows")).otherwise(0))
            .alias(f"{source}_rows_labelled"))

    ledger = side(ledger_rows, "asset_name", "ledger")
    observed = side(observed_rows, "unit_type", "observed")
    out = positions.join(ledger, "catalog_position", "left").join(observed, "catalog_position", "left")
    counts = ["ledger_rows_containing", "ledger_rows_labelled", "observed_rows_containing", "observed_rows_labelled"]
    out = out.select("catalog_position", "entry", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    containing = F.col("ledger_rows_containing") + F.col("observed_rows_containing")
    labelled = F.col("ledger_rows_labelled") + F.col("observed_rows_labelled")
    status = F.when(containing == 0, "unused").when(labelled == 0, "shadowed").otherwise("used")
    return out.withColumn("status", status)


def unmatched_names_top(ledger_rows: DataFrame, observed_rows: DataFrame, entries: Sequence[str],
                        top: int = 20) -> DataFrame:
    """Per side, the most frequent names the catalog does not label (top-k report)."""
    def side(df: DataFrame, col: str, source: str) -> DataFrame:
        counted = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("name"))
                   .agg(F.count(F.lit(1)).alias("rows")))
        return counted.where(leftmost_label("name", entries).isNull()).select(
            F.lit(source).alias("source"), "name", "rows")

    # Each side is cut to its top rows first (a distributed top-k: every
    # partition keeps its best ``top``), so the ranking window sees ``top``
    # rows per side however many names miss the catalog.
    order = [F.col("rows").desc(), F.col("name").asc()]
    heads = [side(ledger_rows, "asset_name", "ledger").orderBy(*order).limit(top),
             side(observed_rows, "unit_type", "observed").orderBy(*order).limit(top)]
    both = heads[0].unionByName(heads[1])
    w = Window.partitionBy("source").orderBy(*order)
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("source", "rank", "name", F.col("rows").cast("bigint"))


def site_discrepancy_ranking(radio: DataFrame, top: int = 50) -> DataFrame:
    """Sites ranked by the sum of |discrepancy| over radio rules (top-k report)."""
    per_site = radio.groupBy("site").agg(
        F.sum(F.abs("discrepancy")).alias("total"),
        F.count(F.when(F.col("discrepancy") != 0, 1)).alias("rules_off"))
    per_site = per_site.where(F.col("total") > 0)
    w = Window.orderBy(F.col("total").desc(), F.col("site").asc())
    # Ordering a global window is a single task; cut to the top rows first so
    # that task only sees ``top`` rows from each partition.
    head = per_site.orderBy(F.col("total").desc(), F.col("site").asc()).limit(top)
    return head.select(F.row_number().over(w).cast("int").alias("rank"), "site",
                       F.col("total").cast("bigint"), F.col("rules_off").cast("bigint"))


def region_rollup(run: DataFrame) -> DataFrame:
    """Sums by (family, rule, region), (family, region), family and overall."""
    base = run.withColumn("region", F.upper(F.substring("site", 1, 2)))
    cube = base.rollup("family", "region", "rule_name").agg(
        F.sum("observed_count").alias("observed_count"), F.sum("ledger_count").alias("ledger_count"),
        F.sum("discrepancy").alias("discrepancy"), F.grouping_id().alias("gid"))
    # rollup(family, region, rule_name): gid 0 = all three, 1 = (family, region), 3 = family, 7 = total.
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return cube.select(level.cast("int").alias("level"), "family", "rule_name", "region",
                       F.col("observed_count").cast("bigint"), F.col("ledger_count").cast("bigint"),
                       F.col("discrepancy").cast("bigint"))


def trim_upper(c):
    return F.upper(strip_space(c))
