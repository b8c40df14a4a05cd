"""Analytics plans over a data folder: sketches, name quality, transfer graphs, label model, anomalies."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import graphs as G
from ledgerlens.operators import model as ML
from ledgerlens.operators import quality as Q
from ledgerlens.operators import reports as P
from ledgerlens.plans.context import RunInputs
from ledgerlens.plans.reconciliation import radio_per_export
from ledgerlens.plans.storage import default_store, exists


def approx_distinct_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct serial numbers per region over all tagged dumps."""
    return Q.approx_distinct_serials(RunInputs(spark, data_dir).tagged_units())


def approx_unit_type_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-type spellings making up at least 2% of observed rows."""
    return Q.unit_type_heavy_hitters(RunInputs(spark, data_dir).tagged_units())


def approx_book_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile book value per asset class."""
    return Q.book_value_quantiles(RunInputs(spark, data_dir).assets())


def name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of asset names in the newest ledger export, collapsed and counted."""
    return Q.name_normalization(RunInputs(spark, data_dir).assets())


def fuzzy_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed unit-type spellings mapped to the nearest accepted catalog entry."""
    inp = RunInputs(spark, data_dir)
    return Q.fuzzy_name_match(inp.tagged_units(), inp.accepted_catalog_entries)


def _edges(inp: RunInputs) -> DataFrame:
    intact = P.intact_files(inp.t.report_files)
    return G.transfer_edges(inp.t.report_removals.join(intact, "source_file", "left_semi"))


def site_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of sites and warehouses linked by reported transfers."""
    return G.connected_groups(_edges(RunInputs(spark, data_dir)))


def transfer_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: how many locations its equipment can reach through chains of transfers."""
    return G.reachability(_edges(RunInputs(spark, data_dir)))


def _all_names(inp: RunInputs) -> DataFrame:
    rows = inp.t.asset_ledger.where(F.col("source_file").isin([e.name for e in inp.asset_exports]))
    # Stored first: two distincts in one plan become one, which would fold the name of every row.
    spellings = rows.select("asset_name").distinct().checkpoint()
    return Q.folded_names(spellings).select("normalized_name").distinct()


def name_label_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Catalog labels predicted for asset names the catalog does not recognise.

    The model is trained on the labelled names of all valid exports and stored
    under ``model_dir`` in a folder named after the newest export and a digest
    of the catalog; a stored model for both is reused instead of trained again.
    A stored model counts once its ``done`` mark is written.
    """
    inp = RunInputs(spark, data_dir)
    # Training reads the names several times.
    names = ML.labelled_names(_all_names(inp), inp.accepted_catalog_entries).checkpoint()
    catalog = hashlib.sha256("\n".join(inp.accepted_catalog_entries).encode()).hexdigest()[:16]
    base = model_dir or default_store(spark, "name_label_model", data_dir)
    path = os.path.join(base, f"export={inp.assets_export.date}", f"catalog={catalog}", f"model={ML.MODEL_VERSION}")
    done = os.path.join(path, "done")
    if exists(spark, done):
        model = PipelineModel.load(os.path.join(path, "pipeline"))
    else:
        model = ML.train(names)
        model.write().overwrite().save(os.path.join(path, "pipeline"))
        spark.range(1).write.mode("overwrite").parquet(done)
    return ML.predict(model, names.where(F.col("label").isNull()))


def name_label_holdout_accuracy(spark: SparkSession, data_dir: str) -> float:
    """Share of a held-out fifth of labelled names whose label the model recovers.

    The model is trained on the other four fifths, with the matched code cut
    out of every name, so it is judged on the words around the code only.
    """
    inp = RunInputs(spark, data_dir)
    return ML.holdout_accuracy(ML.labelled_names(_all_names(inp), inp.accepted_catalog_entries))


def discrepancy_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-region sites whose latest radio gap is unusual against their own history.

    Every valid ledger export is paired with the newest dump whose ISO week
    ends on or before it; per site, the gap is the sum of absolute
    discrepancies over all radio rules, so that surplus and missing units of
    different types do not cancel.
    """
    res = radio_per_export(RunInputs(spark, data_dir))
    if res is None:
        raise ValueError("no ledger export has an earlier dump")
    per_site = res.groupBy("export_date", "site").agg(F.sum(F.abs("discrepancy")).alias("gap"))
    return Q.discrepancy_anomaly(per_site)
