"""Learn catalog labels from asset names, and predict them where the catalog finds none.

Names the catalog recognises become training rows; the matched catalog code
is cut out of the name first, so the model learns from the words around the
code (the equipment's description), which is what an unlabelled name still
has. IDF-weighted word tokens feed a multinomial logistic regression
(Spark ML, trained on the executors).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import leftmost_entry, leftmost_label

# Name of the feature and model design; stored models of another design are not reused.
MODEL_VERSION = "words-idf-logreg-1"

# Predictions below this probability abstain (predicted_entry is null).
MIN_CONFIDENCE = 0.5


def labelled_names(names: DataFrame, entries: Sequence[str]) -> DataFrame:
    """(normalized_name, label, context): the catalog entry found in the name, and the name without it."""
    label = leftmost_entry("normalized_name", entries)
    found = leftmost_label("normalized_name", entries)
    context = F.when(found.isNotNull(), F.replace(F.col("normalized_name"), found, F.lit(" ")))
    return names.select("normalized_name", label.alias("label"),
                        F.coalesce(context, F.col("normalized_name")).alias("context"))


def _features() -> list:
    words = RegexTokenizer(inputCol="context", outputCol="words", pattern=r"(?U)[\s\p{Punct}]+", minTokenLength=1)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 15)
    idf = IDF(inputCol="tf", outputCol="features")
    return [words, tf, idf]


def train(labelled: DataFrame, max_iter: int = 40) -> PipelineModel:
    """Fit on labelled rows; the returned model maps ``context`` to ``predicted`` and ``probability``."""
    rows = labelled.where(F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="label", outputCol="y").fit(rows)
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=max_iter, regParam=0.01)
    fitted = Pipeline(stages=_features() + [lr]).fit(indexer.transform(rows))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=fitted.stages + [to_label])


def predict(model: PipelineModel, names: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(normalized_name, predicted_entry, confidence) for each name."""
    out = model.transform(names)
    conf = F.array_max(vector_to_array("probability"))
    return out.select("normalized_name", F.when(conf >= min_confidence, F.col("predicted")).alias("predicted_entry"),
                      conf.alias("confidence"))


def holdout_accuracy(labelled: DataFrame, fraction_mod: int = 5) -> float:
    """Accuracy on a held-out fifth of labelled names (chosen by a hash of the name)."""
    lab = labelled.where(F.col("label").isNotNull()).withColumn(
        "_fold", F.pmod(F.xxhash64("normalized_name"), F.lit(fraction_mod)))
    model = train(lab.where(F.col("_fold") != 0))
    test = lab.where(F.col("_fold") == 0)
    pred = predict(model, test, 0.0).join(test.select("normalized_name", "label"), "normalized_name")
    r = pred.agg(F.avg((F.col("predicted_entry") == F.col("label")).cast("double"))).first()[0]
    return float(r or 0.0)
