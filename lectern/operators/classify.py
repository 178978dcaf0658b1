"""Text classifier for the literary universe, trained with MLlib.

No pre-trained model ships with the data, so a Naive Bayes model over
hashed word-presence features is trained from the human labels.  Hashing (rather than a fitted vocabulary) makes a text's
features, and so its label, independent of the other rows scored with it.

Smoothing is light on purpose: with 2^18 hashed features, add-one smoothing
gives every class a denominator dominated by the feature count, so a class
with fewer training texts loses on every common word and is never
predicted.  Presence (not counts) keeps long texts and frequent function
words from drowning the distinctive names.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.labels import UNIVERSES
from lectern.functions.text import TOKEN_PATTERN

NUM_FEATURES = 1 << 18
SMOOTHING = 0.05


def classifier_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=NUM_FEATURES, binary=True),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw", smoothing=SMOOTHING,
                   modelType="multinomial"),
    ])


def train_classifier(labeled: DataFrame) -> PipelineModel:
    """Fit on rows of (text, label) with label one of the universes.

    Naive Bayes numbers the classes it meets from 0 without gaps, so only
    universes with examples get a number.
    """
    met = {r["label"] for r in labeled.select("label").distinct().collect()}
    names = [u for u in UNIVERSES if u in met]
    number = F.array_position(F.array(*map(F.lit, names)), F.col("label")) - 1
    fitted = classifier_pipeline().fit(labeled.select("text", number.cast("double").alias("_label")))
    return PipelineModel([*fitted.stages, IndexToString(inputCol="_prediction", outputCol="_universe", labels=names)])


def predict_labels(model: PipelineModel, texts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``universo_literario``; NULL for an empty text."""
    keep = keep or ["id"]
    scored = model.transform(texts.select(*dict.fromkeys([*keep, "text"])))
    label = F.when(F.col("text") == "", F.lit(None).cast("string")).otherwise(F.col("_universe"))
    return scored.select(*keep, label.alias("universo_literario"))
