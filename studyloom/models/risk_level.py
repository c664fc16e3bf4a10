"""Predict a study's ethics risk level from its title."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from studyloom.functions.text import distinct_words
from studyloom.models.fitting import (
    fit_and_reload,
    publish_quality,
    split_by_last_digit,
)
from studyloom.operators.staging import stage, stage_and_count
from studyloom.plans import inputs
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

_NUM_FEATURES = 1 << 16


def risk_level_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict a risk level for every study with a title, by logistic regression on the title words of labelled studies.

    No words are filtered out. Regularization applies to unscaled weights, so rare words such as compound codes get
    little weight. The test accuracy is published alongside a majority-class baseline.
    """
    run = Run(spark, source, settings)
    model_name = "risk_level_model"
    level = col("riskLevel")
    is_training = col("data_split") == "train"
    records = inputs.irb_rows(run, "title", "riskLevel").select(
        "parentStudyID", "title", "riskLevel"
    )
    titled = records.filter("title != ''").distinct()
    data_split = split_by_last_digit("parentStudyID", level.isNull() | (level == ""))
    studies, training_size = stage_and_count(
        titled.withColumn("data_split", data_split), is_training
    )
    if not training_size:
        return studies.withColumn("predicted_level", lit(None).cast("string"))

    stages = [
        StringIndexer(inputCol="riskLevel", outputCol="label"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES),
        LogisticRegression(regParam=0.005, standardization=False, maxIter=40, tol=1e-4),
    ]
    tokenized = studies.withColumn("words", distinct_words("title"))
    indexer, hasher, classifier = fit_and_reload(
        run, model_name, Pipeline(stages=stages), tokenized.filter(is_training)
    ).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_level", labels=indexer.labels
    )
    predicted = label_converter.transform(
        classifier.transform(hasher.transform(tokenized))
    )
    scored = stage(predicted.select(*studies.columns, "predicted_level"))

    predictions = col("predicted_level"), lit(indexer.labels[0])
    accuracies = [avg((prediction == level).cast("int")) for prediction in predictions]
    publish_quality(
        run, model_name, scored.filter("data_split = 'test'"), "accuracy", *accuracies
    )
    return scored
