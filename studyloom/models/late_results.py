"""Predict which trials will miss their results deadline."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit, log2, struct, when

from studyloom.functions.dates import day
from studyloom.models.fitting import (
    fit_and_reload,
    publish_quality,
    with_hashed_features,
)
from studyloom.operators.relational import lookup_join
from studyloom.operators.staging import stage
from studyloom.plans.results import trials_with_deadline
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

_CATEGORICAL_COLUMNS = ("research_phase", "research_type", "coord_site", "irb_name")
_NUM_FEATURES = 1 << 13

# L2 penalty on the summed loss. It shrinks rare categories towards the mean and has less effect as the data grows.
_REGULARIZATION = 5.0


def late_results_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each trial's probability of missing its results deadline, by logistic regression on protocol features.

    Deadlines before the year before last form the training set, later past deadlines form the test set, and future
    ones are only scored. The test AUC is published alongside a baseline that uses each institute's miss rate.
    """
    run = Run(spark, source, settings)
    model_name = "late_results_model"
    deadline = F.col("deadline")
    is_past = F.col("deadline") < run.today
    data_split = when(
        deadline < day(date(run.settings.as_of.year - 2, 1, 1)), "train"
    ).when(is_past, "test")
    trials = stage(
        trials_with_deadline(run, *_CATEGORICAL_COLUMNS, "plannedEnrollment")
        .withColumn("data_split", data_split.otherwise("score"))
        .withColumn("missed", when(is_past, F.col("standing") != "on_time"))
        .withColumn("label", F.col("missed").cast("double"))
    )
    is_training = F.col("data_split") == "train"
    training_size, n_missed = (
        trials.filter(is_training).select(count("*"), count_if("missed")).first()
    )
    miss_rate = n_missed / training_size if training_size else 0.5

    if 0 < n_missed < training_size:
        planned = F.col("plannedEnrollment")
        features = {column: F.col(column) for column in ("ic", *_CATEGORICAL_COLUMNS)}
        features["size"] = when(planned > 0, log2(planned / 64)).otherwise(0.0)
        featurized = with_hashed_features(trials, features, _NUM_FEATURES)
        regression = LogisticRegression(
            regParam=_REGULARIZATION / training_size, standardization=False, tol=1e-5
        )
        model = fit_and_reload(
            run, model_name, regression, featurized.filter(is_training)
        )
        scored = model.transform(featurized).withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = trials.withColumn("risk", lit(miss_rate))
    scored = stage(
        scored.select("protocol_number", "ic", "data_split", "missed", "label", "risk")
    )

    institute_rates = (
        trials.filter(is_training)
        .groupBy("ic")
        .agg(avg("label").alias("institute_rate"))
    )
    institute_key = struct("ic").alias("institute")
    test_df = lookup_join(
        scored.filter("data_split = 'test'").select(institute_key, "label", "risk"),
        institute_rates.select(institute_key, "institute_rate"),
        "institute",
    )
    test_df = stage(test_df.fillna(miss_rate, "institute_rate"))
    aucs = [
        BinaryClassificationEvaluator(rawPredictionCol=col).evaluate(test_df)
        for col in ("risk", "institute_rate")
    ]
    publish_quality(run, model_name, test_df, "area_under_roc", *map(lit, aucs))
    return scored.drop("ic", "label")
