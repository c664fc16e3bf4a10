"""Predict each study's expected enrollment to date."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    trim,
    when,
)

from studyloom.functions.dates import us_date
from studyloom.models.fitting import (
    fit_and_reload,
    publish_quality,
    split_by_last_digit,
    with_hashed_features,
)
from studyloom.operators.staging import stage
from studyloom.plans import inputs
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

_CATEGORICAL_COLUMNS = (
    "tracker_accrual_status",
    "accrual_inst",
    "research_phase",
    "study_type",
)
_DATE_COLUMNS = ("start_date_of_study", "primary_completion_date")

# Few enough features for the regression to be solved in a single pass over the data.
_NUM_FEATURES = 1 << 10

# L2 penalty on the summed loss. It shrinks rare categories towards the mean and has less effect as the data grows.
_REGULARIZATION = 2.0


def _feature_columns(today: Column) -> dict[str, Column]:
    start, end = map(us_date, _DATE_COLUMNS)
    elapsed_days = datediff(least(greatest(today, start), end), start)
    elapsed_fraction = when(end > start, elapsed_days / datediff(end, start))
    return {
        **{name: trim(name) for name in _CATEGORICAL_COLUMNS},
        "tenths_elapsed": coalesce(
            floor(elapsed_fraction * 10).cast("string"), lit("unknown")
        ),
        "size": log1p("plannedEnrollment"),
    }


def enrollment_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict enrollment for each study with a planned enrollment, to detect slow accrual and impute missing counts.

    A ridge regression predicts the log ratio of actual to planned enrollment from the study's status, type and
    fraction of time elapsed. Its test error is published alongside a baseline that uses the overall fill rate.
    """
    run = Run(spark, source, settings)
    model_name = "enrollment_model"
    current = col("currentEnrollment")
    planned = col("plannedEnrollment")
    is_training = col("data_split") == "train"
    studies = stage(
        inputs.protocol_rows(
            run,
            *_CATEGORICAL_COLUMNS,
            *_DATE_COLUMNS,
            "currentEnrollment",
            "plannedEnrollment",
        )
        .filter(planned > 0)
        .withColumn(
            "data_split",
            split_by_last_digit("protocol_number", current.isNull() | (current < 0)),
        )
    )
    training_size, fill_rate = (
        studies.filter(is_training)
        .select(count("*"), F.sum(current) / F.sum(planned))
        .first()
    )

    expected = planned.cast("double")
    if training_size:
        featurized = with_hashed_features(
            studies, _feature_columns(run.today), _NUM_FEATURES
        )
        training = featurized.filter(is_training).withColumn(
            "label", log1p(current) - log1p(planned)
        )
        regression = LinearRegression(
            solver="normal",
            regParam=_REGULARIZATION / training_size,
            standardization=False,
        )
        studies = fit_and_reload(run, model_name, regression, training).transform(
            featurized
        )
        expected = greatest(expm1(col("prediction") + log1p(planned)), lit(0.0))
    predicted = studies.withColumn("expected_enrollment", expected)
    scored = stage(
        predicted.select(
            "protocol_number", "data_split", current, planned, "expected_enrollment"
        )
    )

    predictions = col("expected_enrollment"), planned * lit(fill_rate)
    errors = [
        avg(F.abs(log1p(prediction) - log1p(current))) for prediction in predictions
    ]
    publish_quality(
        run, model_name, scored.filter("data_split = 'test'"), "mean_log_error", *errors
    )
    return scored.drop("plannedEnrollment")
