"""Predict how many days a job takes to close, using features available at approval time."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    when,
)

from hireloom.functions.columns import all_not_null
from hireloom.functions.dates import days_between
from hireloom.learning import training
from hireloom.learning.training import (
    SCORE,
    TEST,
    TRAIN,
    EvaluationResult,
    filter_split,
)
from hireloom.sources.scratch import materialize
from hireloom.sources.stores import FolderStore

# Statuses, comments, and hold and closing dates are set later and would cause target leakage.
JOB_FEATURES = (
    "job_title",
    "job_posting_function",
    "job_posting_type",
    "requisition_type",
    "pay_grade",
    "region",
    "tier",
)

# L2 penalty on the summed loss, so it shrinks weights of rare values and weakens with more data.
L2_PENALTY = 20.0
MAX_ITERATIONS = 25


def build_closing_examples(jobs: DataFrame, test_start: date) -> DataFrame:
    """Return one row per approved job with its features, split and duration (if closed)."""
    days = days_between("date_job_opened", "date_job_closed")
    split = when(
        days >= 0, training.split_by_date("date_job_opened", test_start)
    ).otherwise(SCORE)
    return jobs.filter(all_not_null("job_req_id", "date_job_opened")).select(
        "job_req_id",
        split.alias("split"),
        when(days >= 0, days).alias("actual_days"),
        floor(log2("seats")).alias("size_class"),
        *JOB_FEATURES,
    )


def predict_time_to_close(examples: DataFrame, store: FolderStore) -> DataFrame:
    """Fit a linear regression, save it and its test metrics to `store`, and score all examples.

    Durations are long-tailed. Fitting the log-transformed duration approximates the median, which
    minimizes absolute error.
    """
    examples = materialize(
        examples.withColumn("label", log1p("actual_days")), "examples"
    )
    train = filter_split(examples, TRAIN)
    train_count, mean_days = train.agg(count("*"), avg("actual_days")).first()
    if train_count:
        hasher = training.build_feature_hasher([*JOB_FEATURES, "size_class"])
        regression = LinearRegression(
            regParam=L2_PENALTY / train_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        model = training.fit_and_save(
            Pipeline(stages=[hasher, regression]), train, store
        )
        days = greatest(expm1("prediction"), lit(0.0))
        predictions = model.transform(examples).withColumn("predicted_days", days)
    else:
        predictions = examples.withColumn("predicted_days", lit(0.0))

    metrics = filter_split(predictions, TEST).agg(
        count("*"),
        avg(F.abs(col("predicted_days") - col("actual_days"))),
        avg(F.abs(lit(mean_days) - col("actual_days"))),
    )
    training.report_evaluation(
        EvaluationResult("mean_absolute_error", *metrics.first()), store
    )
    return predictions.select("job_req_id", "split", "actual_days", "predicted_days")
