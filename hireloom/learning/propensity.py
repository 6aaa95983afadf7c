"""Predict an application's hire probability, using features available on the application date."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from hireloom.learning import training
from hireloom.learning.training import TEST, TRAIN, EvaluationResult, filter_split
from hireloom.mart.model import Mart
from hireloom.operators.joins import lookup_join
from hireloom.sources.scratch import materialize
from hireloom.sources.stores import FolderStore

# Statuses and later dates would cause target leakage. Names, contact details and demographics
# must not influence hiring predictions.
APPLICATION_FEATURES = (
    "source",
    "source_details",
    "is_internal",
    "highest_degree_completed",
)
JOB_FEATURES = (
    "job_posting_function",
    "job_posting_type",
    "requisition_type",
    "region",
    "tier",
)

# L2 penalty on the summed loss, so it shrinks weights of rare values and weakens with more data.
L2_PENALTY = 20.0
MAX_ITERATIONS = 25
NEUTRAL_SCORE = 0.5


def build_hire_examples(mart: Mart, test_start: date) -> DataFrame:
    """Return one row per retained application with its features, split and `hired` label."""
    features = {name: name for name in APPLICATION_FEATURES}
    features["names_referrer"] = col("if_employee_referral_provide_name").isNotNull()
    jobs = mart.job_columns(*JOB_FEATURES)
    return lookup_join(mart.milestones(features), jobs, "job_req_id").select(
        "application_id",
        training.split_by_date("date_application_created", test_start).alias("split"),
        col("date_hire").isNotNull().alias("hired"),
        *features,
        *JOB_FEATURES,
    )


def score_hires(examples: DataFrame, store: FolderStore) -> DataFrame:
    """Fit a logistic regression, save it with test metrics to `store`, and score all examples."""
    examples = materialize(
        examples.withColumn("label", col("hired").cast("double")), "examples"
    )
    train = filter_split(examples, TRAIN)
    if train_count := train.count():
        hasher = training.build_feature_hasher(
            [*APPLICATION_FEATURES, "names_referrer", *JOB_FEATURES]
        )
        regression = LogisticRegression(
            regParam=L2_PENALTY / train_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        model = training.fit_and_save(
            Pipeline(stages=[hasher, regression]), train, store
        )
        scored = model.transform(examples).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn("score", lit(NEUTRAL_SCORE))
    training.report_evaluation(
        _evaluate_model(train, filter_split(scored, TEST)), store
    )
    return scored.select("application_id", "split", "hired", "score")


def _evaluate_model(train: DataFrame, test: DataFrame) -> EvaluationResult:
    """Compute ROC AUC for the model and for a baseline that predicts each source's hire rate."""
    test_count, hire_count = test.agg(count("*"), count_if("hired")).first()
    if not 0 < hire_count < test_count:
        return EvaluationResult("area_under_roc", test_count, None, None)
    rates = train.groupBy("source").agg(avg("label").alias("source_rate"))
    overall_rate = train.agg(avg("label")).scalar()
    baseline = coalesce("source_rate", overall_rate, lit(NEUTRAL_SCORE))
    test = lookup_join(test, rates, "source", nulls_match=True).withColumn(
        "baseline", baseline
    )
    auc_scores = (
        BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(test)
        for column in ("score", "baseline")
    )
    return EvaluationResult("area_under_roc", test_count, *auc_scores)
