"""Score document toxicity by the likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, pmod, xxhash64

from hireloom.llm.fitting import fit_logistic, sigmoid
from hireloom.llm.kneser_ney import ClassModels, fit_class_models
from hireloom.llm.tasks import select_id_and_text, make_text_udf, to_struct
from hireloom.session import run_concurrently
from hireloom.sources.scratch import materialize, temporary_folder

MAX_EXAMPLES_PER_CLASS = 2000
CALIBRATION_FOLDS = 4
# Smoothing term added to each text's length, so one word cannot give a short text an extreme score.
NEUTRAL_TOKENS = 50
# Before calibration, each text is treated as this many independent tokens.
PRIOR_SLOPE = 150.0
PRIOR_STDDEVS = (2.0, 150.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and a linear calibration from per-token log ratio to log-odds."""

    classes: ClassModels
    intercept: float = 0.0
    slope: float = PRIOR_SLOPE

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the per-token `log_ratio` and the toxicity `score` of each text."""
        totals, lengths = self.classes.log_ratios(texts)
        log_ratio = totals / (lengths + NEUTRAL_TOKENS)
        score = sigmoid(self.intercept + self.slope * log_ratio)
        return to_struct({"log_ratio": log_ratio, "score": score})


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Fit a model on the full texts of at most `max_examples` labelled ids per class.

    `labels` has a `doc_id` and a `toxic` flag (1 or 0). Rows with a null in either are dropped,
    and an id with conflicting labels is treated as toxic. Scores are calibrated on a 25% holdout
    using models trained on the rest; the final models are trained on all examples. Without labels,
    every text scores 1/3.
    """
    spark = docs.sparkSession
    positive = col("positive")
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    with temporary_folder(spark, "toxicity") as temp_dir:
        valid_labels = valid_labels.groupBy("doc_id").agg(
            F.max("toxic").alias("positive")
        )
        valid_labels = materialize(valid_labels, "labels", temp_dir)
        class_sizes = np.array(
            valid_labels.agg(count_if(~positive), count_if(positive)).first()
        )
        non_toxic, toxic = (
            valid_labels.filter(in_class)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
            for in_class in (~positive, positive)
        )
        examples = select_id_and_text(docs).join(
            broadcast(non_toxic.union(toxic)), "doc_id"
        )
        examples = materialize(examples, "examples", temp_dir)

        is_holdout = pmod(F.hash("doc_id"), lit(CALIBRATION_FOLDS)) == 0
        training_sets = [examples.filter(~is_holdout), examples]
        calibration_models, final_models = run_concurrently(
            spark, fit_class_models, training_sets
        )
        holdout = _with_scores(
            examples.filter(is_holdout), ToxicityModel(calibration_models)
        )
        ratios = sorted(
            holdout.groupBy("doc_id", "positive").agg(F.max("log_ratio")).collect()
        )

    targets = np.array([is_toxic for _, is_toxic, _ in ratios], int)
    features = np.array([(1.0, ratio) for _, _, ratio in ratios]).reshape(-1, 2)
    # Reweight to correct for the minority class being sampled at a higher rate.
    inverse_sampling_rates = np.maximum(class_sizes / max_examples, 1.0)
    weights = (inverse_sampling_rates / inverse_sampling_rates.min())[targets]
    prior = (log((class_sizes[1] + 1) / (class_sizes[0] + 2)), PRIOR_SLOPE)
    return ToxicityModel(
        final_models, *fit_logistic(features, targets, weights, prior, PRIOR_STDDEVS)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `log_ratio` and `score` (0 to 1), based only on its full `text`.

    Null or empty text gets a log ratio of 0 and the baseline score. Every row is scored, including
    rows with null or duplicate ids. Other columns are ignored, and empty input produces an empty
    result.
    """
    return _with_scores(select_id_and_text(docs), model).drop("text")


def _with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        spark, lambda x: model_bc.value.judge(x), "log_ratio double, score double"
    )
    return docs.withColumn("judged", score_udf("text")).select(
        *docs.columns, "judged.*"
    )
