"""Train a job title classifier on the segmentation sheet and predict a category for every title."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    isnull,
    lit,
    md5,
    regexp_extract_all,
    substring,
    when,
)

from hireloom.functions.columns import all_not_null
from hireloom.functions.text import fold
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

# Titles whose MD5 starts with one of these go in the test set, so the split is stable across runs.
TEST_HASH_DIGITS = ("0", "1", "2")
CHAR_NGRAM_LENGTH = 4
L2_PENALTY = 1.0
MAX_ITERATIONS = 25


def extract_title_terms(title_col: str) -> Column:
    """Extract words and character 4-grams (for typo tolerance) from the normalized title."""
    padded = concat(lit(" "), fold(title_col), lit(" "))
    words = regexp_extract_all(padded, lit(r"(\S+)"))
    return concat(
        words, regexp_extract_all(padded, lit(f"(?=(.{{{CHAR_NGRAM_LENGTH}}}))"))
    )


def build_title_examples(jobs: DataFrame, job_segments: DataFrame) -> DataFrame:
    """Return one row per title in `jobs` or `job_segments`, with its split and `label` (if any)."""
    labelled = job_segments.select(
        "job_title", col("std_map_job_category_major").alias("label")
    )
    is_test = substring(md5("job_title"), 1, 1).isin(*TEST_HASH_DIGITS)
    split = when(isnull("label"), SCORE).when(is_test, TEST).otherwise(TRAIN)
    return (
        labelled.unionByName(jobs.select("job_title"), allowMissingColumns=True)
        .filter(all_not_null("job_title"))
        .groupBy("job_title")
        .agg(F.max("label").alias("label"))
        .select("job_title", split.alias("split"), "label")
    )


def classify_titles(examples: DataFrame, store: FolderStore) -> DataFrame:
    """Fit a classifier, save it and its test metrics to `store`, and classify all examples."""
    examples = materialize(
        examples.withColumn("terms", extract_title_terms("job_title")), "examples"
    )
    train = filter_split(examples, TRAIN)
    if train_count := train.count():
        stages = [
            # The fitted indexer is skipped at scoring time, when its input column is absent.
            StringIndexer(inputCol="known_category", outputCol="category_index"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=training.NUM_HASH_FEATURES,
            ),
            LogisticRegression(
                labelCol="category_index",
                regParam=L2_PENALTY / train_count,
                standardization=False,
                maxIter=MAX_ITERATIONS,
            ),
        ]
        train = train.withColumnRenamed("label", "known_category")
        model = training.fit_and_save(Pipeline(stages=stages), train, store)
        categories = list(model.stages[0].labelsArray[0])
        scored = model.transform(examples)
    else:
        categories = [None]
        scored = examples.withColumn("prediction", lit(0))
    category = lit(categories).cast("array<string>")[col("prediction").cast("int")]
    predictions = scored.select(
        "job_title", "split", "label", category.alias("predicted_category")
    )

    # The indexer orders categories by frequency, so the first is the majority-class baseline.
    metrics = filter_split(predictions, TEST).agg(
        count("*"),
        avg((col("label") == col("predicted_category")).cast("int")),
        avg((col("label") == lit(categories[0])).cast("int")),
    )
    training.report_evaluation(EvaluationResult("accuracy", *metrics.first()), store)
    return predictions
