"""Named queries that fit a model on the staged tables in a data folder and return its scores.

Each saves `model` and the `quality` table to `output_dir`, which defaults to a new folder in the
shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.learning import closing, propensity, titles
from hireloom.mart.model import open_mart
from hireloom.settings import STORED_EXTRACT, Settings
from hireloom.sources.stores import open_output_store

TEST_MONTHS = 6


def hire_propensity_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the hire probability of each retained application as of its application date."""
    examples = propensity.build_hire_examples(
        open_mart(spark, data_dir, settings), _test_start_date(settings)
    )
    return propensity.score_hires(
        examples, open_output_store(spark, output_dir, "hire-propensity")
    )


def time_to_close_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STORED_EXTRACT,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict days to close for each approved job, including jobs that are still open."""
    jobs = open_mart(spark, data_dir, settings).jobs
    examples = closing.build_closing_examples(jobs, _test_start_date(settings))
    return closing.predict_time_to_close(
        examples, open_output_store(spark, output_dir, "time-to-close")
    )


def job_title_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a category for every job title, including those not on the segmentation sheet."""
    staged = open_mart(spark, data_dir).staged
    examples = titles.build_title_examples(staged.jobs, staged.job_segments)
    return titles.classify_titles(
        examples, open_output_store(spark, output_dir, "title-classifier")
    )


def _test_start_date(settings: Settings) -> date:
    """Return the first day of the test period, whose last month contains the reporting date."""
    year, month = divmod(
        12 * settings.as_of.year + settings.as_of.month - TEST_MONTHS, 12
    )
    return date(year, month + 1, 1)
