"""Tests for models: test-set performance against baselines, label leakage and scoring coverage."""

import pytest
from pyspark.sql.functions import col

from hireloom.learning import closing, propensity, queries, titles, training
from hireloom.mart.model import open_mart
from hireloom.sources.stores import FolderStore
from tests.comparison import assert_rows_equal
from tests.tables import (
    ALIGNMENT,
    at_noon,
    day,
    event,
    make_input_df,
    job,
    write_tables,
)

MODELS = [
    queries.hire_propensity_model,
    queries.time_to_close_model,
    queries.job_title_classifier,
]


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "model"))


def area_under_roc(scores):
    """Compute ROC AUC: the probability that a random hire scores above a random non-hire."""
    n_pos = scores.hired.sum()
    n_neg = (~scores.hired).sum()
    return (scores.score.rank()[scores.hired].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_hire_propensity_auc_meets_source_only_baseline(spark, large_dir, store):
    scores = queries.hire_propensity_model(
        spark, large_dir, output_dir=store.root
    ).toPandas()
    metrics = store.read(training.QUALITY).first()
    assert scores.application_id.is_unique and scores.score.between(0, 1).all()
    assert area_under_roc(scores[scores.split == "test"]) == pytest.approx(
        metrics.model, abs=0.002
    )
    assert metrics.model >= metrics.baseline - 0.01 > 0.5


def test_time_to_close_mae_beats_mean_baseline(spark, large_dir, store):
    predictions = queries.time_to_close_model(
        spark, large_dir, output_dir=store.root
    ).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    metrics = store.read(training.QUALITY).first()
    assert predictions.predicted_days.between(0, 1000).all()
    assert (predictions.split == "score").equals(predictions.actual_days.isna())
    assert metrics.model == pytest.approx(
        (test.actual_days - test.predicted_days).abs().mean()
    )
    assert metrics.model < (test.actual_days - train.actual_days.mean()).abs().mean()


def test_title_classifier_is_accurate_case_insensitive_and_reloadable(
    spark, medium_dir, store
):
    predictions = queries.job_title_classifier(
        spark, medium_dir, output_dir=store.root
    ).toPandas()
    test = predictions[predictions.split == "test"]
    accuracy = (test.label == test.predicted_category).mean()
    assert (
        store.read(training.QUALITY).first().model == pytest.approx(accuracy)
        and accuracy > 0.8
    )
    by_normalized_title = predictions.groupby(
        predictions.job_title.str.strip().str.lower()
    )
    assert by_normalized_title.predicted_category.nunique().eq(1).all()

    unseen_df = make_input_df(
        spark, "jobs_typed", [job(1, job_title="Tax Acountant"), job(2, job_title="")]
    )
    terms_df = unseen_df.select(titles.extract_title_terms("job_title").alias("terms"))
    assert (
        training.load_model(store)
        .transform(terms_df)
        .dropna(subset="prediction")
        .count()
        == 2
    )


def test_held_out_labels_do_not_affect_predictions(spark, dirty_dir, store):
    mart = open_mart(spark, dirty_dir)
    is_test = col("split") == "test"

    hire_examples_df = propensity.build_hire_examples(mart, day(100))
    flipped_df = hire_examples_df.withColumn("hired", col("hired") != is_test)
    expected = propensity.score_hires(hire_examples_df, store).drop("hired").collect()
    assert_rows_equal(propensity.score_hires(flipped_df, store).drop("hired"), expected)

    closing_examples_df = closing.build_closing_examples(mart.jobs, day(300))
    delayed_df = closing_examples_df.withColumn(
        "actual_days", col("actual_days") + 99 * is_test.cast("int")
    )
    expected = (
        closing.predict_time_to_close(closing_examples_df, store)
        .drop("actual_days")
        .collect()
    )
    assert_rows_equal(
        closing.predict_time_to_close(delayed_df, store).drop("actual_days"), expected
    )


@pytest.mark.parametrize("model", MODELS)
def test_trains_on_single_row_with_missing_features(spark, tmp_path, model):
    data_dir = write_tables(
        tmp_path,
        applicants_typed=[
            event(1),
            event(2, application_date=day(300), source="Unseen"),
        ],
        jobs_typed=[
            job(1, approved_date=at_noon(0), closed_date=day(0)),
            job(2, approved_date=at_noon(300), job_title="Unseen"),
        ],
        job_segmentation_untyped=[
            {"job_title": "", "std_map_job_category_major": "Finance"}
        ],
        application_status_alignment_untyped=ALIGNMENT,
    )
    scored_df = model(spark, data_dir)
    assert scored_df.dropna(subset=scored_df.columns[-1]).count() == 2


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_scores(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()
