"""Tests for the corpus query CLI."""

from hireloom.llm.__main__ import QUERIES, main


def test_runs_query_by_name_and_writes_output(spark, sample_dir, tmp_path):
    assert len(QUERIES) == 10
    main(["benchmark_leaks", sample_dir, str(tmp_path / "leaks")])
    assert (
        spark.read.parquet(str(tmp_path / "leaks")).filter("contaminated").count() > 0
    )
