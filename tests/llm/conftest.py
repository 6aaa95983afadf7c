"""Shared document and tokenizer vocabulary fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from hireloom.llm.queries import TOKENIZER_NAME
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
