import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def docs(spark):
    """Makes documents from texts, with numbers from 0 and columns whose names clash with results."""
    def make(texts):
        rows = [(i, t, "en", 7, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_tokens int, id string")
    return make
