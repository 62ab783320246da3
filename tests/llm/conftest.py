import os

import pytest


@pytest.fixture(scope="session")
def docs_table(spark):
    """Build a documents table from (id, text) pairs, with columns whose names clash with results."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1.5, "y", True) for i, t in rows],
            "doc_id long, text string, links string, score double, node string, kept boolean")
    return build


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
