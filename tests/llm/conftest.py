import os

import pytest

from newsloom.llm.tables import TOKENIZER_FILE


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def rows_of(spark):
    """A DataFrame of made-up documents with a column that clashes with operators' own names."""
    def make(texts, start=0):
        return spark.createDataFrame(
            [(start + i, t, "x") for i, t in enumerate(texts)],
            "doc_id long, text string, component_id string").repartition(3)
    return make
