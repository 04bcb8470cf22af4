import os
from pathlib import Path

import pytest

from tests.support import read_table, settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    """Return the texts of the ``documents`` table, sorted by ``doc_id``."""
    return [
        row["text"]
        for row in sorted(
            read_table(corpus_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
