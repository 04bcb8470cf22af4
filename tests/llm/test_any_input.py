"""Test that every document operator handles empty input, all-null rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

from daypart.llm.decontamination import find_leaks
from daypart.llm.paragraph_dedup import remove_repeated_paragraphs
from daypart.llm.quality import clean_lines
from daypart.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from daypart.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from daypart.llm.sentence_pieces import PieceCodec
from daypart.llm.simhash import near_duplicate_groups
from daypart.llm.suffix_dedup import remove_repeated_bytes
from daypart.llm.surrogates import replace_personal_data
from daypart.llm.token_counts import PrefixCounter
from tests.llm.corpus import documents, generate_prose
from tests.support import collect_dicts

BENCHMARK_ITEMS = [(None, generate_prose(0, 20))]

OPERATORS = {
    "quality": clean_lines,
    "paragraphs": remove_repeated_paragraphs,
    "surrogates": lambda docs: replace_personal_data(docs, b"made up"),
    "suffixes": remove_repeated_bytes,
    "pieces": lambda docs: PieceCodec(docs.sparkSession, PIECE_MODEL).encode(docs),
    "tokens": lambda docs: PrefixCounter(docs.sparkSession, BYTE_TOKENIZER).count(
        docs, 5
    ),
    "secrets": lambda docs: scan_secrets(
        docs, RandomnessModel.train(build_training_samples(docs, sample_docs=10))
    ),
    "simhash": near_duplicate_groups,
    "leaks": lambda docs: find_leaks(
        docs, documents(docs.sparkSession, BENCHMARK_ITEMS).toDF("item_id", "text")
    ),
}

INTERNAL_COLUMN_NAMES = "version key found row start end node component bucket kind routes piece rank firsts a.b".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_nulls_duplicates_and_column_collisions(spark, name):
    empty_df = OPERATORS[name](documents(spark, []))
    assert empty_df.collect() == []

    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, generate_prose(0, 60)),
        (4, generate_prose(0, 60)),
        (4, generate_prose(0, 60)),
    ]
    added_columns = [
        column for column in empty_df.columns if column not in ("doc_id", "text")
    ]
    extra_columns = {
        column.upper(): F.lit("mine")
        for column in [*added_columns, *INTERNAL_COLUMN_NAMES]
    }
    result = collect_dicts(
        OPERATORS[name](documents(spark, rows).withColumns(extra_columns))
    )
    assert len(result) == len(rows)
    assert all(
        (value == "mine") == (column not in empty_df.columns)
        for row in result
        for column, value in row.items()
    )
    first, second = (row for row in result if row["doc_id"] == 4)
    assert first == second
