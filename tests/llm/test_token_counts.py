import json
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daypart.llm import queries
from daypart.llm.token_counts import (
    PrefixCounter,
    PrefixModel,
    fit_to_budget,
    tokens_in_prefix,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose

FRAGMENTS = [
    *" \n\t\u00a0'sdtmrevl1!é漢🙂<|",
    "  ",
    "'re",
    "'ll",
    "ing",
    "---",
    "<|endoftext|>",
    "<|endoftext|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.BYTE_TOKENIZER}"
    )


@pytest.fixture(scope="module")
def model(library):
    return PrefixModel(json.loads(library.to_str()))


@pytest.fixture(scope="module")
def counter(spark):
    return PrefixCounter(spark, queries.BYTE_TOKENIZER)


def count(library, text):
    return len(library.encode(text or "", add_special_tokens=False))


def count_prefix_tokens(library, text):
    return [count(library, text[:end]) for end in range(len(text) + 1)]


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
@example(texts=["\n\n're"])
def test_prefix_counts_match_encoding_each_prefix_separately(library, model, texts):
    for text, table in zip(
        texts, model.tables(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert [0, *np.frombuffer(table, np.int8).cumsum()] == count_prefix_tokens(
            library, text
        )


def test_prefix_counts_for_prose_and_long_words(library, model, corpus_texts):
    texts = [
        corpus_texts[0][:600],
        generate_prose(0, 80).replace(" ", ""),
        "-" * 300,
        "a" * 300,
        "\n" * 200 + "x",
        "0" * 200,
    ]
    for text, table in zip(
        texts, model.tables(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [0, *np.frombuffer(table, np.int8).cumsum()] == count_prefix_tokens(
            library, text
        )


def test_query_matches_reference_tokenizer(spark, library, corpus_dir, corpus_texts):
    for text, row in zip(
        corpus_texts,
        collect_sorted(queries.token_counts(spark, corpus_dir)),
        strict=True,
    ):
        num_tokens = count(library, text)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            num_tokens,
            num_tokens > 512,
        )
        assert row["fit_tokens"] == count(library, text[: row["fit_chars"]]) <= 512


def test_counts_tokens_in_edge_case_and_long_texts(spark, library, counter):
    texts = [*EDGE_CASE_TEXTS, "ab" * 100_000, generate_prose(0, 100_000)]
    rows = collect_sorted(counter.count(documents(spark, texts), budget=10))
    assert [row["n_tokens"] for row in rows] == [count(library, text) for text in texts]


def test_stored_prefix_table_supports_budget_and_prefix_lookups(
    spark, library, counter, tmp_path
):
    text = "They're  understanding <|endoftext|> internationalisation"
    documents(spark, [text]).select(
        counter.prefix_table(F.col("text")).alias("table")
    ).write.parquet(f"{tmp_path}/t")
    input_df = spark.read.parquet(f"{tmp_path}/t").withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(70)))
    )
    table, n = F.col("table"), F.col("n")
    result = input_df.select(
        "n",
        fit_to_budget(table, n).alias("fit"),
        tokens_in_prefix(table, n).alias("tokens"),
    )
    counts = count_prefix_tokens(library, text)
    for row in result.collect():
        assert row.tokens == counts[min(row.n, len(text))]
        assert row.fit.fit_chars == max(
            end for end, num_tokens in enumerate(counts) if num_tokens <= row.n
        )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError):
        PrefixCounter(spark, "word_bpe_49k.json")
