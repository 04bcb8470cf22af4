import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daypart.llm import arrays, sentence_pieces
from daypart.llm.queries import PIECE_MODEL
from daypart.llm.sentence_pieces import PieceCodec, PieceModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )


@pytest.fixture(scope="module")
def model(library):
    return PieceModel(library.serialized_model_proto(), alpha=0.2)


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, PIECE_MODEL)


def sample(model, texts):
    return model.sample(
        pa.array(texts, pa.string()),
        arrays.mix64(np.arange(len(texts), dtype=np.uint64)),
    ).to_pylist()


def enumerate_segmentations(library, text):
    if not text:
        yield ()
    for size in range(1, len(text) + 1):
        if piece_id := library.piece_to_id(text[:size]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(library, text[size:])
            )


def test_sampled_segmentations_match_exact_distribution(library, model):
    weights = {
        path: math.exp(model.weights[list(path)].sum())
        for path in enumerate_segmentations(library, "▁theré▁in")
    }
    sample_counts = Counter(map(tuple, sample(model, ["theré in"] * 200_000)))
    assert set(sample_counts) <= set(weights) and len(sample_counts) > 40
    total_weight = sum(weights.values())
    assert (
        sum(
            abs(sample_counts[path] / 200_000 - weight / total_weight)
            for path, weight in weights.items()
        )
        < 0.02
    )


def test_long_and_short_word_code_paths_produce_same_samples(model, monkeypatch):
    texts = [generate_prose(seed, 100) for seed in range(5)]
    short_word_samples = sample(model, texts)
    monkeypatch.setattr(sentence_pieces, "LONGEST_SHORT_WORD", 0)
    assert sample(model, texts) == short_word_samples


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\nab"), max_size=5))
def test_sentencepiece_decodes_samples_to_original_text(library, model, texts):
    assert [library.decode(ids) for ids in sample(model, texts)] == texts


def test_round_trip(spark, codec, library, corpus_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        *corpus_texts,
        "<s> <unk> <0x41>",
        "a" * 100_000,
        " " * 1000,
        generate_prose(0, 100_000),
    ]
    rows = collect_sorted(
        codec.encode(documents(spark, texts)).withColumn(
            "decoded", codec.decode(F.col("piece_ids"))
        )
    )
    assert [(row["decoded"], row["round_trip"]) for row in rows] == [
        (text, True) for text in texts
    ]
    assert [row["piece_ids"] for row in rows[:2]] == [None, []]
    assert [library.decode(row["piece_ids"]) for row in rows[1:]] == texts[1:]


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, codec):
    docs = documents(
        spark, [(doc_id, generate_prose(0, 200)) for doc_id in (1, 1, 2, 3, None)]
    )

    def collect_piece_ids(df, seed=0):
        return [
            tuple(row["piece_ids"])
            for row in collect_sorted(codec.encode(df, seed=seed))
        ]

    baseline = collect_piece_ids(docs.coalesce(1))
    assert baseline == collect_piece_ids(docs.repartition(4))
    assert baseline[0] == baseline[1] and len(set(baseline)) == 4
    assert set(baseline).isdisjoint(collect_piece_ids(docs, seed=1))
