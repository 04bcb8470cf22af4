import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from daypart.llm import queries, suffix_dedup
from daypart.llm.induced_sort import ScratchSpace, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    replace_random_words,
)
from tests.support import NO_BROADCASTS, to_multiset, settings


def brute_force_substring_dedup(rows, length=50):
    """Yield (doc_id, retained bytes, number of removed spans) for each (doc_id, text) row."""
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + length]] < doc_id
            ):
                mask[offset : offset + length] = b"x" * length
        yield doc_id, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        ), len(re.findall(b"x+", mask))


def assert_matches_brute_force(spark, rows, length=50, **options):
    result = suffix_dedup.remove_repeated_bytes(
        documents(spark, rows), length, **options
    )
    assert to_multiset(
        result.selectExpr("doc_id", "kept_bytes", "size(removed)")
    ) == to_multiset(brute_force_substring_dedup(rows, length))


@pytest.mark.parametrize("in_memory", [0, 1000])
@examples(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=6), st.integers(1, 9)),
        max_size=8,
    ),
    st.integers(1, 300),
)
def test_induced_sort_returns_suffix_and_lcp_arrays(in_memory, repeats, block_size):
    text = [symbol for pattern, count in repeats for symbol in pattern * count] + [0]
    suffixes, lcp = sort_suffixes(
        np.array(text), ScratchSpace(block=block_size, in_memory=in_memory)
    )
    expected = sorted(range(len(text)), key=lambda offset: text[offset:])
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def test_shard_sort_peak_memory_is_well_below_suffix_array_size():
    text = (generate_prose(0, 40_000) * 2).encode() + b"\0"
    tracemalloc.start()
    suffixes, _ = sort_suffixes(
        np.frombuffer(text, np.uint8), ScratchSpace(block=1024, in_memory=1024)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < suffixes.nbytes / 4
    assert np.array_equal(np.sort(suffixes), np.arange(len(text)))
    assert all(
        text[suffixes[i] :] < text[suffixes[i + 1] :]
        for i in range(0, len(text) - 1, 499)
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    rows = collect_sorted(queries.suffix_array_dedup(spark, corpus_dir))
    expected = brute_force_substring_dedup(enumerate(corpus_texts))
    for row, text, (doc_id, kept_bytes, num_spans) in zip(
        rows, corpus_texts, expected, strict=True
    ):
        size = len(text.encode())
        assert tuple(row.values()) == (
            doc_id,
            size,
            size - len(kept_bytes),
            num_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_deduplicates_edge_case_periodic_and_long_texts(spark):
    text = generate_prose(0, 200)
    long_text = generate_prose(1, 30_000)
    ascii_text = text.encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        ascii_text,
        ascii_text[:49],
        ascii_text[10:60],
        ascii_text[:30],
        ascii_text[30:60],
        "é" * 40,
        "©" + "é" * 25,
    ]
    texts += [
        "a" * 200_000,
        "b" + "a" * 60,
        "ab " * 30_000,
        "x" + "ab " * 20,
        long_text,
        replace_random_words(long_text, 300, 1),
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (-5, text),
            (-5, text),
            (-5, text[100:]),
            (None, text),
            (2**62, text),
        ],
    )


def test_skewed_anchors_and_oversized_routes_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SAMPLED_SHARE", 0.5)
    rows = [
        (
            n,
            f"{generate_prose(n, 12)} {generate_prose(-1000, 15)} {generate_prose(n % 50 + 500, 12)}",
        )
        for n in range(300)
    ]
    with settings(spark, NO_BROADCASTS):
        assert_matches_brute_force(
            spark,
            rows,
            shard_bytes=100_000,
            route_bytes=10_000,
            scratch=ScratchSpace(block=4096, in_memory=4096),
        )


def test_deduplicates_short_strings_over_binary_alphabet(spark):
    rng = random.Random(0)
    assert_matches_brute_force(
        spark,
        [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(100)],
        length=11,
    )
