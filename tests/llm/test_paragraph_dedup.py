import re

import pytest

from daypart.llm.paragraph_dedup import SimilarityConfig, remove_repeated_paragraphs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    min_component_ids,
    replace_random_words,
)
from tests.support import NO_BROADCASTS, settings


def brute_force_paragraph_dedup(texts):
    """Compare every pair of paragraphs and keep the first in each connected component of near-duplicates."""
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in re.findall(".*\n?", text or "")
    ]
    words_by_line = {
        line_idx: words
        for line_idx, (_, line) in enumerate(lines)
        if (words := line.encode().lower().split())
    }
    shingles = [
        set(zip(*(tokens[offset:] for offset in range(5)))) or {tuple(tokens)}
        for tokens in words_by_line.values()
    ]
    component_ids = min_component_ids(
        len(shingles),
        lambda a, b: 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b])),
    )
    duplicate_lines = {
        line_idx
        for node, line_idx in enumerate(words_by_line)
        if component_ids[node] != node
    }
    deduplicated_texts = [text and "" for text in texts]
    for line_idx, (doc_id, line) in enumerate(lines):
        if line and line_idx not in duplicate_lines:
            deduplicated_texts[doc_id] += line
    return deduplicated_texts


def test_lsh_banding_meets_target_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = SimilarityConfig(threshold=threshold).banding()
        assert 1 - (1 - threshold**rows) ** bands >= 0.999 and bands * rows <= 64
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.01).banding()


def test_dedup_matches_brute_force_with_large_buckets(spark, corpus_texts):
    near_duplicates = [
        replace_random_words(generate_prose(0, 100, 100), 1 + seed % 3, seed)
        for seed in range(250)
    ]
    texts = [
        *corpus_texts[:120],
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 80),
        generate_prose(1, 80).upper(),
        generate_prose(1, 80) + "\n",
    ]
    with settings(spark, NO_BROADCASTS):
        result = remove_repeated_paragraphs(
            documents(spark, texts), SimilarityConfig(passage_words=None), tile_size=24
        )
        assert [
            row["deduplicated_text"] for row in collect_sorted(result)
        ] == brute_force_paragraph_dedup(texts)


def test_deduplicates_short_lines_and_short_documents(spark):
    notice = generate_prose(0, 9)
    short_texts = [generate_prose(num_words, num_words) for num_words in range(1, 9)]
    bodies = [generate_prose(seed, 20) for seed in range(10, 40)]
    cases = [
        (f"{notice}\n{bodies[0]}", f"{notice}\n{bodies[0]}"),
        *((f"{notice}\n{body}", body) for body in bodies[1:]),
        (f"{notice} more", ""),
        *((text, text) for text in short_texts),
        *((text, "") for text in reversed(short_texts)),
        ("to top\n\ntop to\n\nTo  Top\nto", "to top\n\ntop to\n\nto"),
    ]
    texts, expected = zip(*cases)
    rows = collect_sorted(remove_repeated_paragraphs(documents(spark, texts)))
    assert tuple(row["deduplicated_text"] for row in rows) == expected
    assert all(row["copied_from"] == [0] for row in rows[1 : len(bodies) + 1])


def test_removes_duplicate_passage_in_full(spark):
    cases = []
    for size in (50, 51, 63, 75, 120, 400):
        passage = generate_prose(size, size, 45)
        prefix = passage.rsplit(" ", 3)[0]
        suffix = passage.split(" ", 3)[3]
        templates = [
            f"{generate_prose(1000 * size + n, 30)} {{}} {generate_prose(2000 * size + n + 500, 30)}"
            for n in range(4)
        ]
        # The first document containing an excerpt is not necessarily the one with the longest match around it.
        if size > 60:
            cases += [
                (templates[0].format(prefix), None),
                (templates[1].format(suffix), None),
            ]
        cases += [
            (templates[2].format(passage), None),
            (templates[3].format(passage), templates[3].format("")),
        ]
    with settings(spark, NO_BROADCASTS):
        rows = collect_sorted(
            remove_repeated_paragraphs(documents(spark, [text for text, _ in cases]))
        )
    expected = {
        doc_id: expected_text
        for doc_id, (_, expected_text) in enumerate(cases)
        if expected_text
    }
    assert {
        doc_id: rows[doc_id]["deduplicated_text"] for doc_id in expected
    } == expected
    assert rows[0]["removed"] == []


def test_finds_duplicate_passages_within_paragraphs_and_long_texts(spark):
    passage = generate_prose(0, 50, 25)
    long_text = generate_prose(1, 100_000, 50_000)
    rows = [
        (0, f"{generate_prose(2, 30)} {passage} {generate_prose(3, 30)}"),
        (1, f"{generate_prose(4, 35)} {passage} {generate_prose(5, 35)}"),
        (2, generate_prose(6, 500, 120)),
        (3, long_text),
        (4, replace_random_words(long_text, 20, 1)),
        (5, f"{generate_prose(7, 20)}\n{generate_prose(7, 20)}"),
        *[(6, generate_prose(8, 70, 70))] * 2,
        (None, generate_prose(8, 70, 70)),
    ]
    result = remove_repeated_paragraphs(documents(spark, rows))
    (
        passage_source,
        passage_copy,
        unique,
        original,
        near_duplicate,
        self_duplicate,
        *others,
    ) = collect_sorted(result)
    assert all(
        row["deduplicated_text"] == row["text"]
        for row in (passage_source, unique, original, *others)
    )
    assert passage_copy["copied_from"] == [0] and passage_copy[
        "n_removed_chars"
    ] == len(passage)
    assert passage_copy["deduplicated_text"].startswith(
        generate_prose(4, 35)
    ) and passage_copy["deduplicated_text"].endswith(generate_prose(5, 35))
    assert (near_duplicate["deduplicated_text"], near_duplicate["copied_from"]) == (
        "",
        [3],
    )
    assert self_duplicate["deduplicated_text"] == generate_prose(7, 20) + "\n"
