import re
from collections import Counter

from daypart.llm import queries
from daypart.llm.quality import clean_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose
from tests.support import get_executed_plan, read_table


def compute_text_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_text_stats_match_reference_implementation(spark, corpus_texts):
    texts = [*EDGE_CASE_TEXTS, *corpus_texts, "a a a a", "a b c\na b c\n \n \n"]
    texts += [generate_prose(0, num_words) for num_words in (49, 50, 200_000)]
    for text, row in zip(
        texts, collect_sorted(clean_lines(documents(spark, texts))), strict=True
    ):
        assert row == row | compute_text_stats(text)
        assert not (row["kept"] and row["base_failed"])


def test_each_rule_removes_only_matching_lines(spark):
    body = generate_prose(0, 400)
    failing_lines = {
        "Home | News | Sport | Weather.": "navigation",
        "Read more...": "navigation",
        "A heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!! today.": "punctuation",
        "This site uses cookies.": "boilerplate",
        "Spam. " * 30: "boilerplate",
        body.split("\n")[0]: "boilerplate",
    }
    passing_lines = [
        "",
        "Yes.",
        "She asked: “Why?”",
        "これは文です。",
        "It costs 5% more!",
        "Windows ends lines so.\r",
    ]
    rows = collect_sorted(
        clean_lines(
            documents(
                spark, [f"{body}\n{line}" for line in [*failing_lines, *passing_lines]]
            )
        )
    )
    for rule, row in zip(failing_lines.values(), rows):
        assert (row["clean_text"], row[f"n_{rule}_lines"], row["kept"]) == (
            body,
            1,
            True,
        )
    assert all(
        row["clean_text"] == row["text"] and row["lost_share"] == 0
        for row in rows[len(failing_lines) :]
    )


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    texts = [
        generate_prose(0, 200) + "\n" + " | ".join(generate_prose(1, num_words).split())
        for num_words in (140, 170)
    ]
    assert [
        (row["base_failed"], row["kept"])
        for row in collect_sorted(clean_lines(documents(spark, texts)))
    ] == [
        (False, True),
        (False, False),
    ]


def test_filter_agrees_with_quality_labels(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted(queries.quality_rules(spark, sample_dir))
    }
    labels = [
        label
        for label in read_table(sample_dir, "labels")
        if rows_by_id[label["doc_id"]]["n_words"] >= 50
    ]
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]]["kept"]) for label in labels
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_clean_lines_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        clean_lines(documents(spark, EDGE_CASE_TEXTS))
    )
