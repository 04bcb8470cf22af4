import random
import re

from daypart.llm import decontamination, queries
from daypart.llm.decontamination import LeakMatchConfig, find_leaks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose
from tests.support import make_df, read_table


def benchmark(spark, texts):
    return make_df(spark, "item_id long, text string", list(enumerate(texts)))


def min_substring_edit_distance(probe, text):
    """Return the minimum edit distance from ``probe`` to any substring of ``text``, computing the full DP table."""
    costs = [0] * (len(text) + 1)
    for row, probe_char in enumerate(probe, 1):
        prev_costs, costs = costs, [row]
        for col, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[col] + (text_char != probe_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text, num_edits, rng):
    """Corrupt ``text`` with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b" + text[pos]]) + text[pos + 1 :]
    return text


def test_candidate_filter_misses_no_full_alignment_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_A_TIME", 500)
    rng = random.Random(0)
    items = ["".join(rng.choices("abcd", k=size)) for size in (20, 30, 30, 36)]
    probes = [
        (item_id, item[start : start + 30])
        for item_id, item in enumerate(items)
        for start in {0, max(0, len(item) - 30)}
    ]
    texts = [
        "d" * rng.randrange(9)
        + apply_random_edits(rng.choice(items), rng.randrange(12), rng)
        + "c" * rng.randrange(9)
        for _ in range(400)
    ]
    match_config = LeakMatchConfig(
        probe_chars=30, stride=10, edit_rate=0.15, q=4, min_chars=20
    )
    rows = collect_sorted(
        find_leaks(documents(spark, texts), benchmark(spark, items), match_config)
    )
    expected = [
        sorted(
            {
                item_id
                for item_id, probe in probes
                if min_substring_edit_distance(probe, text) <= 0.15 * len(probe)
            }
        )
        for text in texts
    ]
    assert [row["item_ids"] for row in rows] == expected
    assert 100 < sum(map(bool, expected)) < 350


def test_finds_reformatted_and_partial_leaks_regardless_of_block_size(spark):
    item = generate_prose(0, 40)
    benchmark_df = benchmark(
        spark,
        [
            item,
            None,
            "",
            "too short",
            generate_prose(1, 30),
            generate_prose(1, 30),
            "a" * 200,
        ],
    )
    texts = [
        f"🙂  {generate_prose(2, 100_000)}  {item} {generate_prose(3, 20)}",
        item.upper().replace(" ", " ,\n "),
        item[100:180],
        generate_prose(1, 30),
        "a" * 20_000,
        item[:40],
        item[40:80],
        "too short",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted(find_leaks(documents(spark, texts), benchmark_df))
    assert [row["item_ids"] for row in rows] == [[0], [0], [0], [4, 5], [6]] + [[]] * (
        len(texts) - 5
    )
    (leak,) = rows[0]["leaks"]
    assert (
        abs(leak["start"] - texts[0].index(item)) <= 8
        and abs(leak["end"] - leak["start"] - len(item)) <= 16
    )
    assert leak["edits"] == 0
    assert (
        collect_sorted(
            find_leaks(documents(spark, texts), benchmark_df, block_chars=300)
        )
        == rows
    )


def test_empty_benchmark_flags_no_documents(spark):
    rows = collect_sorted(
        find_leaks(documents(spark, EDGE_CASE_TEXTS), benchmark(spark, []))
    )
    assert [row["contaminated"] for row in rows] == [False] * len(EDGE_CASE_TEXTS)


def test_query_flags_contaminated_documents_without_false_positives(spark, sample_dir):
    def extract_word_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(6))))

    items = [row["text"] for row in read_table(sample_dir, "benchmark")]
    benchmark_ngrams = set().union(*map(extract_word_ngrams, items))
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    flagged_ids = {
        row["doc_id"]
        for row in collect_sorted(queries.benchmark_leaks(spark, sample_dir))
        if row["contaminated"]
    }
    assert (
        set()
        < {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        <= flagged_ids
    )
    assert all(
        extract_word_ngrams(texts[doc_id]) & benchmark_ngrams for doc_id in flagged_ids
    )
