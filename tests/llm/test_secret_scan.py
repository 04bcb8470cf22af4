"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re
import string

import pytest

from daypart.llm import queries
from daypart.llm.secret_scan import (
    SECRET_KINDS,
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted
from tests.support import get_executed_plan, read_table

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def by_shape(text, whole_matches=False):
    rules = (
        (SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    )
    spans = (
        (match.start(0 if whole_matches else group), kind_idx, match.end(group))
        for kind_idx, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        {"start": start, "end": end, "kind": SECRET_KINDS[kind_idx]}
        for start, kind_idx, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus_texts):
    return RandomnessModel.train(build_training_samples(documents(spark, corpus_texts)))


def test_pattern_detection_matches_python_regex(spark, model):
    # Fragments of fake credentials.
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "abc",
        "AKIA",
        "Q7" * 8,
        "0f" * 6,
        "🙂",
        "\n",
    ]
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "secret: token: abcdefg", "é token=abcdef " * 20_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    rows = collect_sorted(scan_secrets(documents(spark, texts), model))
    assert [
        [span for span in row["secrets"] if span["kind"] != "random"] for row in rows
    ] == list(map(by_shape, texts))


def test_query_hashes_detected_spans(spark, corpus_dir, corpus_texts):
    for text, row in zip(
        corpus_texts,
        collect_sorted(queries.secret_scan(spark, corpus_dir)),
        strict=True,
    ):
        spans = [
            f"{span['kind']}:{span['start']}:{span['end']}"
            for span in by_shape(text, whole_matches=True)
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    # Fake credentials.
    expected = {
        "🙂 PassWord = 'hunter22'": "assign:2:22",
        "token=abcde api_key:abcdef": "assign:12:26",
        f'token = "{"0f" * 12}"': "assign:0:33,hex:9:33",
        f"secret:AKIA{'Q7' * 8}": "assign:0:27,access:7:27",
        f"{'0f' * 12}apikey=abcdef": "hex:0:25,assign:24:37",
        None: "",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    for spans, row in zip(
        expected.values(),
        collect_sorted(queries.secret_scan(spark, str(tmp_path))),
        strict=True,
    ):
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("random")
            )
            == spans
        )
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in SECRET_KINDS[:3]] == [
            spans.count(kind) for kind in SECRET_KINDS[:3]
        ]


def test_model_distinguishes_held_out_random_strings_from_identifiers(
    spark, model, sample_dir
):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ] + ["0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    identifiers = [
        "getElementsByTagName",
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_RETRY_ATTEMPTS",
    ]
    identifiers += ["internationalization"]
    identifiers += [
        "usr/share/applications",
        "quarterly-report-2024",
        "convert_to_uppercase",
        "XMLHttpRequestUpload",
    ]
    long_words = {
        word
        for row in read_table(sample_dir, "documents")
        for word in re.findall("[a-z]{16,}", row["text"])
    }
    rows = collect_sorted(
        scan_secrets(
            documents(
                spark,
                [f"see {token} here" for token in [*keys, *identifiers, *long_words]],
            ),
            model,
        )
    )
    assert sum(
        row["redacted_text"] == "see [SECRET] here" for row in rows[: len(keys)]
    ) >= 0.98 * len(keys)
    assert [row["text"] for row in rows[len(keys) :] if row["secrets"]] == []


def test_redacts_overlapping_secrets_once_and_preserves_other_text(spark, model):
    # A fake token that matches both the assignment and hex patterns.
    texts = [
        f'\ufeff🙂 token = "{"0f" * 20}"\ufeff and passwd:hunter22',
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted(scan_secrets(documents(spark, texts), model))
    redacted = '\ufeff🙂 token = "[SECRET]"\ufeff and passwd:[SECRET]'
    assert [row["redacted_text"] for row in rows] == [redacted, *EDGE_CASE_TEXTS]
    assert [span["kind"] for span in rows[0]["secrets"]] == ["assign", "hex", "assign"]


def test_scan_uses_no_python_udfs_or_shuffles(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_executed_plan(scan_secrets(docs, model))
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(build_training_samples(docs))
    )
