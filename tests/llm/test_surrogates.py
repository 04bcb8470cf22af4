"""Tests for PII detection and surrogate replacement. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest
import regex
from pyspark.sql import functions as F

from daypart.llm import queries
from daypart.llm.personal_data import GIVEN_NAMES, find_mentions, in_format_of, propose
from daypart.llm.surrogates import replace_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose

KEY = b"made up"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Write to Zoé.9@mail.example.com.", [("email", "Zoé.9@mail.example.com")]),
        (
            "+1 (017) 555-0113 or 017.555.0113",
            [("phone", "(017) 555-0113"), ("phone", "017.555.0113")],
        ),
        ("ring +44 20 7946 0958 now", [("phone", "20 7946 0958")]),
        (
            "from 192.0.2.7, 2001:db8::1.",
            [("ipv4", "192.0.2.7"), ("ipv6", "2001:db8::1")],
        ),
        (
            "4111 1111 1111 1111### 000-12-3456",
            [("card", "4111 1111 1111 1111"), ("national_id", "000-12-3456")],
        ),
        ("DE00 1234 5678 9012 3456 78", [("iban", "DE00 1234 5678 9012 3456 78")]),
        (
            "Mary O'Neil came. O'Neil left.",
            [("female_name", "Mary"), *[("family_name", "O'Neil")] * 2],
        ),
        (
            "Mr. Zoltan Kis met Dr. Okafor",
            [
                ("male_name", "Zoltan"),
                ("family_name", "Kis"),
                ("family_name", "Okafor"),
            ],
        ),
        (
            "Version 1.2.3.4.5 of 2024-01-02 at 12:30:45 cost 1,000. The End. std::abc 300.1.1.1 a@b",
            [],
        ),
    ],
)
def test_detects_pii_mentions(text, expected):
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ] == expected


def test_surrogates_are_valid_for_their_kind_and_depend_on_key():
    card = propose(KEY, "card", "4111111111111111", 0)
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card))
        )
        % 10
        == 0
    )
    assert re.fullmatch(
        r"4\d{3}(-\d{4}){3}", in_format_of("card", "4111-1111-1111-1111", card)
    )
    assert (
        propose(KEY, "card", "4111111111111111", 0)
        == card
        != propose(b"other", "card", "4111111111111111", 0)
    )
    iban = propose(KEY, "iban", "GB00ABCD12345678901234", 0)
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert re.fullmatch(
        r"\d{3}\.\d\.\d\.\d\d",
        str(ipaddress.ip_address(propose(KEY, "ipv4", "192.0.2.17", 0))),
    )
    assert re.fullmatch(
        r"[a-z]{3}\.\d@[a-z]{7}\.com", propose(KEY, "email", "zoé.9@example.com", 0)
    )


@pytest.mark.parametrize(("kind", "script"), GIVEN_NAMES)
def test_given_name_surrogates_preserve_gender_and_script(kind, script):
    name = GIVEN_NAMES[kind, script][0]
    assert propose(KEY, kind, name, 0) in GIVEN_NAMES[kind, script]
    generated_name = propose(KEY, kind, name, 5)
    assert regex.fullmatch(rf"\p{{{script}}}+", generated_name)
    assert generated_name.endswith(tuple("aаα")) == (kind == "female_name")


@pytest.mark.parametrize(
    ("text", "script"),
    [
        ("王伟@example.com", "Han"),
        ("مريم@example.com", "Arabic"),
        ("민준@example.com", "Hangul"),
        ("さくら@example.com", "Hiragana"),
        ("Dr. Պետրոսյան", "Armenian"),
    ],
)
def test_surrogates_preserve_non_latin_scripts(text, script):
    (mention,) = find_mentions(text)
    surrogate = in_format_of(
        mention.kind, mention.surface, propose(KEY, mention.kind, mention.entity, 0)
    )
    original = mention.surface.partition("@")[0]
    replacement = surrogate.partition("@")[0]
    assert replacement != original and replacement.istitle() == original.istitle()
    assert regex.fullmatch(rf"\p{{{script}}}{{{len(original)}}}", replacement)


def test_null_id_rows_with_colliding_hashes_do_not_share_replacements(spark):
    emails_df = spark.range(400_000).selectExpr(
        "concat(left(sha1(string(id)), 12), '@example.com') AS text"
    )
    texts = (
        emails_df.groupBy(F.hash("text"))
        .agg(F.collect_set("text").alias("same"))
        .filter("size(same) > 1")
        .first()
        .same
    )
    rows = collect_sorted(
        replace_personal_data(documents(spark, [(None, text) for text in texts]), KEY)
    )
    assert {row["text"]: row["surrogate_text"] for row in rows} == {
        text: propose(KEY, "email", text, 0) for text in texts
    }


def test_surrogates_are_consistent_across_documents_and_formats(spark):
    rows = [
        (0, "🙂 Анна Петрова, 017-555-0113. Петрова again."),
        (1, f"{generate_prose(0, 100_000)} +1 (017) 555 0113"),
        (1, "ann@example.com " * 20_000),
        *[(None, "ANN@EXAMPLE.COM")] * 2,
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    replaced = {
        row["text"]: row["surrogate_text"]
        for row in collect_sorted(replace_personal_data(documents(spark, rows), KEY))
    }
    match = regex.fullmatch(
        r"🙂 (\p{Cyrillic}+) (\p{Cyrillic}+ова), (\d+)-(\d+)-(\d+)\. \2 again\.",
        replaced[rows[0][1]],
    )
    assert match[1] != "Анна" and match[2] != "Петрова" and match[5] != "0113"
    assert (
        replaced[rows[1][1]]
        == f"{generate_prose(0, 100_000)} +1 ({match[3]}) {match[4]} {match[5]}"
    )
    assert (
        replaced[rows[2][1]]
        == f"{replaced['ANN@EXAMPLE.COM'].lower()} " * 20_000
        != rows[2][1]
    )
    assert [replaced[text] for text in EDGE_CASE_TEXTS] == EDGE_CASE_TEXTS


def test_name_surrogates_are_consistent_across_titles_and_custom_names_need_no_title(
    spark,
):
    texts = [
        "Mr. Zoltan Kis",
        "Dr. Zoltan Kis",
        "Dr. Ilka Kis or Ms. Ilka Kis",
        "Prof. Robin Kis",
        "by Ngozi Kis",
    ]
    rows = collect_sorted(
        replace_personal_data(documents(spark, texts), KEY, female_names=["ngozi"])
    )
    assert (
        rows[0]["surrogate_text"][3:] == rows[1]["surrogate_text"][3:] != texts[0][3:]
    )
    kinds = [row["replacements"][0]["kind"] for row in rows]
    assert kinds == [
        "male_name",
        "male_name",
        "female_name",
        "given_name",
        "female_name",
    ]
    assert len({row["surrogate_text"].split()[-1] for row in rows}) == 1


def test_regenerates_colliding_surrogates(spark):
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 6)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    initial_candidates = {propose(KEY, "ipv4", address, 0) for address in addresses}
    assert len(initial_candidates) < len(addresses) and initial_candidates & set(
        addresses
    )
    surrogates = {
        row["surrogate_text"]
        for row in collect_sorted(
            replace_personal_data(documents(spark, addresses), KEY)
        )
    }
    assert len(surrogates) == len(addresses) and surrogates.isdisjoint(addresses)


def test_query_replaces_pii_and_preserves_other_text(
    spark, corpus_dir, corpus_texts, caplog
):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    for text, row in zip(
        corpus_texts,
        collect_sorted(queries.pii_surrogates(spark, corpus_dir)),
        strict=True,
    ):
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", text)
        assert not any(value in row["text"] for value in pii_pattern.findall(text))
    assert f"{queries.SURROGATE_KEY_SETTING} is not set" in caplog.text
