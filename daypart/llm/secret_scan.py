"""Detect credentials in text using regex patterns and the likelihood ratio of two character-level Markov models.

One model is trained on random strings and the other on ordinary identifiers. A long token is flagged as a secret if
it is far more likely under the first. Training and scanning use only Spark built-ins, and scanning needs no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.llm.columns import (
    let,
    matches,
    merge_spans,
    running,
    span,
    replace_spans,
    sanitize_text,
    with_struct_fields,
)

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}+"

# State 0 is the start of a token.
_STATES = len(_ALPHABET) + 1

# Words common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = """
abstract access account adapter add address api app application array async attribute auth background base buffer
build button by cache callback change check child class click client code color column command component config
connection content context controller count create current data database default delete dialog display document
download element error event exception execute factory fetch field file filter find format function get global group
handler header helper http id image index info init input instance interface item java json key label layout length
library link list listener load local log manager map max menu message method model module name network next node
null number object on option output package page parse path pointer process project property provider proxy public
query queue read remove request resource response result row search security select server service session set size
source start state static status stream string style system table tag task test text thread time to type update url
user util value version view widget window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, in bits, of random strings versus identifiers for each character transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 0.5) -> "RandomnessModel":
        """Fit both Markov chains to ``value`` and ``is_random``. Only transition counts are collected to the driver."""
        transitions = samples.dropna().select(
            "is_random", F.explode(_steps(F.col("value"))).alias("step")
        )
        counts = Counter(
            {
                (label, step): n
                for label, step, n in transitions.groupBy("is_random", "step")
                .count()
                .collect()
            }
        )
        totals = Counter()
        for (label, step), n in counts.items():
            totals[label, step // _STATES] += n

        def log_prob(label: bool, step: int) -> float:
            return math.log2(
                (counts[label, step] + smoothing)
                / (totals[label, step // _STATES] + smoothing * _STATES)
            )

        return cls(
            tuple(
                log_prob(True, step) - log_prob(False, step)
                for step in range(_STATES**2)
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        log_ratios = F.split(
            F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return F.aggregate(
            _steps(token), F.lit(0.0), lambda acc, step: acc + log_ratios[step]
        )


def build_training_samples(
    docs: DataFrame, sample_docs: int = 400, identifiers_per_doc: int = 50
) -> DataFrame:
    """Generate training data for a corpus with no labelled secrets: identifiers, and one random string for each.

    Each identifier is three words joined in a common naming style. At most ``sample_docs`` documents are sampled by
    hash, and each yields up to ``identifiers_per_doc`` identifiers. Common code words supply another half of that
    maximum total.
    """
    doc_hash = F.xxhash64("doc_id")
    fraction = min(1.0, 2 * sample_docs / max(docs.count(), 1))
    sampled = docs.select(doc_hash.alias("rank"), sanitize_text().alias("text")).filter(
        F.col("rank") / 2.0**64 + 0.5 <= fraction
    )
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z0-9])[A-Za-z][a-z]+(?![A-Za-z0-9])"), 0
    )
    corpus_words = (
        sampled.orderBy("rank", "text")
        .limit(sample_docs)
        .select("rank", words.alias("words"))
    )
    code_words = docs.sparkSession.range(sample_docs // 2).select(
        "id", F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    )
    draws = (
        corpus_words.union(code_words)
        .filter(F.size("words") > 0)
        .select(
            "rank",
            "words",
            F.explode(F.sequence(F.lit(1), F.lit(identifiers_per_doc))).alias("draw"),
        )
    )

    def choose(choices: Column, salt: str) -> Column:
        return choices[F.pmod(F.hash("rank", "draw", F.lit(salt)), F.size(choices))]

    def build_identifier(phrase: Column) -> Column:
        pascal_case = F.replace(F.initcap(phrase), F.lit(" "))
        numeric_suffix = F.pmod(F.hash(phrase), F.lit(3000)).cast("string")
        styles = F.array(
            *(F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
            F.upper(F.translate(phrase, " ", "_")),
            pascal_case,
            F.concat(F.left(phrase, F.lit(1)), F.substr(pascal_case, F.lit(2))),
            F.concat(
                F.translate(phrase, " ", "/"),
                choose(F.split(F.lit("/_-"), ""), "separator"),
                numeric_suffix,
            ),
        )
        return choose(styles, "style")

    def build_random_string(digest: Column) -> Column:
        base64 = F.base64(F.unhex(digest))
        alnum = F.translate(base64, "+/", "")
        styles = F.array(
            digest,
            F.upper(digest),
            base64,
            F.translate(base64, "+/", "-_"),
            alnum,
            F.upper(alnum),
            F.lower(alnum),
        )
        return F.left(choose(styles, "alphabet"), F.lit(32))

    phrase = F.lower(
        F.concat_ws(" ", *(choose(F.col("words"), f"word {n}") for n in range(3)))
    )
    values = [
        let(phrase, build_identifier),
        let(F.sha2(F.concat_ws(" ", "rank", "draw"), 256), build_random_string),
    ]
    labelled = draws.select(F.posexplode(F.array(*values)).alias("label", "value"))
    return labelled.select("value", (F.col("label") == 1).alias("is_random"))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = 20.0,
    min_bits_per_char: float = 1.0,
    mask: str = "[SECRET]",
    whole_assignments: bool = False,
) -> DataFrame:
    """Add the ``secrets`` detected in each ``text``, and a ``redacted_text`` column that replaces them with ``mask``.

    Each secret is a span of code points with a ``kind``. Spans may overlap, and are sorted by start offset and then
    in ``SECRET_KINDS`` order.

    - assign: a value of six or more characters assigned to a name such as ``password`` or ``api_key``. With
      ``whole_assignments``, the span and therefore the mask start at that name.
    - access: ``AKIA`` followed by 16 or more uppercase letters or digits.
    - hex: 24 or more lowercase hexadecimal digits.
    - random: a token of 16 or more characters that includes a letter, is not contained in another span, and has a
      log-likelihood ratio that meets both ``min_bits`` and ``min_bits_per_char``.

    Each text is scanned independently and without truncation, so duplicate rows get the same result. A null text has
    no secrets and stays null. Empty input gives empty output, and existing columns with the same names are overwritten.
    """

    def looks_random(token: Column) -> Column:
        threshold = F.greatest(F.lit(min_bits), min_bits_per_char * F.length(token))
        return token.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(token) >= threshold
        )

    def find_secrets(text: Column, tokens: Column) -> Column:
        def find_matches(pattern: str, prefilter: Column) -> Column:
            return F.when(prefilter, matches(text, pattern)).otherwise(F.array())

        def find_in_tokens(pattern: str) -> Column:
            return find_matches(
                pattern, F.exists(tokens, lambda token: token.rlike(pattern))
            )

        assignments = F.filter(
            find_matches(_ASSIGNMENT_PATTERN, text.contains(":") | text.contains("=")),
            _has_long_value,
        )
        spans_by_kind = (
            (
                assignments
                if whole_assignments
                else F.transform(assignments, _assigned_value_span)
            ),
            find_in_tokens(_ACCESS_KEY_PATTERN),
            find_in_tokens(_HEX_PATTERN),
            F.filter(
                find_matches(_TOKEN_PATTERN, F.exists(tokens, looks_random)),
                lambda match: looks_random(match.value),
            ),
        )
        return _sort_and_filter_spans(spans_by_kind)

    def build_result(text: Column, secrets: Column) -> Column:
        redacted = F.when(
            F.size(secrets) > 0,
            replace_spans(text, merge_spans(secrets), lambda _: F.lit(mask)),
        )
        return F.struct(
            secrets.alias("secrets"),
            F.coalesce(redacted, "text").alias("redacted_text"),
        )

    def scan_text(text: Column) -> Column:
        secrets = let(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
            lambda tokens: find_secrets(text, tokens),
        )
        return let(secrets, lambda spans: build_result(text, spans))

    return with_struct_fields(docs, let(sanitize_text(), scan_text))


def _steps(token: Column) -> Column:
    """Return the token's state transitions, each encoded as ``previous_state * _STATES + state``."""
    states = F.transform(
        F.regexp_extract_all(token, F.lit("."), 0),
        lambda char: F.instr(F.lit(_ALPHABET), char),
    )
    return let(
        states,
        lambda sequence: F.transform(
            sequence,
            lambda state, i: F.coalesce(F.get(sequence, i - 1), F.lit(0)) * _STATES
            + state,
        ),
    )


def _value_length(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment.value, _ASSIGNMENT_PATTERN, 2))


def _has_long_value(assignment: Column) -> Column:
    return _value_length(assignment) >= _MIN_ASSIGNED_VALUE_LENGTH


def _assigned_value_span(assignment: Column) -> Column:
    return span(assignment.end - _value_length(assignment), assignment.end)


def _sort_and_filter_spans(spans_by_kind: tuple[Column, ...]) -> Column:
    """Sort the spans of all kinds, and drop those of the last kind (``random``) that are contained in another span."""

    def add_rank(spans: Column, rank: int) -> Column:
        rank_col = F.lit(rank).alias("rank")
        return F.transform(
            spans,
            lambda s: F.struct(s.start.alias("start"), rank_col, s.end.alias("end")),
        )

    def drop_contained(spans: Column, max_ends: Column) -> Column:
        filtered = F.filter(
            spans,
            lambda s, i: (s.rank < len(SECRET_KINDS) - 1)
            | (i == 0)
            | (s.end > F.get(max_ends, i - 1)),
        )
        return F.transform(
            filtered,
            lambda s: span(s.start, s.end, kind=F.lit(list(SECRET_KINDS))[s.rank]),
        )

    sorted_spans = F.sort_array(
        F.concat(*(add_rank(spans, rank) for rank, spans in enumerate(spans_by_kind)))
    )
    return let(
        sorted_spans,
        lambda spans: let(
            running(spans.end, F.greatest),
            lambda max_ends: drop_contained(spans, max_ends),
        ),
    )
