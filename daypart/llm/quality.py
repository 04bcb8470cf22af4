"""Line-level quality filtering: remove lines that fail the rules and reject documents that lose too much text."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypart.llm import arrays
from daypart.llm.columns import (
    WORD_PATTERN,
    let,
    sanitize_text,
    with_struct_fields,
    words,
)

SYMBOLS = "#*$%&|<>"
LINE_FAILURE_REASONS = ("navigation", "punctuation", "boilerplate")

# Phrases common in website boilerplate notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)

# Labels of links and buttons.
MENU_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SENTENCE_END_PATTERN = r"[.!?:;…。！？؟।][\"'’”»)\]」]*\s*\z"
_MENU_SEPARATOR_PATTERN = r" [|>»›·•] "
_NOISE_PATTERN = rf"[!?{SYMBOLS}]{{2,}}"


@dataclass(frozen=True)
class LineRules:
    """Line-level quality rules. A line can fail for these reasons:

    - navigation: it is only a menu label, or has two or more menu separators and exceeds ``separators_per_word``.
    - punctuation: it has three or more symbol runs such as ``!!`` and exceeds ``noise_per_word``; or it lacks terminal
      punctuation, unless it has at least ``paragraph_words`` words and contains a sentence boundary.
    - boilerplate: it has at most ``notice_words`` words and contains one of the ``notices``; or it has too few distinct
      words; or it duplicates an earlier line of the document.
    """

    separators_per_word: float = 0.15
    noise_per_word: float = 0.2
    paragraph_words: int = 20
    notice_words: int = 30
    notices: tuple[str, ...] = BOILERPLATE_PHRASES
    menu_labels: tuple[str, ...] = MENU_LABELS

    def fault(self, line: Column) -> Column:
        """Return the first of ``LINE_FAILURE_REASONS`` that applies to the line in isolation, or null. Blank lines pass."""

        def classify(line_words: Column) -> Column:
            n_words = F.size(line_words)

            def exceeds_density(
                pattern: str, min_matches: int, max_per_word: float
            ) -> Column:
                return F.regexp_count(line, F.lit(pattern)) > F.greatest(
                    F.lit(min_matches - 1), n_words * max_per_word
                )

            is_label = (n_words <= 5) & line.rlike(
                rf"(?i)\A\P{{L}}*(?:{_build_phrase_pattern(self.menu_labels)})\P{{L}}*\z"
            )
            is_prose = (
                (n_words >= self.paragraph_words) & line.contains(". ")
            ) | line.rlike(_SENTENCE_END_PATTERN)
            is_notice = (n_words <= self.notice_words) & line.rlike(
                f"(?i){_build_phrase_pattern(self.notices)}"
            )
            # The vocabulary of prose grows at least as fast as the square root of its length.
            is_repetitive = F.size(F.array_distinct(line_words)) < F.least(
                0.3 * n_words, 3 * F.sqrt(n_words)
            )
            return (
                F.when(n_words == 0, F.lit(None))
                .when(
                    is_label
                    | exceeds_density(
                        _MENU_SEPARATOR_PATTERN, 2, self.separators_per_word
                    ),
                    "navigation",
                )
                .when(
                    ~is_prose | exceeds_density(_NOISE_PATTERN, 3, self.noise_per_word),
                    "punctuation",
                )
                .when(is_notice | is_repetitive, "boilerplate")
            )

        return let(words(line), classify)


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    max_loss: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the cleaned ``text``, quality metrics and pass/fail flags to each row of ``docs``, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in trigrams
      that occur more than once) describe the original text.
    - ``base_failed``: it has fewer than ``min_words`` words, or over ``max_repeat_percent`` are in repeated trigrams.
    - ``clean_text`` contains the passing lines, ``lost_share`` is the fraction of characters removed, and
      ``n_<reason>_lines`` counts the removed lines by failure reason.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_loss``.

    A null text is treated as empty and rejected. Each row is evaluated independently on its full text, so duplicate
    rows get the same result and empty input gives empty output. The added columns overwrite any of the same name.
    """
    word_stats_udf = arrays.batched_udf(
        _compute_word_stats,
        "n_words long, word_chars long, n_symbols long, n_repeat_words long",
    )

    def build_result(stats: Column) -> Column:
        word_stats, line_stats = stats.counts, stats.lines
        base_failed = (word_stats.n_words < min_words) | (
            100 * word_stats.n_repeat_words > max_repeat_percent * word_stats.n_words
        )
        return F.struct(
            *(
                word_stats[name].alias(name)
                for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")
            ),
            base_failed.alias("base_failed"),
            (~base_failed & (line_stats.lost_share <= max_loss)).alias("kept"),
            *(
                line_stats[name].alias(name)
                for name in ("n_dup_lines", "lost_share", "clean_text")
            ),
            *(
                line_stats[reason].alias(f"n_{reason}_lines")
                for reason in LINE_FAILURE_REASONS
            ),
        )

    cleaned = let(
        F.split(sanitize_text(), "\n"), lambda lines: _clean_lines(lines, rules)
    )
    return with_struct_fields(
        docs,
        let(
            F.struct(
                word_stats_udf(sanitize_text()).alias("counts"), cleaned.alias("lines")
            ),
            build_result,
        ),
    )


def _clean_lines(lines: Column, rules: LineRules) -> Column:
    def count_chars(line_array: Column) -> Column:
        return F.length(F.array_join(line_array, ""))

    def build_summary(reasons: Column, valid_lines: Column) -> Column:
        counts = {
            reason: F.size(F.filter(reasons, lambda x: x == reason))
            for reason in LINE_FAILURE_REASONS[:-1]
        }
        counts["boilerplate"] = (
            F.size(lines)
            - F.size(valid_lines)
            - counts["navigation"]
            - counts["punctuation"]
        )
        return F.struct(
            (F.size(lines) - F.size(_deduplicate_lines(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            F.coalesce(
                1 - F.try_divide(count_chars(valid_lines), count_chars(lines)),
                F.lit(0.0),
            ).alias("lost_share"),
            F.array_join(valid_lines, "\n").alias("clean_text"),
            *(count.cast("long").alias(reason) for reason, count in counts.items()),
        )

    def filter_and_summarize(reasons: Column) -> Column:
        valid_lines = _deduplicate_lines(
            F.filter(lines, lambda _, i: reasons[i].isNull())
        )
        return let(valid_lines, lambda valid: build_summary(reasons, valid))

    return let(F.transform(lines, lambda line: rules.fault(line)), filter_and_summarize)


def _deduplicate_lines(lines: Column) -> Column:
    """Drop duplicate lines, keeping the first. Blank lines are temporarily tagged with their index to preserve them all."""
    tagged = F.transform(
        lines,
        lambda line, i: F.when(line.rlike(WORD_PATTERN), line).otherwise(
            F.concat_ws("\n", line, i)
        ),
    )
    return F.transform(
        F.array_distinct(tagged), lambda line: F.substring_index(line, "\n", 1)
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    data, bounds = arrays.to_byte_buffer(texts)
    tokenized = arrays.split_words(data, bounds)
    n_words = np.diff(tokenized.bounds)
    word_bytes = np.diff(
        arrays.bounds_of(tokenized.ends - tokenized.starts)[tokenized.bounds]
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    return arrays.to_struct_array(
        n_words=n_words,
        word_chars=word_bytes
        - np.diff(np.searchsorted(arrays.find_continuation_bytes(data), bounds)),
        n_symbols=np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), bounds)),
        n_repeat_words=_count_words_in_repeated_ngrams(tokenized.codes, n_words),
    )


def _count_words_in_repeated_ngrams(
    codes: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    doc_idx = np.repeat(np.arange(len(n_words)), n_words)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    ngram_ids = doc_idx[starts]
    for offset in range(3):
        ngram_ids = (
            pa.array(ngram_ids << 32 | codes[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(int)
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(codes), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(doc_idx[in_repeated_ngram], minlength=len(n_words))
