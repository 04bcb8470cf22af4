"""Exact byte-level BPE token counts for every prefix of a text, computed in one dynamic programming pass.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself. So among the
tokens ending at a position, exactly one is compatible with the last token of the prefix preceding it, and the count at
that position is that prefix's count plus one. Truncation and token budget queries then need only these counts.
"""

import json
import re
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from daypart.llm import arrays
from daypart.llm.columns import sanitize_text, with_struct_fields
from daypart.llm.lattice import (
    LONGEST_SHORT_WORD,
    TokenLattice,
    read_vocabulary,
    iter_prefix_ends,
)

_LETTER, _NUMBER, _OTHER, _BLANK = range(4)

# Contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_PAIR_CACHE_SIZE = 500_000


class PrefixCounter:
    """Token counter that matches the ``tokenizers`` library for a byte-level BPE file, adding no special tokens."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._model = arrays.broadcast(
            spark, PrefixModel(json.loads(read_vocabulary(spark, tokenizer_path)))
        )

    def prefix_table(self, text: Column) -> Column:
        """Return the token counts of all prefixes, delta-encoded for storage as one signed byte per character."""
        return arrays.batched_udf(
            partial(_build_prefix_tables, self._model), "binary", chunk_bytes=4 << 20
        )(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def count(self, docs: DataFrame, budget: int) -> DataFrame:
        """Add the ``fit_to_budget`` fields for each ``text``, without a shuffle.

        Each text is counted independently and in full, so duplicate rows get the same result. Null text is treated as
        empty (zero tokens). Empty input yields empty output, and the added columns overwrite any of the same name.
        """
        return with_struct_fields(
            docs, fit_to_budget(self.prefix_table(sanitize_text()), F.lit(budget))
        )


def fit_to_budget(prefix_table: Column, budget: Column) -> Column:
    """Return a struct of total ``n_tokens``, and ``fit_chars`` and ``fit_tokens`` of the longest prefix within budget.

    Counts are not monotonic, so this prefix may extend past the first one over budget. A null budget is treated as 0.
    """
    longest_prefix_udf = arrays.batched_udf(
        _find_longest_prefixes, "n_tokens long, fit_chars long, fit_tokens long"
    )
    return longest_prefix_udf(prefix_table, F.greatest(budget, F.lit(0)).cast("long"))


def tokens_in_prefix(prefix_table: Column, chars: Column) -> Column:
    """Return the token count of the first ``chars`` characters, encoded in isolation. Null is treated as 0."""
    return arrays.batched_udf(_count_prefix_tokens, "long")(
        prefix_table, F.greatest(chars, F.lit(0)).cast("long")
    )


class PrefixModel:
    """A tokenizer's BPE merges. Token IDs 0-255 are byte values; merged tokens get IDs from 256 in merge order."""

    def __init__(self, config: dict):
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_token_flags = any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
        if (
            not is_byte_level
            or has_token_flags
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("ignore_merges")
        ):
            raise ValueError(
                "Prefix counts need a plain byte-level BPE tokenizer, without a normalizer."
            )
        self.specials = [token["content"] for token in config["added_tokens"]]

        # The tokenizer file maps printable bytes to themselves and the rest, in order, to characters from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unprintable = [byte for byte in range(256) if byte not in printable]
        token_ids = {chr(byte): byte for byte in printable} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        tokens = [bytes([byte]) for byte in range(256)]
        self.halves = [None] * 256
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in token_ids:
                raise ValueError(
                    "Prefix counts need a tokenizer in which one merge makes each token."
                )
            token_ids[left + right] = len(tokens)
            self.halves.append((token_ids[left], token_ids[right]))
            tokens.append(tokens[token_ids[left]] + tokens[token_ids[right]])
        self.merges = {pair: token for token, pair in enumerate(self.halves) if pair}
        self.lattice = TokenLattice(
            {token: token_id for token_id, token in enumerate(tokens)}, len(tokens)
        )
        self._verdicts: dict[int, bool] = {}

    def tables(self, texts: pa.Array) -> pa.Array:
        data, _ = arrays.to_byte_buffer(texts)
        code_points, bounds = arrays.to_code_points(texts)
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        special_starts, special_ends = np.searchsorted(
            offsets, self._special_spans(data)
        )
        word_bounds, space_starts, space_ends, contraction_starts = _pretokenize(
            code_points, np.append(bounds, special_ends)
        )

        counts = arrays.bounds_of(self._changes(data, offsets[word_bounds]))[offsets]
        # A prefix ending in a whitespace run or inside a contraction is pre-tokenized differently from the full text.
        # Correct contractions first, since they depend on the count for whitespace that is followed by a word.
        counts[contraction_starts + 2] = counts[contraction_starts] + 2
        run_lengths = offsets[space_ends] - offsets[space_starts]
        run_bounds = arrays.bounds_of(run_lengths)
        run_deltas = self._changes(
            data[arrays.ranges(offsets[space_starts], run_lengths)], run_bounds
        )
        counts[space_ends] = counts[space_starts] + np.diff(
            arrays.bounds_of(run_deltas)[run_bounds]
        )

        deltas = np.diff(counts)
        # A special token is encoded as ordinary text until its last character, where it becomes a single token.
        deltas[special_ends - 1] = counts[special_starts] + 1 - counts[special_ends - 1]
        return arrays.cut(pa.array(deltas).cast(pa.int8()).to_numpy(), bounds)

    def _special_spans(self, data: np.ndarray) -> np.ndarray:
        longest_first = sorted(
            (special.encode() for special in self.specials), key=len, reverse=True
        )
        matches = re.finditer(
            b"|".join(map(re.escape, longest_first)) or b"(?!)", data.tobytes()
        )
        return np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T

    def _changes(self, data: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        """Return the per-byte deltas of the prefix token count within each word."""
        words = arrays.cut(data, word_bounds).dictionary_encode()
        word_bytes, bounds = arrays.to_byte_buffer(words.dictionary)
        last_tokens = self.lattice.longest(word_bytes, bounds)
        counts = np.ones(len(word_bytes), np.int32)
        for prefix_length, ends in iter_prefix_ends(bounds):
            ends = ends[self.lattice.length[last_tokens[ends]] < prefix_length]
            while len(ends):
                prev_ends = ends - self.lattice.length[last_tokens[ends]]
                counts[ends] = counts[prev_ends] + 1
                codes, pairs = pd.factorize(
                    last_tokens[prev_ends].astype(np.int64) << 32 | last_tokens[ends]
                )
                ends = ends[
                    ~np.fromiter(map(self._stays_apart, pairs.tolist()), bool)[codes]
                ]
                last_tokens[ends] = self.lattice.shorter[last_tokens[ends]]
        for word_index in np.flatnonzero(np.diff(bounds) > LONGEST_SHORT_WORD):
            word_slice = slice(bounds[word_index], bounds[word_index + 1])
            counts[word_slice] = self._count_long(last_tokens[word_slice].tolist())
        deltas = np.diff(counts, prepend=0)
        deltas[bounds[:-1]] = 1
        deltas_by_word = arrays.cut(pa.array(deltas).cast(pa.int8()).to_numpy(), bounds)
        return arrays.to_byte_buffer(deltas_by_word.take(words.indices))[0].view(
            np.int8
        )

    def _count_long(self, longest_tokens: list[int]) -> list[int]:
        last_tokens, counts = [None], [0]
        for longest_token in longest_tokens:
            for token, length in self.lattice.chain(longest_token):
                if last_tokens[-length] is None or self._stays_apart(
                    last_tokens[-length] << 32 | token
                ):
                    break
            last_tokens.append(token)
            counts.append(counts[-length] + 1)
        return counts[1:]

    def _stays_apart(self, pair: int) -> bool:
        """Return whether a token pair re-encodes to itself.

        Undoes both tokens' merges in reverse order, checking that no merge across their boundary takes priority.
        """
        is_compatible = self._verdicts.get(pair)
        if is_compatible is None:
            left, right = divmod(pair, 1 << 32)
            rank_limit = len(self.halves)
            while (
                is_compatible := self.merges.get((left, right), rank_limit)
                >= rank_limit
            ) and max(left, right) >= 256:
                if left > right:
                    rank_limit, left = left, self.halves[left][1]
                else:
                    rank_limit = right + 1
                    right = self.halves[right][0]
            if len(self._verdicts) >= _PAIR_CACHE_SIZE:
                self._verdicts.clear()
            self._verdicts[pair] = is_compatible
        return is_compatible


def _classify_char(char: str) -> int:
    """Classify a character using the ``tokenizers`` library, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    matches = (
        char_class
        for char_class, sample in enumerate("a1!")
        if len(pre_tokenizer.pre_tokenize_str(sample + char)) == 1
    )
    return next(matches, _BLANK)


def _pretokenize(
    code_points: np.ndarray, segment_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return word boundaries, starts and ends of split whitespace runs, and starts of three-character contractions."""
    char_classes = arrays.map_code_points(code_points, _classify_char, np.uint8)
    is_segment_bound = np.zeros(len(code_points) + 3, bool)
    is_segment_bound[segment_bounds] = True
    is_word_bound = is_segment_bound[:-2].copy()
    is_word_bound[1:-1] |= char_classes[1:] != char_classes[:-1]

    run_bounds = np.flatnonzero(is_word_bound)
    is_space_before_word = (
        char_classes[run_bounds[:-1]] == _BLANK
    ) & ~is_segment_bound[run_bounds[1:]]
    starts = run_bounds[:-1][is_space_before_word]
    ends = run_bounds[1:][is_space_before_word]
    is_word_bound[ends - 1] = True
    is_word_bound[ends] = code_points[ends - 1] != ord(" ")

    apostrophes = np.flatnonzero(is_word_bound[:-1] & (code_points == ord("'")))
    contraction_starts = []
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[
                ~is_segment_bound[matches + offset]
                & (code_points.take(matches + offset, mode="clip") == ord(char))
            ]
        is_word_bound[matches + 1], is_word_bound[matches + 1 + len(suffix)] = (
            False,
            True,
        )
        contraction_starts += [matches] * (len(suffix) - 1)
    is_split = ends - starts > 1
    return (
        np.flatnonzero(is_word_bound),
        starts[is_split],
        ends[is_split],
        np.concatenate(contraction_starts),
    )


def _build_prefix_tables(model: Broadcast, texts: pa.Array) -> pa.Array:
    return model.value.tables(texts)


def _cumulative_counts(tables: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    deltas, bounds = arrays.to_byte_buffer(tables)
    return arrays.bounds_of(deltas.view(np.int8)), bounds


def _find_longest_prefixes(tables: pa.Array, budgets: pa.Array) -> pa.Array:
    counts, bounds = _cumulative_counts(tables)
    starts, ends = bounds[:-1], bounds[1:]
    # Cumulative counts never drop below their value at a text's start, so later texts cannot affect the suffix minimum.
    suffix_min = np.minimum.accumulate(counts[::-1])[::-1]
    limits = counts[starts] + np.minimum(
        budgets.to_numpy(), counts[ends] - counts[starts]
    )
    prefix_ends = np.minimum(np.searchsorted(suffix_min, limits, "right") - 1, ends)
    return arrays.to_struct_array(
        n_tokens=counts[ends] - counts[starts],
        fit_chars=prefix_ends - starts,
        fit_tokens=counts[prefix_ends] - counts[starts],
    )


def _count_prefix_tokens(tables: pa.Array, chars: pa.Array) -> pa.Array:
    counts, bounds = _cumulative_counts(tables)
    return pa.array(
        counts[bounds[:-1] + np.minimum(chars.to_numpy(), np.diff(bounds))]
        - counts[bounds[:-1]]
    )
