"""Sample SentencePiece segmentations reproducibly and decode them losslessly.

Uses forward-filtering backward-sampling. The forward pass sums the weights of all paths to each lattice position. The
backward pass samples one piece at a time in proportion to those sums, giving an exact sample of the full segmentation.
Pieces never cross word boundaries, so the forward pass runs once per distinct word. Each random draw depends only on
the row's key and the position in its text.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypart.llm import arrays
from daypart.llm.columns import let, sanitize_text, with_struct_fields
from daypart.llm.lattice import (
    LONGEST_SHORT_WORD,
    NO_TOKEN,
    TokenLattice,
    read_vocabulary,
    iter_prefix_ends,
)

_SPACE_MARK = "▁"


class PieceCodec:
    """Encodes and decodes text with a SentencePiece model, which must have byte fallback.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``. Unigram
    models provide these probabilities. BPE models only rank their pieces, so Zipf probabilities are assigned by rank.
    Text is not normalised, and a literal ``▁`` is encoded as bytes, so every text round-trips unchanged.
    """

    def __init__(self, spark: SparkSession, model_path: str, alpha: float = 0.5):
        self._model = arrays.broadcast(
            spark, PieceModel(read_vocabulary(spark, model_path), alpha)
        )

    def encode(self, docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
        """Add ``piece_ids``, one sampled segmentation of each ``text``, and ``round_trip``, whether it decodes back.

        The result is deterministic for a given ``key``, text and ``seed`` across partitions and retries; null is a
        valid key. Text is never truncated, empty text has no pieces, and null text gives null. No shuffle is needed.
        Empty input gives empty output, and existing columns with the same names are overwritten.
        """
        return_schema = "piece_ids array<int>, round_trip boolean"
        sample_udf = arrays.batched_udf(
            partial(_sample_segmentations, self._model),
            return_schema,
            chunk_bytes=4 << 20,
        )

        def propagate_null(result: Column) -> Column:
            return result.withField(
                "piece_ids", F.when(F.col("text").isNotNull(), result.piece_ids)
            )

        return with_struct_fields(
            docs,
            let(
                sample_udf(sanitize_text(), F.xxhash64(F.lit(seed), key)),
                propagate_null,
            ),
        )

    def decode(self, piece_ids: Column) -> Column:
        """Decode piece IDs to text, preserving nulls. Control pieces are skipped and invalid UTF-8 is replaced."""
        model = self._model
        return F.make_valid_utf8(
            F.arrow_udf(lambda ids: model.value.decode(ids), "binary")(piece_ids).cast(
                "string"
            )
        )


class PieceModel:
    """A SentencePiece vocabulary as byte strings with log weights."""

    def __init__(self, model: bytes, alpha: float):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        fallbacks = {
            n: bytes([int(processor.id_to_piece(n)[1:-1], 16)])
            for n in piece_ids
            if processor.is_byte(n)
        }
        if len(fallbacks) != 256:
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        special_ids = {
            n
            for n in piece_ids
            if processor.is_control(n)
            or processor.is_unknown(n)
            or processor.is_unused(n)
        }
        normal_ids = [
            n for n in piece_ids if n not in fallbacks and n not in special_ids
        ]
        id_to_bytes = fallbacks | {
            n: processor.id_to_piece(n).replace(_SPACE_MARK, " ").encode()
            for n in normal_ids
        }

        self.surfaces = pa.array([id_to_bytes.get(n, b"") for n in piece_ids])
        self.lattice = TokenLattice(
            {piece: n for n, piece in id_to_bytes.items()}, len(piece_ids)
        )
        self.is_fallback = np.isin(piece_ids, list(fallbacks))
        # Never use byte fallback for a character that has its own piece.
        single_char_ids = np.array(
            [n for n in normal_ids if len(processor.id_to_piece(n)) == 1], int
        )
        self.lattice.shorter[single_char_ids] = NO_TOKEN

        scores = np.array([processor.get_score(n) for n in normal_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.arange(len(normal_ids)) + 1.0)
        scores -= np.logaddexp.reduce(scores)
        self.weights = np.full(len(piece_ids), alpha * scores.min())
        self.weights[normal_ids] = alpha * scores

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        data, offsets = arrays.to_byte_buffer(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + arrays.bounds_of(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.cut(data, word_offsets).dictionary_encode()

        dict_bytes, dict_offsets = arrays.to_byte_buffer(words.dictionary)
        longest = self.lattice.longest(dict_bytes, dict_offsets)
        log_sums = self._forward(longest, dict_offsets)

        rng_bases = seeds - offsets[:-1].astype(np.uint64) * np.uint64(
            arrays.GOLDEN_RATIO_64
        )
        rng_bases = np.repeat(
            rng_bases, np.diff(np.searchsorted(word_offsets, offsets))
        )
        ends = word_offsets[1:] - 1
        nodes = dict_offsets[words.indices.to_numpy() + 1] - 1
        remaining = np.diff(word_offsets)
        sampled_ids = np.full(len(data), NO_TOKEN, np.int32)
        for word_idx in np.flatnonzero(remaining > LONGEST_SHORT_WORD):
            word_slice = slice(
                nodes[word_idx] + 1 - remaining[word_idx], nodes[word_idx] + 1
            )
            positions = np.arange(word_offsets[word_idx], word_offsets[word_idx + 1])
            sampled_ids[positions] = self._sample_long(
                longest[word_slice].tolist(), _uniform(rng_bases[word_idx], positions)
            )

        active = np.flatnonzero(remaining <= LONGEST_SHORT_WORD)
        while len(active):
            ends = ends[active]
            nodes = nodes[active]
            remaining = remaining[active]
            rng_bases = rng_bases[active]
            sampled_ids[ends] = pieces = self._draw(
                longest[nodes], log_sums, nodes, remaining, _uniform(rng_bases, ends)
            )
            sizes = self.lattice.length[pieces]
            ends = ends - sizes
            nodes = nodes - sizes
            remaining = remaining - sizes
            active = np.flatnonzero(remaining)
        positions = np.flatnonzero(sampled_ids != NO_TOKEN)
        return arrays.to_list_array(
            sampled_ids[positions], np.searchsorted(positions, offsets)
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.binary())]
        sizes = piece_ids.value_lengths().fill_null(0).to_numpy()
        for rows in arrays.slice_by_size(sizes, 1 << 18):
            surfaces = self.surfaces.take(piece_ids[rows].flatten())
            joined = pc.binary_join(
                arrays.to_list_array(surfaces, arrays.bounds_of(sizes[rows])),
                pa.scalar(b""),
            )
            joined = pc.if_else(
                pc.starts_with(joined, " "),
                pc.binary_replace_slice(joined, 0, 1, ""),
                joined,
            )
            texts.append(pc.if_else(piece_ids[rows].is_valid(), joined, None))
        return pa.concat_arrays(texts)

    def _path_weights(
        self,
        pieces: np.ndarray,
        log_sums: np.ndarray,
        nodes: np.ndarray,
        prefix_lengths,
    ) -> np.ndarray:
        """Return the total log weight of the paths that reach each node through the given piece.

        ``prefix_lengths`` is the number of bytes from the start of the word through each node.
        """
        sizes = self.lattice.length[pieces]
        return self.weights[pieces] + log_sums[nodes - sizes] * (sizes < prefix_lengths)

    def _forward(self, longest: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        log_sums = np.zeros(len(longest))
        for prefix_length, nodes in iter_prefix_ends(offsets):
            pieces = longest[nodes]
            node_sums = self._path_weights(pieces, log_sums, nodes, prefix_length)
            active = np.arange(len(nodes))
            while len(
                pending := np.flatnonzero(
                    (pieces := self.lattice.shorter[pieces]) != NO_TOKEN
                )
            ):
                active, pieces = active[pending], pieces[pending]
                node_sums[active] = _log_add_exp(
                    node_sums[active],
                    self._path_weights(pieces, log_sums, nodes[active], prefix_length),
                )
            log_sums[nodes] = node_sums
        return log_sums

    def _draw(
        self,
        pieces: np.ndarray,
        log_sums: np.ndarray,
        nodes: np.ndarray,
        prefix_lengths: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Sample one piece per node by inverse CDF, visiting candidates from longest to shortest."""
        sampled_ids = pieces.copy()
        active = np.arange(len(pieces))
        while len(active):
            draws = draws - np.exp(
                self._path_weights(pieces, log_sums, nodes, prefix_lengths)
                - log_sums[nodes]
            )
            pieces = self.lattice.shorter[pieces]
            pending = np.flatnonzero((draws >= 0) & (pieces != NO_TOKEN))
            active = active[pending]
            pieces = pieces[pending]
            nodes = nodes[pending]
            prefix_lengths = prefix_lengths[pending]
            draws = draws[pending]
            sampled_ids[active] = pieces
        return sampled_ids

    def _sample_long(self, longest: list[int], draws: np.ndarray) -> list[int]:
        """Run both passes on one long word. Return the sampled piece ending at each byte, or ``NO_TOKEN``."""
        edges = {
            head: [
                (*edge, self.weights.item(edge[0])) for edge in self.lattice.chain(head)
            ]
            for head in set(longest)
        }
        log_sums = [0.0]
        for head in longest:
            path_scores = [log_sums[-size] + weight for _, size, weight in edges[head]]
            max_score = max(path_scores)
            log_sums.append(
                max_score
                + math.log(sum(math.exp(score - max_score) for score in path_scores))
            )
        sampled_ids = [NO_TOKEN] * len(longest)
        end = len(longest)
        while end:
            draw = draws.item(end - 1)
            for piece, size, weight in edges[longest[end - 1]]:
                sampled_ids[end - 1], draw = piece, draw - math.exp(
                    log_sums[end - size] + weight - log_sums[end]
                )
                if draw < 0:
                    break
            end -= size
        return sampled_ids


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using functions that NumPy vectorises."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.abs(a - b)))


def _uniform(rng_bases: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Generate uniform values in [0, 1) with a counter-based RNG."""
    return (
        arrays.mix64(
            rng_bases + positions.view(np.uint64) * np.uint64(arrays.GOLDEN_RATIO_64)
        )
        >> 11
    ).view(np.int64) / 2.0**53


def _sample_segmentations(
    model: Broadcast, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    piece_ids = model.value.sample(texts, seeds.to_numpy().view(np.uint64))
    round_trip = pc.equal(model.value.decode(piece_ids), texts.cast(pa.binary()))
    return arrays.to_struct_array(piece_ids=piece_ids, round_trip=round_trip)
