"""Token lattice for looking up the vocabulary tokens that end at each byte of a word."""

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from daypart.sources.folders import escape_glob

NO_TOKEN = -1

# Processing is vectorized across words up to this length, one byte at a time. The rare longer ones are faster in a loop.
LONGEST_SHORT_WORD = 128


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any file system Spark supports. Bare file names resolve under ``$TOKENIZER_DIR``."""
    if "/" not in path:
        path = f"{os.environ['TOKENIZER_DIR']}/{path}"
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(
        spark.read.format("binaryFile").load(escape_glob(path)).first().content
    )


class TokenLattice:
    """Finds the tokens ending at a position by taking the ``longest`` match and following ``shorter`` suffix links."""

    def __init__(self, ids: Mapping[bytes, int], vocab_size: int):
        self.length = np.zeros(vocab_size, np.int32)
        self.shorter = np.full(vocab_size, NO_TOKEN, np.int32)
        nodes = {b"": 0}
        for token, token_id in ids.items():
            suffixes = [token[start:] for start in range(len(token))]
            self.length[token_id] = len(token)
            self.shorter[token_id] = next(
                (ids[suffix] for suffix in suffixes[1:] if suffix in ids), NO_TOKEN
            )
            for suffix in suffixes:
                nodes.setdefault(suffix, len(nodes))
        # Trie of reversed tokens. Entry n of the index is the transition into node n.
        self._steps = pd.Index(
            [nodes[suffix[1:]] << 8 | suffix[0] if suffix else -1 for suffix in nodes]
        )
        self._token_at = np.array(
            [ids.get(suffix, NO_TOKEN) for suffix in nodes], np.int32
        )

    def longest(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the longest token that ends at each byte without crossing a word boundary."""
        longest_ids = np.full(len(data), NO_TOKEN, np.int32)
        is_mid_word = np.ones(len(data) + 1, bool)
        is_mid_word[bounds] = False
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(ends):
            nodes = self._steps.get_indexer(nodes << 8 | data[ends - depth])
            matched = np.flatnonzero(nodes > 0)
            ends, nodes = ends[matched], nodes[matched]
            token_ids = self._token_at[nodes]
            terminal = np.flatnonzero(token_ids != NO_TOKEN)
            longest_ids[ends[terminal]] = token_ids[terminal]
            active = np.flatnonzero(is_mid_word[ends - depth])
            ends = ends[active]
            nodes = nodes[active]
            depth = depth + 1
        return longest_ids

    def chain(self, token_id: int) -> Iterator[tuple[int, int]]:
        """Yield (id, length) for the token and every token that is a suffix of it, longest first."""
        while token_id != NO_TOKEN:
            yield token_id, self.length.item(token_id)
            token_id = self.shorter.item(token_id)


def iter_prefix_ends(bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each prefix length from 1 up, with the offset of that prefix's last byte in every short word that has one."""
    starts, sizes = bounds[:-1], np.diff(bounds)
    for prefix_len in range(1, LONGEST_SHORT_WORD + 1):
        is_active = (sizes >= prefix_len) & (sizes <= LONGEST_SHORT_WORD)
        starts = starts[is_active]
        sizes = sizes[is_active]
        if not len(starts):
            return
        yield prefix_len, starts + prefix_len - 1
