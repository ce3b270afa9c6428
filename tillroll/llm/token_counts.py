"""Word-piece token counts without building the pieces.

A trie over the vocabulary gets failure links, each with the number of tokens
that following it completes. One pass over a word's bytes then gives the length
of its greedy longest-match tokenization.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.units import UnitStore, slices, words


def rank_table(ranks: str) -> dict[bytes, int]:
    """Tokens and their ids from the text of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}


class PieceCounter:
    """Counts the longest-match tokens of a word over ``vocabulary``.

    Nodes of the trie are numbered from 0, the root. ``_done[v]`` tokens are
    complete once no longer match continues from v, and matching goes on at
    ``_link[v]``, which stands for the rest."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self._next: dict[int, int] = {}
        ends, parents = [False], [(0, 0)]
        for token in vocabulary:
            node = 0
            for byte in token:
                edge = node << 8 | byte
                if edge not in self._next:
                    self._next[edge] = len(ends)
                    ends.append(False)
                    parents.append((node, byte))
                node = self._next[edge]
            ends[node] = node > 0
        children: dict[int, list[int]] = {}
        for node in range(1, len(ends)):
            children.setdefault(parents[node][0], []).append(node)
        self._link, self._done = [-1] * len(ends), [0] * len(ends)
        queue = deque(children.get(0, ()))
        while queue:
            node = queue.popleft()
            queue.extend(children.get(node, ()))
            if ends[node]:
                self._link[node], self._done[node] = 0, 1
                continue
            parent, byte = parents[node]
            at, done = self._link[parent], self._done[parent]
            while at >= 0 and at << 8 | byte not in self._next:
                done += self._done[at]
                at = self._link[at]
            if at >= 0:
                self._link[node], self._done[node] = self._next[at << 8 | byte], done

    def count(self, word: bytes) -> int:
        """Number of tokens; 1 for a word that the vocabulary can't spell."""
        node = total = 0
        for byte in word:
            while (onward := self._next.get(node << 8 | byte)) is None:
                total += self._done[node]
                node = self._link[node]
                if node < 0:
                    return 1
            node = onward
        while node:
            total += self._done[node]
            node = self._link[node]
            if node < 0:
                return 1
        return total


@lru_cache(maxsize=1)
def _word_lengths(ranks: str) -> UnitStore:
    counter = PieceCounter(rank_table(ranks))
    return UnitStore(lambda found: [(counter.count(b" " + word.encode()),) for word in found])


def token_counts(docs: DataFrame, ranks: str) -> DataFrame:
    """Words and greedy longest-match tokens of each whole text of ``docs``.

    ``ranks`` is the text of a byte-level rank file whose word-initial tokens
    start with a space; each word, separated by ASCII white space, is matched
    with a space before it. A missing or empty text has 0 of both."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _word_lengths(shared.value)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                found = [lengths.numbers(words(part)) for part in slices(text.as_py() or "")]
                n_words.append(sum(map(len, found)))
                n_tokens.append(int(sum(part.sum(dtype=np.int64) for part in found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()),
                                              pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")
