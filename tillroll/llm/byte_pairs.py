"""Byte-level BPE encoding and decoding by replaying merges.

The distinct words that a worker meets together are merged together: an index
from the rank of each adjacent token pair to the places where it stands lets
every merge, in rank order, touch only those places and their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.token_counts import rank_table
from tillroll.llm.units import PRE_TOKENS, UnitStore, byte_units, slices, unit_text


class MergeReplay:
    """Token ids of words for a rank table that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._single = [ranks[bytes([byte])] for byte in range(256)]
        self._pairs: dict[tuple[int, int], int] = {}

    def _rank(self, left: int, right: int) -> int:
        """Rank of the token that the pair merges to, or -1."""
        rank = self._pairs.get((left, right))
        if rank is None:
            if len(self._pairs) > 1_000_000:
                self._pairs.clear()
            rank = self._pairs[left, right] = self._ranks.get(self._bytes[left] + self._bytes[right], -1)
        return rank

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word, all words merged at once.

        ``places[rank]`` holds the left places of pairs that merge to ``rank``.
        A place is stale once its pair has changed. If a merge makes a pair of
        lower rank, that one goes first, as it would in a single word."""
        single, rank_of, seen = self._single, self._rank, self._pairs.get
        tokens: list[int] = []
        after: list[int] = []
        before: list[int] = []
        bounds = [0]
        places: dict[int, list[int]] = {}
        for word in words:
            start = len(tokens)
            tokens.extend([single[byte] for byte in word])
            end = len(tokens)
            bounds.append(end)
            after.extend(range(start + 1, end + 1))
            before.extend(range(start - 1, end - 1))
            if end > start:
                after[-1] = before[start] = -1
            for at in range(start, end - 1):
                rank = seen((tokens[at], tokens[at + 1]))
                if rank is None:
                    rank = rank_of(tokens[at], tokens[at + 1])
                if rank >= 0:
                    places.setdefault(rank, []).append(at)
        waiting = list(places)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            todo = places.pop(rank)
            todo.sort(reverse=True)
            while todo:
                at = todo.pop()
                right = after[at]
                if tokens[at] < 0 or right < 0 or rank_of(tokens[at], tokens[right]) != rank:
                    continue
                tokens[at], tokens[right] = rank, -1
                onward = after[at] = after[right]
                lower = False
                if onward >= 0:
                    before[onward] = at
                    found = rank_of(rank, tokens[onward])
                    if found >= 0:
                        if found not in places:
                            places[found] = []
                            heappush(waiting, found)
                        places[found].append(at)
                        lower = found < rank
                left = before[at]
                if left >= 0:
                    found = rank_of(tokens[left], rank)
                    if found >= 0:
                        if found not in places:
                            places[found] = []
                            heappush(waiting, found)
                        places[found].append(left)
                        lower = lower or found < rank
                if lower and todo:
                    if rank in places:
                        places[rank] += todo
                    else:
                        places[rank] = todo
                        heappush(waiting, rank)
                    break
        return [[token for token in tokens[a:b] if token >= 0] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _store(ranks: str) -> UnitStore:
    from regex import compile as pattern

    replay, split = MergeReplay(rank_table(ranks)), pattern(PRE_TOKENS).findall
    known: dict[str, list[int]] = {}  # words that units share, with other punctuation around them

    def work_out(units: list) -> list[list[int]]:
        parts = [split(unit_text(unit)) for unit in units]
        if len(known) > 300_000:
            known.clear()
        new = [part for part in dict.fromkeys(part for found in parts for part in found) if part not in known]
        known.update(zip(new, replay.encode([part.encode() for part in new])))
        return [[token for part in found for token in known[part]] for found in parts]

    return UnitStore(work_out)


@lru_cache(maxsize=1)
def _token_bytes(ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in id order, and where each token starts."""
    table = sorted((rank, token) for token, rank in rank_table(ranks).items())
    lengths = np.zeros(table[-1][0] + 1, np.int64)
    lengths[[rank for rank, _ in table]] = [len(token) for _, token in table]
    return np.frombuffer(b"".join(token for _, token in table), np.uint8), np.concatenate([[0], np.cumsum(lengths)])


def _encoding(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _store(shared.value)

        def rows(doc_ids, ids):
            offsets = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
            values = pa.array(np.concatenate(ids).astype(np.int32))
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()),
                                               pa.ListArray.from_arrays(pa.array(offsets), values)],
                                              ["doc_id", "token_ids"])

        for batch in batches:
            doc_ids, ids, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(np.concatenate([store.numbers(byte_units(part)) for part in slices(text.as_py() or "")]))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held > 1 << 21:
                    yield rows(doc_ids, ids)
                    doc_ids, ids, held = [], [], 0
            if ids:
                yield rows(doc_ids, ids)

    return run


def _decoding(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts = _token_bytes(shared.value)
        for batch in batches:
            texts = []
            for i in range(batch.num_rows):
                ids = batch.column(1)[i].values.to_numpy()
                ends = np.cumsum(starts[ids + 1] - starts[ids])
                lengths = np.diff(ends, prepend=0)
                total = int(ends[-1]) if len(ends) else 0
                texts.append(data[np.repeat(starts[ids] - ends + lengths, lengths) + np.arange(total)].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "token_ids", "decoded"])

    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and token_ids (array of int).

    ``ranks`` is the text of a rank file. Every match of the split pattern is
    encoded by itself; strings of special tokens are ordinary text. A missing
    text counts as empty and has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return _texts(docs).mapInArrow(_encoding(shared), "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select("doc_id", "token_ids").mapInArrow(
        _decoding(shared), "doc_id long, token_ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: number of ids, a digest of them and of the bytes decoded from them.

    One worker encodes and decodes a text, so that a core keeps one worker's tables in memory, not two."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    encoding, decoding = _encoding(shared), _decoding(shared)
    decoded = _texts(docs).mapInArrow(lambda batches: decoding(encoding(batches)),
                                      "doc_id long, token_ids array<int>, decoded binary")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
