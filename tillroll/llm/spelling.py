"""Groups of spelling variants: rare words one edit away from a common one.

Words are arranged in a trie by how often they hold each group of letters. One
inserted, deleted or replaced character adds one to at most one group and takes
one from at most one, so a depth-first search that may spend one surplus and
one deficit reaches every near word. Words in the leaves it reaches are compared
character by character.

The first levels of the trie, over three large groups, also spread the work:
each node's words are a block of their own, or several if there are many.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import new_run_folder
from tillroll.llm.blocks import search_blocks
from tillroll.operators.skew import lookup

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A word's form occurs at least so many times as often as the word.
DOMINANCE = 5

LETTER_GROUPS = 32  # a character's group is its code point modulo this
LARGE_GROUPS = 3
LARGE_GROUP_MOST = 31  # higher counts of a large group share a node, so there are 32 ** 3 nodes at most
BLOCK_WORDS = 50_000
STORED_WORDS = 500_000
PAIRS = 1 << 20  # compared at a time

#: Changes of the three counts that cost at most one surplus and one deficit.
_STEPS = np.array([step for step in product((-1, 0, 1), repeat=LARGE_GROUPS)
                   if step.count(1) <= 1 and step.count(-1) <= 1])


def word_counts(docs: DataFrame, pattern: str = WORD) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts of ``docs``;
    words match ``pattern`` and have A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, found = regex.compile(pattern).findall, Counter()

        def emit() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(find((text.as_py() or "").encode().lower().decode()))
                if len(found) > STORED_WORDS:
                    yield emit()
                    found.clear()
        yield emit()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words as one array of code points, with their letter counts."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), self.lengths)
        counts = np.bincount(owner * LETTER_GROUPS + self._codes % LETTER_GROUPS, minlength=len(words) * LETTER_GROUPS)
        self.counts = np.minimum(counts, 100).astype(np.int8).reshape(-1, LETTER_GROUPS)

    def characters(self, words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
        """``width`` characters of each of ``words`` from position ``first``, 0 past its end."""
        at = first[:, None] + np.arange(width)
        inside = at < self.lengths[words][:, None]
        return np.where(inside, self._codes[np.where(inside, self.starts[words][:, None] + at, 0)], 0)

    def ends(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and of the last ``size`` characters of each word."""
        every = np.arange(len(self.lengths))
        weights = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, size + 1, dtype=np.uint64)
        return tuple((self.characters(every, first, size) * weights).sum(1, dtype=np.uint64)
                     for first in (np.zeros_like(every), np.maximum(self.lengths - size, 0)))


def node_of(counts: np.ndarray) -> np.ndarray:
    """Letter counts added up to those of the three large groups."""
    groups = [counts[:, group::LARGE_GROUPS].sum(1, dtype=np.int64) for group in range(LARGE_GROUPS)]
    return np.minimum(np.stack(groups, 1), LARGE_GROUP_MOST)


def one_edit_apart(left: Words, a: np.ndarray, right: Words, b: np.ndarray) -> np.ndarray:
    """True where word ``a`` of ``left`` and ``b`` of ``right`` differ by exactly one
    inserted, deleted or replaced character."""
    result = np.zeros(len(a), bool)
    longest = np.maximum(left.lengths[a], right.lengths[b])
    order = np.argsort(-longest, kind="stable")
    while len(order):
        width = int(longest[order[0]]) + 1
        now, order = order[:max(1, 4 * PAIRS // width)], order[max(1, 4 * PAIRS // width):]
        start = np.zeros(len(now), np.int64)
        x, y = left.characters(a[now], start, width), right.characters(b[now], start, width)
        differs = x != y
        first = differs.argmax(1)[:, None]
        after = np.arange(width - 1) >= first
        more = left.lengths[a[now]] - right.lengths[b[now]]
        result[now] = np.select(
            [more == 0, more == 1, more == -1],
            [differs.sum(1) == 1, ~((x[:, 1:] != y[:, :-1]) & after).any(1), ~((x[:, :-1] != y[:, 1:]) & after).any(1)],
            False)
    return result


class LetterTrie:
    """Words sorted by their letter counts: a node is a range of the sorted vectors."""

    def __init__(self, words: list[str], counts: list[int], shortest: int):
        texts = Words(words)
        order = np.lexsort(texts.counts.T[::-1])
        self.names = [words[i] for i in order]
        self.n = np.array(counts, np.int64)[order]
        self.words = Words(self.names)
        new = np.ones(len(order), bool)
        new[1:] = (self.words.counts[1:] != self.words.counts[:-1]).any(1)
        self._first = np.append(np.flatnonzero(new), len(order))
        self._leaves = self.words.counts[self._first[:-1]]
        self._size = shortest // 2
        self._ends = self.words.ends(self._size)

    def _reached(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, leaf) pairs within one surplus and one deficit, depth first."""
        every = np.arange(len(counts))
        spent = np.zeros(len(counts), np.int8)
        stack, found = [(0, len(self._leaves), 0, every, spent, spent)], []
        while stack:
            start, end, level, asked, surplus, deficit = stack.pop()
            if not len(asked):
                continue
            if level == LETTER_GROUPS:
                found.append((asked, np.full(len(asked), start)))
                continue
            if end - start <= 4:
                for leaf in range(start, end):
                    more = counts[asked, level:] - self._leaves[leaf, level:]
                    fits = ((surplus + np.maximum(more, 0).sum(1, dtype=np.int64) <= 1)
                            & (deficit + np.maximum(-more, 0).sum(1, dtype=np.int64) <= 1))
                    found.append((asked[fits], np.full(int(fits.sum()), leaf)))
                continue
            column = self._leaves[start:end, level]
            edges = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), end - start]
            own = counts[asked, level]
            for low, high in zip(edges, edges[1:]):
                more = own - column[low]
                up, down = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
                fits = (up <= 1) & (down <= 1)
                stack.append((start + low, start + high, level + 1, asked[fits], up[fits], down[fits]))
        if not found:
            return every[:0], every[:0]
        return np.concatenate([asked for asked, _ in found]), np.concatenate([leaf for _, leaf in found])

    def near(self, asked: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, word) pairs that are exactly one edit apart, in parts.

        An edit leaves the first or the last half of the shortest words'
        length as it is, which spares most comparisons."""
        query, leaf = self._reached(asked.counts)
        sizes = self._first[leaf + 1] - self._first[leaf]
        parts = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS, int(sizes.sum()) + PAIRS, PAIRS))
        head, tail = asked.ends(self._size)
        for low, high in zip([0, *parts.tolist()], [*parts.tolist(), len(leaf)]):
            if low >= high:
                continue
            n = sizes[low:high]
            a = np.repeat(query[low:high], n)
            b = np.repeat(self._first[leaf[low:high]] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            alike = (head[a] == self._ends[0][b]) | (tail[a] == self._ends[1][b])
            a, b = a[alike], b[alike]
            near = one_edit_apart(asked, a, self.words, b)
            yield a[near], b[near]


def _visits(words: DataFrame) -> DataFrame:
    """Each word (word, n) once as a row to search, in its own node, and once as
    a question to every node that its near words may be in."""
    scale = (LARGE_GROUP_MOST + 1) ** np.arange(LARGE_GROUPS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = node_of(Words(batch.column(0).to_pylist()).counts)
            near = own[:, None] + _STEPS
            word, step = np.nonzero(((near >= 0) & (near <= LARGE_GROUP_MOST)).all(2))
            rows = batch.take(pa.array(np.concatenate([np.arange(len(own)), word])))
            nodes = np.concatenate([own @ scale, near[word, step] @ scale])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(nodes), pa.array(np.arange(len(nodes)) >= len(own))],
                                             ["word", "n", "node", "asks"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, node long, asks boolean")


def near_words(words: DataFrame, shortest: int = MIN_LENGTH) -> DataFrame:
    """For each of the distinct ``words`` (word, n) that has near ones: their
    number ``n_near`` and the one of largest n, ``best`` (n, word), ties to the
    smallest in code-point order. No word is shorter than ``shortest``."""
    rows = _visits(words)
    sizes = rows.filter("NOT asks").groupBy("node").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("parts"))
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")))
    part = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(own)
    rows = rows.join(F.broadcast(sizes), "node")  # a row per node, 32,768 at most
    rows = rows.select("asks", "word", "n", "node", F.explode(part).alias("part"))
    rows = rows.select((F.col("part") * (LARGE_GROUP_MOST + 1) ** LARGE_GROUPS + F.col("node")).alias("block"),
                       "asks", "word", "n")

    def build(found: pa.Table) -> LetterTrie:
        return LetterTrie(found.column("word").to_pylist(), found.column("n").to_pylist(), shortest)

    def search(trie: LetterTrie, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for query, near in trie.near(Words(asked.column("word").to_pylist())):
            order = np.lexsort((-trie.n[near], query))
            query, near = query[order], near[order]
            own, first, counts = np.unique(query, return_index=True, return_counts=True)
            best = []
            for start, size in zip(first.tolist(), counts.tolist()):
                most = near[start:start + size]
                most = most[trie.n[most] == trie.n[most[0]]]
                best.append(min(trie.names[i] for i in most))
            yield pa.RecordBatch.from_arrays(
                [asked.column("word").take(pa.array(own)), pa.array(counts), pa.array(trie.n[near[first]]),
                 pa.array(best, pa.string())], ["word", "n_near", "best_n", "best_word"])

    found = search_blocks(rows, build, search, "word string, n_near long, best_n long, best_word string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best_word").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, where the chain of ``forms`` (word, form) from it ends.

    Each round follows every root to that word's own root, which doubles the
    steps taken. Occurrences grow along a chain, so it has an end, and few steps."""
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/roots-0")
    for step in range(1, 64):
        roots = spark.read.parquet(f"{folder}/roots-{step - 1}")
        uses = roots.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further")).join(uses, "root")
        if not further.limit(1).count():
            break
        (lookup(roots, further, "root", roots.count()).select("word", F.coalesce("further", "root").alias("root"))
         .write.parquet(f"{folder}/roots-{step}"))
    return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE, pattern: str = WORD) -> DataFrame:
    """Words of ``docs`` (text) with the common word each may be a variant of.

    Words are those of at least ``min_length`` characters that occur at least
    ``min_count`` times. Returns ``word``; ``form``, its near word with the most
    occurrences, if that has ``dominance`` times its own; ``root``, where the
    chain of forms from the word ends; ``n``, ``n_near`` and ``form_n``.

    Missing and empty texts have no words. A row that is there twice counts
    twice. Words may be of any length, and other columns are ignored."""
    if min_length < 2:
        raise ValueError("min_length must be 2 or more")
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "spelling")
    common = word_counts(docs, pattern).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    common.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    dominant = F.col("best.n") >= dominance * F.col("n")
    words.join(near_words(words, min_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, F.col("best.word")).alias("form"),
        F.when(dominant, F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.filter(F.col("form").isNotNull()), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
