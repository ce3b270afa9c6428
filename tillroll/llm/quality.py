"""Quality rules: counts that any text must pass, and a language-model ratio.

Hashed word n-grams of a document are more or less likely under a multinomial
of trusted documents than under one of the whole corpus. The log of that ratio
per n-gram is the document's score; one fixed threshold decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.units import UnitStore, words

BUCKETS = 1 << 15
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
#: Labelled documents of each kind that the trusted model and the threshold are fitted on, at most.
LABELLED_ROWS = 5000
#: Occurrences of an n-gram that the ratio assumes before it has seen any; rare ones say little.
PRIOR_COUNT = 10
#: A good document rejected weighs as much as so many poor ones kept.
GOOD_WEIGHT = 3


@lru_cache(maxsize=1)
def _word_hashes() -> UnitStore:
    return UnitStore(lambda found: [(xxhash.xxh3_64_intdigest(word),) for word in found], np.uint64, limit=200_000)


def _hashes(found: list[str]) -> np.ndarray:
    return _word_hashes().numbers(found)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes in a row (wrapping 64-bit arithmetic)."""
    mixed = (left ^ left >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + right
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all single words and pairs of neighbouring words."""
    pairs = _mix(hashes[:-1], hashes[1:])
    return (np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that stand in a three-word window found more than once."""
    if len(hashes) <= WINDOW:
        return 0
    windows = _mix(_mix(hashes[:-2], hashes[1:-1]), hashes[2:])
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for shift in range(WINDOW):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to LABELLED_ROWS documents of good and of poor quality each, picked by
    a hash of their doc_id: doc_id and good. Toxic ones count as neither."""
    good = F.coalesce(F.col("quality") == 1, F.lit(False)) & (F.coalesce("toxic", F.lit(0)) == 0)
    parts = [labels.filter(rule).select(F.col("doc_id").cast("long"), F.lit(kind).alias("good")).distinct()
             .orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS)
             for kind, rule in ((True, good), (False, F.col("quality") == 0))]
    chosen = parts[0].unionByName(parts[1])
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all whole texts of ``docs`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(ngram_buckets(_hashes(words(text.as_py() or ""))), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():  # one row per bucket at most
        total[bucket] = n
    return total


class QualityModel:
    """Log ratio per n-gram bucket, and the lowest score that is good enough."""

    def __init__(self, ratio: np.ndarray, threshold: float):
        self.ratio, self.threshold = ratio, threshold

    def score(self, hashes: np.ndarray) -> float:
        buckets = ngram_buckets(hashes)
        return float(self.ratio[buckets].mean()) if len(buckets) else 0.0


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Model from all texts of ``docs`` and a bounded number of labelled ones.

    Half of the good documents make the trusted multinomial. The other half and
    the poor ones set the threshold, where the weighted sum of good documents
    kept and poor ones rejected, as shares of their kind, is largest. Without
    labelled documents of both kinds nothing is rejected."""
    raw = bucket_counts(docs)
    labelled = _trusted(docs, labels)
    trusted = F.col("good") & (F.xxhash64("doc_id", F.lit("half")) % 2 == 0)
    target = bucket_counts(labelled.filter(trusted))
    expected = raw * (target.sum() / max(1, raw.sum()))
    model = QualityModel(np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT)), -np.inf)
    scored = score_documents(labelled.filter(~trusted), model, keep=("good",)).filter("not base_failed")
    rows = sorted(tuple(row) for row in scored.select("score", "good").collect())
    scores, good = np.array([score for score, _ in rows]), np.array([kind for _, kind in rows], bool)
    if good.any() and not good.all():
        poor_out = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
        good_out = np.concatenate([[0], np.cumsum(good)]) / good.sum()
        cut = int(np.argmax(poor_out - GOOD_WEIGHT * good_out))
        if cut:
            model.threshold = float((scores[cut - 1] + scores[min(cut, len(scores) - 1)]) / 2)
    return model


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(texts: pa.Array, model: QualityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """COUNTS of each text (one row each), whether it fails them, whether it is kept, and its score."""
    rows, scores = [], []
    for text in texts:
        text = text.as_py() or ""
        found = words(text)
        hashes = _hashes(found)
        rows.append((len(found), sum(map(len, found)), sum(map(text.count, SYMBOLS)),
                     repeated_lines(text), repeated_words(hashes)))
        scores.append(model.score(hashes))
    counts, scores = np.array(rows, np.int64).reshape(-1, len(COUNTS)), np.array(scores, np.float64)
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
    return counts, failed, ~failed & (scores >= model.threshold), scores


def score_documents(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts, score and verdict of each document (doc_id, text).

    A missing text has no words. ``base_failed`` holds for fewer than 50 words
    or over half of them in repeated windows; ``kept`` for all others that
    score at least the threshold. Columns named in ``keep`` stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept, scores = judge(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column) for column in counts.T), pa.array(failed), pa.array(kept),
                 pa.array(scores), *batch.columns[2:]],
                ["doc_id", *COUNTS, "base_failed", "kept", "score", *keep])

    extra = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(
        run, "doc_id long, " + "".join(f"{name} long, " for name in COUNTS)
        + "base_failed boolean, kept boolean, score double" + extra)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(at), shared.value)[2]))

    return docs.mapInArrow(run, docs.schema)
