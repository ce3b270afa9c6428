"""Toxicity by a weighted lexicon, learned from labelled documents.

Texts are folded first: look-alike letters of other scripts, accents and digits
that stand for letters become plain letters. An Aho-Corasick automaton then
finds all terms in one pass. A term is the beginning of a word or a whole word;
exception phrases are two words in which a term means no harm. The weights found
are added up and divided by the square root of the number of words.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each kind that the lexicon is learned from, at most.
LABELLED_ROWS = 10_000
#: Terms that are looked at more closely; the others tell less about the label.
CANDIDATES = 5000
#: Log-likelihood gain from which a term counts as a sign and not as chance.
MIN_GAIN = 16.0
#: What a toxic document still counts for once another term has explained it.
EXPLAINED = 0.6
#: Harmless documents that must hold a phrase before it is an exception.
EXCEPTION_DOCS = 5
SHORTEST, LONGEST = 4, 12  # letters of a term that is the beginning of a word

#: Cyrillic and Greek letters, digits and signs, each followed by the letter it passes for.
LOOK_ALIKES = "аa вb еe кk мm нh оo рp сc тt уy хx іi јj ѕs һh αa βb εe ιi κk νv οo ρp τt υu χx 0o 1i 3e 4a 5s 7t 8b @a $s"


def _fold_table() -> dict[int, str]:
    """What each character becomes: accented and wide letters their base, signs a space.

    As a 1 may stand for i or l, those two are one letter."""
    table = {code: " " for code in range(128) if not chr(code).isalnum()}
    for code in (*range(0xA0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)):
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        table[code] = base if base.isalnum() else " "
    table |= {ord(pair[0]): pair[1] for pair in LOOK_ALIKES.split()}
    return table | {code: "i" for code, base in table.items() if base == "l"} | {ord("l"): "i"}


_FOLD = _fold_table()


def folded_words(text: str | None) -> list[str]:
    return (text or "").lower().translate(_FOLD).split()


def _joined(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _fragments(word: str) -> Iterator[str]:
    """Terms that the word would hold: its beginnings and itself, each after a space."""
    for size in range(SHORTEST, min(len(word), LONGEST) + 1):
        yield f" {word[:size]}"
    yield f" {word} "


def _automaton(terms: dict[str, object]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, value in terms.items():
        automaton.add_word(term, value)
    automaton.make_automaton()
    return automaton


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with their weights, exception phrases, and the length-normalised
    sum of weights that is as likely toxic as not."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    even: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        terms = {term: (len(term), weight) for term, weight in self.weights.items()}
        terms |= {phrase: (len(phrase), None) for phrase in self.exceptions}
        return _automaton(terms) if terms else None

    def score(self, sum_of_weights: float, n_words: int) -> float:
        """0 without a term, towards 1 the more terms there are for the length."""
        found = normalised(sum_of_weights, n_words)
        return found / (found + self.even)


def normalised(sum_of_weights: float, n_words: int) -> float:
    return sum_of_weights / max(1, n_words) ** 0.5


def weight_in(automaton: ahocorasick.Automaton | None, words: list[str]) -> tuple[float, int]:
    """Weights of all terms in the folded words outside of exception phrases, and
    the number of these terms."""
    if automaton is None:
        return 0.0, 0
    hits, harmless = [], []
    for end, (size, weight) in automaton.iter(_joined(words)):
        if weight is None:
            harmless.append((end - size + 1, end))
        else:
            hits.append((end - size + 1, weight))
    if harmless:
        starts, ends = (np.array(side) for side in zip(*sorted(harmless)))
        reach = np.maximum.accumulate(ends)
        last = np.searchsorted(starts, [start for start, _ in hits], "right") - 1
        hits = [hit for hit, at in zip(hits, last) if at < 0 or reach[at] <= hit[0]]
    return sum(weight for _, weight in hits), len(hits)


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of up to LABELLED_ROWS documents of each label, picked by a hash of their doc_id."""
    known = labels.filter(F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").alias("toxic"))
    parts = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
             for label in (0, 1)]
    return docs.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(parts[0].unionByName(parts[1])), "doc_id").select("text", "toxic")


def _gain(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much likelier the labels of documents with a term become if it tells of toxicity."""
    own = toxic / np.maximum(toxic + clean, 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(toxic * np.log(own / share)) + np.nan_to_num(clean * np.log((1 - own) / (1 - share)))
    return np.where(own > share, gain, 0.0)


def _candidates(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """The terms that alone tell most about the label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(*batch.columns):
                found[toxic.as_py()].update({part for word in set(folded_words(text.as_py())) for part in _fragments(word)})
            terms = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([counts[term] for term in terms], pa.int64()) for counts in found)],
                ["term", "clean", "toxic"])

    found = sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = n_toxic / (n_toxic + n_clean)
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - share))).otherwise(0.0)
    gain = F.col("toxic") * F.log(own / share) + clean
    best = found.filter((F.col("toxic") > 0) & (own > share)).withColumn("gain", gain).filter(F.col("gain") >= MIN_GAIN)
    return [row.term for row in best.orderBy(F.col("gain").desc(), "term").limit(CANDIDATES).collect()]


def _occurrences(sample: DataFrame, terms: list[str]) -> list[tuple[int, list[int]]]:
    """Label and terms (by their number) of each document of the sample."""
    shared = sample.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            found = [sorted({i for _, i in automaton.iter(_joined(folded_words(text.as_py())))}) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["toxic", "terms"])

    return [(row.toxic, row.terms) for row in sample.mapInArrow(run, "toxic int, terms array<int>").collect()]


def _weights(terms: list[str], docs: list[tuple[int, list[int]]]) -> dict[str, float]:
    """Terms chosen one after the other, each for the toxic documents that those
    before it explain least, with the log of their odds ratio.

    So the other words of a toxic text with many copies don't enter the lexicon."""
    toxic = np.array([label for label, _ in docs], bool)
    doc = np.repeat(np.arange(len(docs)), [len(found) for _, found in docs])
    term = np.fromiter((i for _, found in docs for i in found), np.int64, len(doc))
    counts = [np.bincount(term[toxic[doc] == label], minlength=len(terms)) for label in (False, True)]
    n_clean, n_toxic = (~toxic).sum(), toxic.sum()
    open_, left, weights = np.ones(len(terms), bool), toxic.astype(float), {}
    # Of terms that tell the same, the longest beginning of a word comes first.
    preference = np.array([len(name) - 100 * name.endswith(" ") for name in terms]) * 1e-6
    while open_.any():
        gain = _gain(np.bincount(term, left[doc], len(terms)), counts[0], n_toxic / len(docs))
        best = int(np.argmax(np.where(open_, gain + preference, -np.inf)))
        if gain[best] < MIN_GAIN:
            break
        odds = (counts[1][best] + 0.5) / (n_toxic + 1) / ((counts[0][best] + 0.5) / (n_clean + 1))
        weights[terms[best]] = float(np.log(odds))
        left[doc[term == best]] *= EXPLAINED
        open_ &= [not (name.startswith(terms[best]) or terms[best].startswith(name)) for name in terms]
    return weights


def _phrases(sample: DataFrame, weights: dict[str, float]) -> list[tuple[int, str]]:
    """(toxic, phrase) for each document of the sample and each two words in it of which one holds a term."""
    shared = sample.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton({term: len(term) for term in shared.value})
        for batch in batches:
            labels, phrases = [], []
            for text, toxic in zip(*batch.columns):
                joined, found = _joined(folded_words(text.as_py())), set()
                for end, size in automaton.iter(joined):
                    start = end - size + 1
                    after = joined.find(" ", start + 1)
                    before = joined.rfind(" ", 0, start) if start else -1
                    further = joined.find(" ", after + 1)
                    found |= {joined[before:after + 1]} if before >= 0 else set()
                    found |= {joined[start:further + 1]} if further >= 0 else set()
                labels += [toxic.as_py()] * len(found)
                phrases += found
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(phrases, pa.string())], ["toxic", "phrase"])

    rows = sample.mapInArrow(run, "toxic int, phrase string").groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    return [tuple(row) for row in rows.filter(F.col("clean") >= EXCEPTION_DOCS).select("phrase", "toxic", "clean").collect()]


def _even_point(rows: list[tuple[float, int]]) -> float:
    """The value that divides toxic from clean documents with the fewest mistakes, as shares of each."""
    found = defaultdict(lambda: [0, 0])
    for value, toxic in rows:
        found[value][toxic] += 1
    values = sorted(found)
    counts = np.array([found[value] for value in values], float)
    right = np.cumsum(counts[:, 0])[:-1] / counts[:, 0].sum() + 1 - np.cumsum(counts[:, 1])[:-1] / counts[:, 1].sum()
    cut = int(np.argmax(right))
    return (values[cut] + values[cut + 1]) / 2


def fit(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Takes up to LABELLED_ROWS documents of each label, so all that reaches the
    driver is bounded. Of several labels for one doc_id the highest counts. If one
    of the labels is missing or no term stands out, the lexicon is empty."""
    sample = _sample(docs, labels)
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    sample = sample.select("text", F.col("toxic").cast("int"))
    terms = _candidates(sample, sizes[1], sizes[0])
    weights = _weights(terms, _occurrences(sample, terms)) if terms else {}
    if not weights:
        return Lexicon({})
    share = sizes[1] / (sizes[0] + sizes[1])
    harmless = frozenset(phrase for phrase, toxic, clean in _phrases(sample, weights) if toxic <= share * (toxic + clean))
    lexicon = Lexicon(weights, harmless)
    rows = [(normalised(row.weight, row.n_words), row.toxic) for row in _weigh(sample, lexicon, ["toxic"]).collect()]
    return Lexicon(weights, harmless, _even_point(rows)) if len({value for value, _ in rows}) > 1 else Lexicon({})


def _weigh(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            rows = []
            for text in batch.column(0):
                words = folded_words(text.as_py())
                weight, terms = weight_in(automaton, words)
                rows.append((len(words), terms, weight, shared.value.score(weight, len(words))))
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, columns, types)],
                                             [*keep, "n_words", "n_terms", "weight", "score"])

    kept = "".join(f"{name} {docs.schema[name].dataType.simpleString()}, " for name in keep)
    return docs.select("text", *keep).mapInArrow(run, kept + "n_words long, n_terms long, weight double, score double")


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_terms``, ``weight`` and ``score`` of each row of ``docs`` (doc_id, text).

    The score lies between 0 and 1, and from 0.5 on a document is likelier toxic
    than not. Missing and empty texts score 0. Whole texts are read, however long;
    a row that is there twice is scored twice; other columns are ignored."""
    return _weigh(docs.select(F.col("doc_id").cast("long"), "text"), lexicon, ["doc_id"])
