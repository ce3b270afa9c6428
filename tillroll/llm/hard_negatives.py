"""Hard negatives by threshold joins over an inverted index.

An anchor's best rows are found by asking for all rows above a threshold and
lowering it until enough have come. At each threshold the inverted index leaves
out the first dimensions of every vector, as many as cannot reach the threshold
by themselves. Partial scores are added up from the last dimension on, and a row
is dropped once its own and the anchor's remaining norms cannot lift it over the
threshold. Scores are inner products of whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.context import new_run_folder
from tillroll.llm.blocks import search_blocks

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these shares (in hundredths) of the positive's.
LEAST, MOST = 30, 90

BLOCK_ROWS = 50_000
FIRST_THRESHOLD = 0.8  # of the highest score that the norms allow
NEXT_THRESHOLD = 0.7  # of the one before
LAST_THRESHOLD = 0.02  # below this share, all rows are compared
STEP = 8  # dimensions added up between two prunings
LARGEST = float(1 << 28)  # norm up to which a hundred times any score fits into a long


class Postings:
    """The inverted index for one threshold: rows by the first step that is indexed for them."""

    def __init__(self, norms: np.ndarray, threshold: float):
        left_out = (norms[:, 1:] < threshold).sum(1)
        self.rows = np.argsort(left_out, kind="stable")
        self.ends = np.searchsorted(left_out[self.rows], np.arange(norms.shape[1] - 1), "right")


class ThresholdIndex:
    """Rows of one block, all of the same number of dimensions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self._vectors = ids, labels, vectors
        self._order = np.argsort((vectors.astype(np.float64) ** 2).sum(0), kind="stable")  # weak dimensions are left out first
        self._columns = vectors[:, self._order].astype(np.float64)
        self._bounds = [*range(0, vectors.shape[1], STEP), vectors.shape[1]]
        self._norms = self._norms_up_to(self._columns)
        self._highest = float(self._norms[:, -1].max())
        self._postings: dict[float, Postings] = {}

    def _norms_up_to(self, columns: np.ndarray) -> np.ndarray:
        """Norms of each vector's first dimensions, up to every bound."""
        squares = np.cumsum(columns ** 2, axis=1)
        return np.sqrt(np.concatenate([np.zeros((len(columns), 1)), squares[:, np.array(self._bounds[1:]) - 1]], 1))

    def _above(self, anchor: np.ndarray, share: float, wanted: np.ndarray) -> np.ndarray:
        """Rows among the ``wanted`` that may score ``share`` of the highest possible score or more."""
        if share not in self._postings:
            self._postings[share] = Postings(self._norms, share * self._highest)
        postings, columns = self._postings[share], anchor[self._order].astype(np.float64)
        norms = self._norms_up_to(columns[None])[0]
        threshold = share * self._highest * norms[-1] * (1 - 1e-9)
        at = np.flatnonzero(wanted[postings.rows[:postings.ends[-1]]])
        rows, scores = postings.rows[at], np.zeros(len(at))
        for step in range(len(self._bounds) - 2, -1, -1):
            low, high = self._bounds[step], self._bounds[step + 1]
            n = np.searchsorted(at, postings.ends[step])
            scores[:n] += self._columns[rows[:n], low:high] @ columns[low:high]
            rest = norms[step] * self._norms[rows[:n], step]
            stays = np.ones(len(at), bool)
            stays[:n] = scores[:n] + rest >= threshold
            if not stays.all():
                at, rows, scores = at[stays], rows[stays], scores[stays]
        return rows

    def search(self, anchor: np.ndarray, wanted: np.ndarray,
               choose: Callable[[np.ndarray, np.ndarray, float], list | None]) -> list:
        """What ``choose`` makes of the rows found, their scores and the score above
        which none is missing; the threshold falls until it is satisfied."""
        share = FIRST_THRESHOLD
        norm = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        while norm and share > LAST_THRESHOLD:
            rows = self._above(anchor, share, wanted)
            chosen = choose(rows, self._vectors[rows] @ anchor, share * self._highest * norm)
            if chosen is not None:
                return chosen
            share *= NEXT_THRESHOLD
        rows = np.flatnonzero(wanted)
        return choose(rows, self._vectors[rows] @ anchor, -np.inf)

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Positions of the ``k`` highest scores, ties to the smaller id."""
        if len(rows) > k:
            high = np.flatnonzero(scores >= np.partition(scores, len(rows) - k)[len(rows) - k])
            return high[np.lexsort((self.ids[rows[high]], -scores[high]))[:k]]
        return np.lexsort((self.ids[rows], -scores))


def _vectors(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimension)


def _build(found: pa.Table) -> dict[int, ThresholdIndex]:
    """An index for each number of dimensions."""
    found = found.combine_chunks()
    sizes = found.column("dimension").to_numpy()
    indexes = {}
    for dimension in np.unique(sizes).tolist():
        part = found.filter(pa.array(sizes == dimension)).combine_chunks()
        indexes[dimension] = ThresholdIndex(
            part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
            _vectors(pa.concat_arrays(part.column("vector").chunks), dimension))
    return indexes


def _search_anchors(blocked: DataFrame, anchors: DataFrame, blocks: int,
                    answer: Callable[[ThresholdIndex, np.ndarray, int, int, list], Iterator[tuple]], schema: str) -> DataFrame:
    """``answer`` for each of the ``anchors`` (vec_id, label, dimension, vector, positives) from every block."""
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    names = [part.split()[0] for part in schema.split(",")]

    def search(indexes: dict[int, ThresholdIndex], asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for anchor, label, dimension, vector, positives in zip(*(asked.column(name) for name in (
                "vec_id", "label", "dimension", "vector", "positives"))):
            index = indexes.get(dimension.as_py())
            if index:
                rows += answer(index, vector.values.to_numpy(), anchor.as_py(), label.as_py(), positives.as_py())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    none = F.lit(None).cast("array<long>").alias("positives")
    rows = blocked.select("block", F.lit(False).alias("asks"), "vec_id", "label", "dimension", "vector", none)
    return search_blocks(rows.unionByName(anchors.select(every, F.lit(True).alias("asks"), "vec_id", "label",
                                                         "dimension", "vector", "positives")),
                         _build, search, schema)


def _positives(index: ThresholdIndex, vector: np.ndarray, anchor: int, label: int, _: None) -> Iterator[tuple]:
    wanted = (index.labels == label) & (index.ids != anchor)
    most = min(POSITIVES, int(wanted.sum()))
    if not most:
        return

    def choose(rows: np.ndarray, scores: np.ndarray, complete_from: float) -> list | None:
        if (scores >= complete_from).sum() < most:
            return None
        return [(anchor, int(index.ids[rows[i]]), int(scores[i])) for i in index.best(rows, scores, most)]

    yield from index.search(vector, wanted, choose)


def _negatives(index: ThresholdIndex, vector: np.ndarray, anchor: int, label: int, positives: list[int]) -> Iterator[tuple]:
    """Rows of other labels in the window of each different score of the positives."""
    wanted = index.labels != label

    def choose(rows: np.ndarray, scores: np.ndarray, complete_from: float) -> list | None:
        found = []
        for positive in positives:
            inside = (LEAST * positive <= 100 * scores) & (100 * scores <= MOST * positive)
            inside = np.flatnonzero(inside & (scores >= complete_from))
            if len(inside) < NEGATIVES and 100 * complete_from > LEAST * positive:
                return None
            best = inside[index.best(rows[inside], scores[inside], NEGATIVES)]
            found += [(anchor, positive, int(index.ids[rows[i]]), int(scores[i])) for i in best]
        return found

    yield from index.search(vector, wanted, choose)


def _first(found: DataFrame, keys: list[str], item: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), item)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``table`` has vec_id, embedding and label. A score is the inner product of
    two vectors whose components are multiplied by SCALE and rounded down. The
    positives of an anchor are the POSITIVES other rows of its label with the
    highest scores. For each, the NEGATIVES highest-scoring rows of other labels
    that score between LEAST and MOST hundredths of it are returned: anchor_id,
    positive_id, rank from 1, negative_id, positive_score and negative_score.
    Ties go to the smaller vec_id; where there are fewer rows, all are taken.

    Rows without a vec_id or label take no part, nor do vectors that are
    missing, empty, hold missing or non-finite components, or are so long that
    scores would not fit into a long. Only vectors of equal length are compared.
    A row that is there twice can be found twice; of anchors with the same
    vec_id the first by label and vector counts. Every anchor meets every block,
    so work grows with anchors times rows, less what the index spares."""
    spark = table.sparkSession
    folder = new_run_folder(spark, "hard-negatives")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = (table.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .withColumns({"vector": scaled, "asked": F.coalesce(is_anchor, F.lit(False))}).filter(norm < LARGEST)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size("vector").cast("long").alias("dimension"),
                    "vector", "asked"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-rows.count() // BLOCK_ROWS))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long"))
    anchors = (rows.filter("asked").groupBy("vec_id").agg(F.min(F.struct("label", "dimension", "vector")).alias("row"))
               .select("vec_id", "row.*"))

    found = _search_anchors(blocked, anchors.withColumn("positives", F.lit(None).cast("array<long>")), blocks, _positives,
                            "anchor_id long, positive_id long, positive_score long")
    _first(found, ["anchor_id"], "positive_id", "positive_score", POSITIVES).drop("rank").write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives")
    scores = (positives.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_set("positive_score").alias("positives")))
    found = _search_anchors(blocked, anchors.join(scores, "vec_id"), blocks, _negatives,
                            "anchor_id long, positive_score long, negative_id long, negative_score long")
    negatives = _first(found, ["anchor_id", "positive_score"], "negative_id", "negative_score", NEGATIVES)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
