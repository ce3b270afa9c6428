"""Nearest neighbours by multiprobe hashing with p-stable projections.

Every vector falls into one bucket per table. A query also visits buckets next
to its own, in the order in which they are likely to hold its neighbours. All
vectors in visited buckets are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.context import new_run_folder

TABLES = 8
PROJECTIONS = 6
PROBES = 400  # buckets a query visits over all tables
WIDTH = 1.5  # of a bucket, in distances to the k-th neighbour within the sample
SAMPLE_ROWS = 2000  # vectors that the bucket width is fitted on
QUERY_BLOCK = 1024  # queries that are searched in one pass over the vectors
CHUNK = 1024


def usable(vector: str) -> Column:
    """True for vectors with only finite components, not all of them zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


class Hashing:
    """Bucket keys of vectors, and the keys a query visits."""

    def __init__(self, dimension: int, width: float, seed: int = 0):
        random = np.random.default_rng(seed)
        self._lines = random.standard_normal((TABLES, dimension, PROJECTIONS))
        self._shift = random.uniform(0, 1, (TABLES, 1, PROJECTIONS))
        self._mix = random.integers(1, 1 << 62, (TABLES, 1, PROJECTIONS)) | 1
        self._width = width

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Positions along the projections, in bucket widths: table, vector, projection."""
        return vectors @ self._lines / self._width + self._shift

    def keys(self, places: np.ndarray) -> np.ndarray:
        return (np.floor(places).astype(np.int64) * self._mix).sum(2)

    def probes(self, query: np.ndarray) -> list[tuple[int, int]]:
        """(table, key) of the buckets to visit, likeliest first.

        A neighbour lies one bucket further along some projections with a
        likelihood that falls with the squared distances to those borders. Sets
        of borders come from a heap by that sum: each set leads on to the one
        with its last border exchanged for the next and the one with it added."""
        places = self.places(query[None])
        own, found, heap = self.keys(places)[:, 0], [], []
        steps = []
        for table in range(TABLES):
            within = places[table, 0] - np.floor(places[table, 0])
            cost = np.concatenate([within, 1 - within]) ** 2
            order = np.argsort(cost)
            steps.append((cost[order].tolist(), order.tolist()))
            found.append((table, int(own[table])))
            heap.append((steps[-1][0][0], table, (0,)))
        heapq.heapify(heap)
        while heap and len(found) < PROBES:
            total, table, borders = heapq.heappop(heap)
            cost, order = steps[table]
            last = borders[-1]
            if last + 1 < len(cost):
                heapq.heappush(heap, (total - cost[last] + cost[last + 1], table, (*borders[:-1], last + 1)))
                heapq.heappush(heap, (total + cost[last + 1], table, (*borders, last + 1)))
            sides = [order[i] for i in borders]
            if len({side % PROJECTIONS for side in sides}) == len(sides):  # not both sides of one bucket
                key = own[table:table + 1].copy()
                for side in sides:
                    key += self._mix[table, 0, side % PROJECTIONS] * (1 if side >= PROJECTIONS else -1)
                found.append((table, int(key[0])))
        return found


class BlockSearch:
    """The nearest vectors so far of a block of queries, fed chunk by chunk.

    Without a hashing, every vector is a candidate of every query."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, hashing: Hashing | None, k: int):
        self._ids, self._queries, self._hashing, self._k = ids, queries, hashing, k
        self.best = np.full((k, len(ids)), np.inf)
        self.best_ids = np.full((k, len(ids)), np.iinfo(np.int64).max)
        if hashing:
            visits = [(table, key, q) for q, query in enumerate(queries) for table, key in hashing.probes(query)]
            visits.sort()
            tables, keys, places = (np.array(x, np.int64) for x in zip(*visits))
            bounds = np.searchsorted(tables, range(TABLES + 1))
            self._visits = [(keys[a:b], places[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _candidates(self, vectors: np.ndarray) -> np.ndarray:
        """True where a query visits a bucket of the vector."""
        if not self._hashing:
            return np.ones((len(vectors), len(self._ids)), bool)
        met = np.zeros((len(vectors), len(self._ids)), bool)
        for own, (keys, places) in zip(self._hashing.keys(self._hashing.places(vectors)), self._visits):
            first, last = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
            counts = last - first
            ends = np.cumsum(counts)
            visit = np.repeat(first - ends + counts, counts) + np.arange(ends[-1])
            met[np.repeat(np.arange(len(vectors)), counts), places[visit]] = True
        return met

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        distance = np.full((len(ids), len(self._ids)), np.inf)
        row, query = np.nonzero(self._candidates(vectors) & (ids[:, None] != self._ids))
        for i in range(0, len(row), 1 << 16):
            r, q = row[i:i + (1 << 16)], query[i:i + (1 << 16)]
            distance[r, q] = np.sqrt(((vectors[r] - self._queries[q]) ** 2).sum(1))
        nearest = np.argsort(distance, axis=0, kind="stable")[:self._k]
        all_ids = np.concatenate([self.best_ids, ids[nearest]])
        all_best = np.concatenate([self.best, np.take_along_axis(distance, nearest, 0)])
        order = np.lexsort((all_ids, all_best), axis=0)[:self._k]
        self.best, self.best_ids = np.take_along_axis(all_best, order, 0), np.take_along_axis(all_ids, order, 0)


def _search(vectors: DataFrame, ids: list, queries: np.ndarray, hashing: Hashing | None, k: int) -> DataFrame:
    """One pass over the vectors for a block of queries: the k nearest found by
    each task, then the k nearest of those."""
    block = vectors.sparkSession.sparkContext.broadcast((np.array(ids, np.int64), queries, hashing))
    dimension = queries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, wanted, hashes = block.value
        search = BlockSearch(own, wanted, hashes, k)
        for batch in batches:
            found = batch.column(0).to_numpy()
            data = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
            for i in range(0, len(found), CHUNK):
                search.add(found[i:i + CHUNK], data[i:i + CHUNK])
        rank, query = np.nonzero(search.best < np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(search.best_ids[rank, query]),
                                          pa.array(search.best[rank, query])], ["query_id", "vec_id", "score"])

    near = vectors.filter(F.size("vector") == dimension).mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(table: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``table`` (vec_id, embedding) to each query row.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id. Vectors that are missing,
    zero or hold missing or non-finite components take no part, and only
    vectors of equal length are compared. A row is no neighbour of its own
    vec_id. Queries are searched in blocks of fixed size, so neither driver nor
    tasks hold more than one block. A query for which the visited buckets hold
    fewer than ``k`` vectors is compared with every vector."""
    spark = table.sparkSession
    vectors = (table.filter(usable("embedding") & F.col("vec_id").isNotNull())
               .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")))
    folder, written = new_run_folder(spark, "neighbours"), []

    def save(found: DataFrame) -> DataFrame:
        written.append(f"{folder}/{len(written)}")
        found.write.parquet(written[-1])
        return spark.read.parquet(written[-1])

    queries = vectors.filter(is_query).dropDuplicates(["vec_id"])
    for (dimension,) in queries.select(F.size("vector")).distinct().collect():
        alike = vectors.filter(F.size("vector") == dimension)
        sample = np.array([row.vector for row in alike.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).collect()])
        spread = np.sort(np.sqrt(((sample[:200, None] - sample) ** 2).sum(2)), axis=1)[:, min(k, len(sample) - 1)]
        hashing = Hashing(dimension, WIDTH * float(np.median(spread)) or 1.0)
        for rows in batched(queries.filter(F.size("vector") == dimension).toLocalIterator(), QUERY_BLOCK):
            ids, wanted = [row.vec_id for row in rows], np.array([row.vector for row in rows])
            found = save(_search(alike, ids, wanted, hashing, k))
            full = {row.query_id for row in found.filter(F.col("rank") == k).select("query_id").collect()}
            short = [i for i, vec_id in enumerate(ids) if vec_id not in full]
            if short:
                save(_search(alike, [ids[i] for i in short], wanted[short], None, k).withColumn("exact", F.lit(True)))
    schema = "query_id long, vec_id long, score double, rank int, exact boolean"
    found = spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
    compared = found.filter("exact").select("query_id").distinct()
    hashed = found.filter(F.col("exact").isNull()).join(compared, "query_id", "left_anti")
    return reduce(DataFrame.unionByName, [hashed, found.filter("exact")]).select("query_id", "rank", "vec_id", "score")
