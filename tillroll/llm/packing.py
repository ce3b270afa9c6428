"""Packing of documents into sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. Pieces are placed by the
sum-of-squares rule: with N(g) open sequences that have g tokens left, a piece
goes where the sum of N(g) squared grows least, longest pieces first. This
keeps the gaps diverse, so that later pieces find a gap they fill exactly. A
new sequence is opened only for a piece that fits nowhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import new_run_folder
from tillroll.llm.tokenizing import text_encoder

#: Pieces that one packing task takes; its memory and time follow from it.
PIECES_PER_TASK = 1 << 17
#: A sequence with a larger share of free tokens is opened again for another round.
LOOSE_SHARE = 0.01


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece (lengths from 1 to capacity)."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity)
    count[0] = -0.5  # full sequences aren't counted, which this value puts into the rule for all other gaps
    usable = np.full(capacity, -np.inf)  # the count where there is an open sequence
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        growth = count[:capacity - length] - usable[length:]
        gap = length + int(np.argmin(growth)) if len(growth) else capacity
        if gap == capacity or usable[gap] < 0:
            gap, at, opened = capacity, opened, opened + 1
        else:
            at = open_at[gap].pop()
            count[gap] -= 1
            usable[gap] = count[gap] if count[gap] > 0 else -np.inf
        left = gap - length
        if left:
            open_at[left].append(at)
            count[left] += 1
            usable[left] = count[left]
        sequence[i], offset[i] = at, capacity - gap
    return sequence, offset


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Documents (doc_id, text) as token pieces of at most ``capacity`` ids.

    Each document ends with ``end_id``; a missing text counts as empty. A
    document that is too long becomes full pieces after a first one with the
    rest. Returns doc_id, piece, start, length and ids (binary, little-endian
    unsigned 32-bit integers)."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        names = ["doc_id", "piece", "start", "length", "ids"]

        def rows(columns):
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            out, held = tuple([] for _ in names), 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.ids(text.as_py()), end_id).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    for column, value in zip(out, (doc_id, piece, start, end - start, ids[start:end].tobytes())):
                        column.append(value)
                held += len(ids)
                if held > 1 << 22:
                    yield rows(out)
                    out, held = tuple([] for _ in names), 0
            if held:
                yield rows(out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each row of ``pieces`` a sequence_id and its offset there.

    ``pieces`` needs a column ``length`` (1 to ``capacity``); all its columns
    stay. Full pieces are sequences of their own. The others are packed in
    tasks of bounded size; what lies in sequences that stayed loose is packed
    again across tasks, as long as that at least halves it."""
    spark = pieces.sparkSession
    folder = new_run_folder(spark, "packing")
    pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces", compression="zstd")
    stored = spark.read.parquet(f"{folder}/pieces")
    small = stored.filter(F.col("length") < capacity).select("_piece", F.col("length").cast("long"))
    placed = [stored.filter(F.col("length") >= capacity)
              .select("_piece", F.col("_piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    left, rounds = small.count(), 0
    while left:
        tasks = math.ceil(left / PIECES_PER_TASK)

        def fill(batches: Iterator[pa.RecordBatch], rounds=rounds) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches, pa.schema([("_piece", pa.int64()), ("length", pa.int64())]))
            lengths = table.column("length").to_numpy()
            sequence, offset = place_pieces(lengths, capacity)
            used = np.bincount(sequence, lengths, minlength=1) if len(lengths) else np.zeros(0)
            first = (rounds << 56) + (TaskContext.get().partitionId() << 32)  # negative below: full pieces have the others
            yield pa.RecordBatch.from_arrays([
                table.column("_piece").combine_chunks(), table.column("length").combine_chunks(),
                pa.array(-1 - first - sequence), pa.array(offset),
                pa.array(used[sequence] < capacity * (1 - LOOSE_SHARE))],
                ["_piece", "length", "sequence_id", "offset", "loose"])

        (small.repartition(tasks).mapInArrow(fill, "_piece long, length long, sequence_id long, offset long, loose boolean")
         .write.parquet(f"{folder}/round-{rounds}"))
        result = spark.read.parquet(f"{folder}/round-{rounds}")
        again = result.filter("loose").count() if tasks > 1 else 0
        repeat = 0 < again <= left / 2
        placed.append((result.filter("not loose") if repeat else result).select("_piece", "sequence_id", "offset"))
        small, left, rounds = result.filter("loose").select("_piece", "length"), again if repeat else 0, rounds + 1
    places = reduce(DataFrame.unionByName, placed)
    return stored.join(places, "_piece").drop("_piece")
