"""Searches in an index that no single worker could hold.

The rows to search are dealt into blocks of bounded size. One task at a time
builds the index of a block from its rows and then answers the questions put to
that block as they stream past, so memory holds one block and one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Index = TypeVar("Index")


def search_blocks(rows: DataFrame, build: Callable[[pa.Table], Index],
                  search: Callable[[Index, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``search`` finds in the index that ``build`` makes of each block.

    ``rows`` has a long ``block``, a boolean ``asks`` that tells questions from
    rows to search, and any other columns. Blocks without rows answer nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, index = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = batch.column("block").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in pairwise([0, *edges.tolist(), len(blocks)]):
                if blocks[start] != block:
                    block, parts, index = blocks[start], [], None
                part = batch.slice(start, end - start)
                if not asks[start]:
                    parts.append(part)
                    continue
                if parts:
                    index, parts = build(pa.Table.from_batches(parts)), []
                if index is not None:
                    yield from search(index, part)

    return rows.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)
