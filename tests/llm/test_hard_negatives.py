"""Hard negatives against sorting all rows for every anchor."""

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int"


def expected(rows: list[tuple]) -> list[tuple]:
    found = []
    vectors = [(i, np.floor(np.array(vector) * 256).astype(int), label) for i, vector, label in rows]
    for anchor, own, label in vectors:
        if anchor % 10:
            continue
        scored = sorted((-int(own @ vector), i, other) for i, vector, other in vectors if i != anchor and len(vector) == len(own))
        for high, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [(i, -low) for low, i, other in scored if other != label and -30 * high <= -100 * low <= -90 * high]
            found += [(anchor, positive, rank, i, -high, low) for rank, (i, low) in enumerate(fits[:10], 1)]
    return sorted(found)


def test_equal_to_sorting_all_rows(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((6, 20))
    rows = [(i, (centres[i % 6] + draw.standard_normal(20)).tolist(), int(draw.integers(0, 3))) for i in range(400)]
    rows += [(i, rows[7][1], i % 2) for i in range(400, 460)]  # many copies of one vector
    rows += [(460 + i, draw.standard_normal(3).tolist(), i % 2) for i in range(21)]  # fewer dimensions
    rows += [(490, [0.0] * 20, 1), (500, [0.0] * 20, 9)]
    odd = [(None, [1.0] * 20, 1), (510, None, 1), (520, [1.0] * 20, None), (530, [1.0, None] * 10, 1), (540, [], 1),
           (550, [float("nan")] * 20, 1), (560, [float("inf")] * 20, 1)]
    table = spark.createDataFrame([(*row, 1) for row in rows + odd], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table_and_repeated_anchor(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, 1), (0, [1.0, 0.0], 1, 1), (1, [1.0, 0.5], 1, 1), (2, [0.5, 0.5], 2, 1)], SCHEMA)
    anchor = F.col("vec_id") == 0
    assert list(map(tuple, hard_negatives.hard_negatives(table, anchor).collect())) == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(table.limit(0), anchor).count() == 0
