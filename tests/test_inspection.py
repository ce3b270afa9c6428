"""Queries without reference SQL, checked against brute force over the files."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import table
from tillroll import jobs
from tillroll.plans import layers
from tillroll.sources.lake import Lake
from tillroll.specs import DECLARED
from pyspark.sql import types as T

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _brute_conform(folder):
    out = {}
    for table, cols in DECLARED.items():
        data = pq.read_table(os.path.join(data_dir(folder), f"{table}.parquet")).to_pydict()
        for c in cols:
            values = data[c.name]
            nulls = sum(v is None for v in values) if c.not_null else 0
            length = sum(v is not None and len(v) > c.max_length for v in values) if c.max_length else 0
            if isinstance(c.type, T.IntegerType):
                bad = sum(v is not None and not (_INT_MIN <= v <= _INT_MAX) for v in values)
            else:
                bad = 0
            out[(table, c.name)] = (nulls, length, bad)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_conform_schema_counts(spark, folder):
    got = {(r.table_name, r.column_name): (r.null_violations, r.length_violations, r.type_violations)
           for r in jobs.conform_schema(spark, data_dir(folder)).collect()}
    assert got == _brute_conform(folder)


def test_fact_files_and_partitions(spark):
    folder = data_dir("sf0.01")
    files = jobs.fact_file_stats(spark, folder).collect()
    for f in files:
        path = f.file_path.replace("file://", "").replace("file:", "")
        assert os.path.getsize(path) == f.file_size_bytes
        assert pq.ParquetFile(path).metadata.num_rows == f.record_count
        assert f.file_format == "PARQUET"
    fact = jobs._Silver(spark, folder).fact()
    assert sum(f.record_count for f in files) == fact.count()
    per_day = {r.d: r.n for r in fact.groupBy(F.to_date("order_date").alias("d")).agg(
        F.count("*").alias("n")).collect()}
    parts = jobs.fact_partition_stats(spark, folder).collect()
    assert {p.partition_date: p.row_count for p in parts} == per_day
    assert all(p.file_count >= 1 for p in parts)


def test_no_value_is_lost_by_casting_to_the_declared_schema(spark, tmp_path):
    tables = {"customers": table(spark, "customers", [
        {"customer_id": 1, "gender": "Female"}, {"customer_id": 2, "phone": "1" * 26, "email": None},
        {"customer_id": 1 << 40, "city": ""}])}
    lake = Lake(str(tmp_path))
    layers.write_conformed(tables, lake)
    cast = spark.read.parquet(lake.path("conformed", "customers"))
    unfit = {(r.key, r.column_name): r.value for r in spark.read.parquet(lake.path("conformed", "unfit_values")).collect()}
    assert unfit == {(1, "gender"): "Female", (2, "phone"): "1" * 26, (1 << 40, "customer_id"): str(1 << 40)}
    filled = sum(value is not None for frame in tables.values() for row in frame.collect() for value in row)
    assert filled == len(unfit) + sum(value is not None for row in cast.collect() for value in row)
    assert dict(cast.dtypes)["customer_id"] == "int"
