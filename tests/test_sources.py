"""JDBC guards, defaults and the raw-layer manifest."""

import datetime as dt
import uuid

import pytest

from tests.conftest import data_dir
from tests.rows import table
from tillroll.operators import derive
from tillroll.plans import layers
from tillroll.sources.lake import Lake


def test_defaults_fill_only_omitted_columns(spark):
    run = dt.datetime(2025, 1, 1)
    incoming = table(spark, "products", [{"is_active": None}, {}]).drop("created_timestamp", "updated_timestamp",
                                                                        "source_system", "is_deleted")
    out = derive.apply_defaults(incoming, run).orderBy("product_id").collect()
    assert [r.is_active for r in out] == [None, True]
    assert {(r.created_timestamp, r.source_system, r.is_deleted) for r in out} == {(run, "SQLSERVER", False)}


def test_raw_ingest_refuses_unknown_targets(spark, tmp_path):
    with pytest.raises(ValueError):
        layers.bronze_ingest(spark, data_dir("sf0.001"), Lake(str(tmp_path)), "payments")
