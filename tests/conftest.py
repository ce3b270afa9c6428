import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]

RAW_TABLES = ("customers", "suppliers", "products", "stores", "employees", "sales_orders", "order_items",
              "inventory", "inventory_transactions", "etl_run_history", "order_changes", "order_item_changes")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-"))
    yield session


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb
    cons = {}

    def get(name: str):
        if name not in cons:
            con = duckdb.connect()
            for t in RAW_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(name)}/{t}.parquet')")
            cons[name] = con
        return cons[name]
    return get
